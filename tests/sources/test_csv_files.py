from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import StructType

from cleanmart.sources import csv_files
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, write_files

PRICE_LIST_CSV = "\r\n".join(
    [
        '"ID";"PRICE";"unit.name"',
        '1;24.00;"Box; Large"',
        '2.0;NA;"null"',
        '3;.5;"5"" a\\"',
    ]
)


def read_csv_outputs(output_dir):
    return [path.read_bytes().decode() for path in output_dir.glob("*.csv")]


def test_minimal_and_quote_all_modes(spark, tmp_path):
    data = [(1, datetime(1999, 10, 3, 0, 30, 0, 5), " a\\", 'b,"', None, "")]
    df = literal_table(
        spark, data, "i int, t timestamp_ntz, a string, b string, c int, d string"
    )
    csv_files.write_csv(df, str(tmp_path))
    assert read_csv_outputs(tmp_path) == [
        'i,t,a,b,c,d\n1,1999-10-03 00:30:00, a\\,"b,""",,\n'
    ]
    csv_files.write_csv_quoted(df, str(tmp_path))
    assert read_csv_outputs(tmp_path) == [
        '"i","t","a","b","c","d"\n"1","1999-10-03 00:30:00"," a\\","b,""","",""\n'
    ]


def test_special_characters_round_trip(spark, tmp_path):
    texts = [
        "two\nlines",
        "two\r\nlines",
        '"',
        "NA",
        " ",
        "#",
        "\\",
        'a\\",',
        "i,t",
        None,
    ]
    data = list(enumerate(texts))
    csv_files.write_csv(literal_table(spark, data, "i int, t string"), str(tmp_path))
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), "i int, t string"), data)


def test_schema_is_inferred_after_replacing_null_tokens(spark, tmp_path):
    df = csv_files.read_delimited(
        spark, write_files(tmp_path, {"p.txt": PRICE_LIST_CSV}), ";"
    )
    assert df.dtypes == [("ID", "bigint"), ("PRICE", "double"), ("unit.name", "string")]
    assert_same_rows(df, [(1, 24.0, "Box; Large"), (2, None, None), (3, 0.5, '5" a\\')])


def test_multi_line_option_reads_quoted_line_breaks(spark, tmp_path):
    path = write_files(tmp_path, {"p.txt": 'id,name\n1,"two\nlines"\n'})
    assert_same_rows(
        csv_files.read_delimited(spark, path, multi_line=True), [(1, "two\nlines")]
    )


def test_explicit_schema_casts_invalid_values_to_null(spark, tmp_path):
    schema = StructType.fromDDL("id int, price decimal(10,2), size double")
    df = csv_files.read_delimited(
        spark, write_files(tmp_path, {"p.txt": PRICE_LIST_CSV}), ";", schema
    )
    assert_same_rows(
        df, [(1, Decimal(24), None), (2, None, None), (3, Decimal("0.5"), None)]
    )


def test_restaging_normalises_quotes_and_numbers(spark, tmp_path):
    source = write_files(tmp_path / "in", {"p.txt": PRICE_LIST_CSV})
    csv_files.restage_csv(spark, source, str(tmp_path / "out"), ";")
    assert read_csv_outputs(tmp_path / "out") == [
        'ID,PRICE,unit.name\n1,24.0,Box; Large\n2,,\n3,0.5,"5"" a\\"\n'
    ]
