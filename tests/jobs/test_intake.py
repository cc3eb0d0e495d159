"""Tests for intake validation: outputs for edge-case files and the number of input scans."""

from cleanmart.plans.intake import admit_order_files
from cleanmart.sources.text_files import read_lines
from tests.helpers import assert_same_rows, counting_work, rows, write_files

HEADER = "ID,INV,DATE,CATALOG,PCODE,QTY,CUSTNUM"
NULL_FIELDS = (None,) * 7

# All orders and data errors are synthetic.
FILES = {
    "web/moved.txt": ' qty ;x;INV;DATE;CATALOG;PCODE;CUSTNUM;QTY\n2;?;7;d;NA;"p;q";"A ""B""";9\n3',
    "web/lacking.txt": "ID,INV,DATE,CATALOG,CUSTOMER,QTY\n\n1;2",
    "web/empty.txt": "",
    "catalog/odd.txt": f'{HEADER}\n1,7,d," ,p,2,c\n1,7,d," ,p,2,c\n \n2," ,"cut\n1,2,3,4,5,6,7,8',
    "catalog/bare.txt": HEADER,
    "catalog/file_name=headless/first_line=5/part.txt": "1,2",
}


def test_edge_case_files_produce_expected_outputs(spark, tmp_path, scale):
    out = tmp_path / "out"
    validation_df = admit_order_files(
        spark, write_files(tmp_path / "in", FILES), str(out)
    )
    assert_same_rows(
        validation_df,
        [
            (
                "moved.txt",
                2,
                "web",
                "admitted",
                None,
                "7",
                "d",
                None,
                "p;q",
                "2",
                'A "B"',
            ),
            (
                "moved.txt",
                3,
                "web",
                "admitted",
                None,
                None,
                None,
                None,
                None,
                "3",
                None,
            ),
            ("lacking.txt", 3, "web", "file_refused", *NULL_FIELDS),
            ("odd.txt", 2, "catalog", "admitted", "1", "7", "d", None, "p", "2", "c"),
            ("odd.txt", 3, "catalog", "admitted", "1", "7", "d", None, "p", "2", "c"),
            ("odd.txt", 5, "catalog", "malformed", *NULL_FIELDS),
            ("odd.txt", 6, "catalog", "malformed", *NULL_FIELDS),
            ("headless", 5, "catalog", "malformed", *NULL_FIELDS),
        ],
    )
    web_lines = [HEADER, ';7;d;NA;"p;q";2;"A ""B"""', ";;;;;3;"]
    assert_same_rows(
        read_lines(spark, f"{out}/admitted/web"),
        [("moved.txt", *line) for line in enumerate(web_lines, 1)],
    )
    catalog_lines = [HEADER, '1,7,d,"",p,2,c', '1,7,d,"",p,2,c', "", "", ""]
    assert_same_rows(
        read_lines(spark, f"{out}/admitted/catalog"),
        [
            ("bare.txt", 1, HEADER),
            *(("odd.txt", *line) for line in enumerate(catalog_lines, 1)),
        ],
    )
    rejected_lines = enumerate(FILES["web/lacking.txt"].splitlines(), 1)
    assert sorted(rows(spark.read.parquet(f"{out}/quarantine/refused/web"))) == [
        ("lacking.txt", *line, ["PCODE", "CUSTNUM"]) for line in rejected_lines
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/quarantine/malformed/catalog"),
        [
            ("odd.txt", 5, '2," ,"cut'),
            ("odd.txt", 6, "1,2,3,4,5,6,7,8"),
            ("headless", 5, "1,2"),
        ],
    )
    assert_same_rows(
        spark.read.csv(f"{out}/reports/files/catalog", header=True, inferSchema=True),
        [
            ("odd.txt", True, 5, 1, 3, 2, 2),
            ("bare.txt", True, 0, 0, 0, 0, 0),
            ("headless", False, 1, 0, 0, 0, 1),
        ],
    )


def test_no_extra_scans_for_headers_names_or_chunk_sizes(spark, tmp_path):
    lines = [HEADER, '"', *map(str, range(998))]
    files = {f"{feed}/orders.txt": "\n".join(lines) for feed in ("web", "catalog")}
    source = write_files(tmp_path / "in", files)
    with counting_work(spark) as metrics:
        admit_order_files(spark, source, str(tmp_path / "out"))
    # One pass each to scan, number, audit, validate, quarantine and write out the lines.
    assert round(metrics["rows_read"] / (2 * len(lines))) == 6


def test_reading_results_does_not_recompute_validation(spark, tmp_path, capsys):
    admit_order_files(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path / "out")
    ).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "regexp_extract_all" not in plan
