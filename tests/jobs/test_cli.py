"""End-to-end tests that run the jobs on flat files through the CLI."""

import csv
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from cleanmart.checkpoints import get_shared_dir
from cleanmart.cli import main
from tests.helpers import assert_same_rows, write_files

# All orders, names and data errors are synthetic.
FILES = {
    "web/orders.txt": """ID,INV,DATE,CATALOG,PCODE,QTY,custnum
1;7001.00;"TY7100";25/2/2000 00:00:00;"Toys";1;"Hale, Rowan"
2;7001.00;"TY71O0";25/2/2000 00:00:00;"toys ";3;"Rowan Hale"
3;7002.00;"TY7100";3/4/2000 00:00:00;"Toys";;"Sam Ito"
4;7003.00;"TY7100";pending;"Toys";1;"Sam Ito"
""",
    "catalog/orders.txt": """"ID","INV","DATE","CATALOG","PCODE","QTY","custnum"
1,500100.00,3/98/15 00:00:00,"Toys","TY7100",2.00,"7001"
2,500100.00,3/98/15 00:00:00,"Tosy","ty71OO",1.00,"7001"
3,500100.00,3/98/15 00:00:00," ,"TY71))",4.00,"90001"
4,500100.00,3/98/15 00:00:00,"Toys","TY7100",2.00,"7001"
5,500101.00,"cut short
""",
    "products/list.txt": '''"ID","TYPE","DESCRIP","PRICE","COST","PCODE","supplier"
1,"Kites","Box Kite, Large",24.00,11.50,"TY7100","Windward, Inc."''',
}
PATCH_HEADER = "patch_id,file_name,line_no,new_text\n"

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def read_csv_rows(csv_dir, *columns):
    readers = [
        csv.DictReader(path.read_text().splitlines()) for path in csv_dir.glob("*.csv")
    ]
    return sorted(
        tuple(row[name] for name in columns) for reader in readers for row in reader
    )


def test_etl_loads_valid_warehouse_idempotently(spark, tmp_path, capsys):
    source = write_files(tmp_path / "in", FILES)
    out = tmp_path / "out"
    run("etl", source, out)
    insert_counts = json.loads(capsys.readouterr().out)
    assert (
        insert_counts["fact_orders"],
        insert_counts["dim_customers"],
        insert_counts["rejected_orders"],
    ) == (5, 1, 1)
    assert read_csv_rows(out / "integrated", "id", "pcode", "category", "custnum") == [
        (str(order_id), "TY7100", "TOYS", "Sam Ito" if order_id == 3 else "Hale, Rowan")
        for order_id in range(1, 7)
    ]
    quarantined = spark.read.parquet(str(out / "quarantine" / "catalog")).collect()
    assert quarantined == [("orders.txt", 6, '5,500101.00,"cut short')]
    assert read_csv_rows(out / "products", "pcode", "price") == [("TY7100", "24.00")]
    assert {name: (tmp_path / "in" / name).read_text() for name in FILES} == FILES

    run("etl", source, out)
    assert not any(json.loads(capsys.readouterr().out).values())
    run(
        "load",
        out / "integrated",
        out / "warehouse",
        "--products",
        f"{source}/products",
    )
    assert not any(json.loads(capsys.readouterr().out).values())
    assert run("check", out / "warehouse", tmp_path / "violations") == 0


def test_incremental_loads_only_new_files(spark, tmp_path):
    landing = write_files(tmp_path / "in", FILES)
    out = tmp_path / "out"
    run("init", out / "warehouse")
    run("incremental", landing, out, "--products", f"{landing}/products")
    write_files(
        tmp_path / "in",
        {"web/late.txt": "header\n9;7009;TY7100;1/1/1999;Toys;1;Kim Oda"},
    )
    run("incremental", landing, out, "--products", f"{landing}/products")
    facts_df = spark.read.parquet(str(out / "warehouse" / "fact_orders"))
    assert_same_rows(
        facts_df.select("id", "source_id"), enumerate([1, 2, 1, 2, 3, 9], start=1)
    )


def test_etl_fails_before_loading_when_feed_is_missing(tmp_path):
    source = write_files(tmp_path / "in", {"web/orders.txt": FILES["web/orders.txt"]})
    with pytest.raises(AnalysisException, match="catalog"):
        run("etl", source, tmp_path / "out")
    (tmp_path / "in" / "catalog").mkdir()
    with pytest.raises(FileNotFoundError, match="catalog"):
        run("etl", source, tmp_path / "out")
    assert not (tmp_path / "out" / "warehouse").exists()


def test_export_applies_patches_and_reports_remaining_errors(spark, tmp_path):
    line = "3,500100.00,3/98/15 00:00:00,Toys,TY71)),4.00,90001"
    patches = {"patches.csv": f'{PATCH_HEADER}1,catalog/orders.txt,4,"{line}"\n'}
    source = write_files(tmp_path / "in", FILES | patches)
    out = tmp_path / "out"
    run("export", source, out, "--patches", f"{source}/patches.csv")

    reports = out / "reports"
    assert read_csv_rows(reports / "unbalanced_quotes" / "catalog", "line_no") == [
        ("6",)
    ]
    assert read_csv_rows(reports / "unknown_codes", "origen", "pcode") == [
        ("CATALOG", "TY71))")
    ]
    channel_counts = read_csv_rows(reports / "rows_per_channel", "origen", "row_count")
    assert channel_counts == [("CATALOG", "4"), ("WEB", "2")]
    assert ("5", "Toys", "7001") in read_csv_rows(
        out / "export/all_orders", "id", "category", "custnum"
    )
    assert read_csv_rows(out / "export/products", "description") == [
        ("Box Kite, Large",)
    ]
    web_df = spark.read.parquet(str(out / "records" / "web")).filter("line_no = 4")
    assert web_df.first().raw_custnum == "Sam Ito"


def test_export_rejects_patch_with_ambiguous_file_name(tmp_path):
    source = write_files(
        tmp_path / "in", FILES | {"p.csv": f"{PATCH_HEADER}1,orders.txt,4,x\n"}
    )
    with pytest.raises(ValueError, match="orders.txt"):
        run("export", source, tmp_path / "out", "--patches", f"{source}/p.csv")


def test_export_with_one_feed_empty(tmp_path):
    source = write_files(tmp_path / "in", {"web/orders.txt": FILES["web/orders.txt"]})
    (tmp_path / "in" / "catalog").mkdir()
    run("export", source, tmp_path / "out")
    assert (
        read_csv_rows(tmp_path / "out" / "export" / "all_orders", "origen")
        == [("WEB",)] * 2
    )


def test_swapped_columns_are_reported_and_reordered_at_intake(spark, tmp_path):
    header = "qty,DATE,CATALOG,PCODE,bin, INV ,custnum,ID"
    swapped = f'{header}\n8,3/98/15 0:0:0,"Toys",TY7100,,77,"1",9\n"'
    files = {"catalog/swapped.txt": swapped, "web/other.txt": "ID,INV,CUSTOMER\n1;2;3"}
    source = write_files(tmp_path / "in", FILES | files)
    intake_dir = tmp_path / "gate"
    out = tmp_path / "out"
    with pytest.raises(ValueError, match="unusual header"):
        run("etl", source, out, "--strict")
    header_checks = read_csv_rows(
        out / "reports" / "files" / "catalog", "file_name", "header_ok"
    )
    assert header_checks == [("orders.txt", "true"), ("swapped.txt", "false")]
    with pytest.raises(ValueError, match="other.txt lacks"):
        run("admit", source, intake_dir, "--strict")
    assert not (out / "warehouse").exists() and not (intake_dir / "admitted").exists()

    run("admit", source, intake_dir)
    rejected_row = spark.read.parquet(
        str(intake_dir / "quarantine" / "refused" / "web")
    ).first()
    assert rejected_row.missing_headings == [
        "DATE",
        "CATALOG",
        "PCODE",
        "QTY",
        "CUSTNUM",
    ]
    malformed_df = spark.read.parquet(
        str(intake_dir / "quarantine" / "malformed" / "catalog")
    )
    assert ("swapped.txt", 3, '"') in malformed_df.collect()
    run("etl", intake_dir / "admitted", out, "--strict")
    facts_df = spark.read.parquet(str(out / "warehouse" / "fact_orders")).filter(
        "source_id = 9"
    )
    assert_same_rows(facts_df.select("invoice_num", "quantity"), [(77, 8)])


def test_unify_names_profile_and_restage_accept_any_schema(tmp_path):
    source = write_files(
        tmp_path / "in", {"t.csv": "deal,client\n1,Sam Ito\n1,S. I.\n2,Ito Sam\n"}
    )
    run(
        "unify-names", source, tmp_path / "names", "--name", "client", "--group", "deal"
    )
    assert read_csv_rows(tmp_path / "names", "unified_name") == [("Sam Ito",)] * 3
    run("profile", source, tmp_path / "profile")
    counts = read_csv_rows(tmp_path / "profile", "column_name", "distinct_count")
    assert counts == [("client", "3"), ("deal", "2")]
    run("profile", source, tmp_path / "part", "--only", "cardinality")
    assert read_csv_rows(tmp_path / "part", "column_name", "distinct_count") == counts
    run("restage", source, tmp_path / "restaged", "--upper-headings")
    assert read_csv_rows(tmp_path / "restaged", "DEAL") == [("1",), ("1",), ("2",)]


def test_query_runs_by_name(spark, odd_dir, tmp_path):
    run("query", "preview", odd_dir, tmp_path / "preview.parquet")
    assert spark.read.parquet(str(tmp_path / "preview.parquet")).count() == 10


def test_query_cleans_up_temp_files(spark, odd_dir, tmp_path):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    run("query", "write_csv", odd_dir, tmp_path / "lines.parquet")
    assert set(shared_dir.iterdir()) <= paths_before


def test_does_not_overwrite_inputs_or_existing_reports(odd_dir, tmp_path):
    source = write_files(tmp_path / "cleaned", FILES)
    with pytest.raises(ValueError, match="apart"):
        run("etl", source, tmp_path)
    with pytest.raises(FileExistsError):
        run("query", "preview", odd_dir, source)
