"""Test that streaming jobs are idempotent when Spark replays an uncommitted micro-batch."""

import os
from datetime import datetime
from functools import partial

import pytest

from cleanmart.queries.inputs import product_master
from cleanmart.sources.datasets import RAW_ORDERS
from cleanmart.sources.feeds import CATALOG
from cleanmart.sources.tables import literal_table
from cleanmart.streaming import enrichment, ingest, loads, monitors
from cleanmart.streaming.replay import deliver
from cleanmart.warehouse.schema import Warehouse
from tests.helpers import assert_same_rows, rows, write_files

RECEIVED_AT = datetime(2000, 3, 1)


def make_catalog_row(row_no, customer, category="Toys"):
    fields = [str(row_no), "5", "2/00/25 0:00:00", category, "TY110", "1", customer]
    return (row_no, *fields, RECEIVED_AT)


def make_web_row(row_no, invoice, name):
    return (
        row_no,
        str(row_no),
        invoice,
        "TY1100",
        "25/2/2000",
        "Toys",
        "1",
        name,
        RECEIVED_AT,
    )


MICRO_BATCHES = [
    {
        "web": [make_web_row(9, "7", "Later")],
        "catalog": [make_catalog_row(5, "7"), make_catalog_row(6, "8")],
    },
    {
        "web": [make_web_row(1, "7.00", "First")],
        "catalog": [make_catalog_row(1, "7"), make_catalog_row(2, "9", None)],
    },
    {
        "web": [make_web_row(20, "7", "Last"), make_web_row(21, "8", "Tardy")],
        "catalog": [],
    },
]


def delete_last_commit(output_dir):
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ]:
        path.unlink(missing_ok=True)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job after each micro-batch and replays the middle one."""

    def run_job(job, feed=""):
        run_stream = partial(
            job, spark, str(tmp_path / "landing" / feed), str(tmp_path / "out")
        )
        for batch_id, batch in enumerate(MICRO_BATCHES):
            for name, feed_rows in batch.items():
                deliver(
                    literal_table(spark, feed_rows, RAW_ORDERS),
                    str(tmp_path / "landing" / name),
                )
            result_df = run_stream()
            if batch_id == 1:
                rows_before_replay = rows(result_df)
                delete_last_commit(tmp_path / "out")
                assert_same_rows(run_stream(), rows_before_replay)
        return result_df

    return run_job


@pytest.fixture
def master(spark, odd_dir):
    return product_master(spark, odd_dir)


def test_dedup_prefers_first_arrival_over_lower_row_number(run):
    assert_same_rows(
        run(ingest.dedup_orders, "catalog").select("row_no"), [(5,), (6,), (2,)]
    )


def test_product_codes_are_corrected_once_per_row(run, master):
    codes_df = run(partial(ingest.snap_codes, feed=CATALOG, master=master), "catalog")
    assert_same_rows(
        codes_df, [(row_no, "TY1100", "snapped") for row_no in (1, 2, 5, 6)]
    )


def test_category_modes_count_each_row_once(run):
    modes_df = run(partial(monitors.track_category_modes, feed=CATALOG), "catalog")
    assert_same_rows(modes_df, [("TY110", 4, 1, "TOYS", 3)])


def test_quality_metrics_count_each_row_once(run, master):
    report_df = run(partial(monitors.track_feed_quality, master=master)).drop(
        "received_day"
    )
    assert_same_rows(report_df, [("catalog", 4, 1, 0, 4, 5), ("web", 4, 0, 0, 0, 5)])


def test_enrichment_backfills_late_arriving_customer_names(run):
    enriched_df = run(enrichment.enrich_customers).select("row_no", "customer")
    assert_same_rows(enriched_df, [(5, "First"), (6, "Tardy"), (1, "First"), (2, "9")])


def test_fact_loads_are_append_only(spark, run, master, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    facts_df = run(
        partial(loads.load_incrementally, master=master, warehouse=warehouse)
    )
    # Catalog rows 5 and 6 become duplicates of row 1 when cleaned together with later batches,
    # but facts that are already loaded are retained.
    assert_same_rows(
        facts_df.select("id", "load_id", "source_id"),
        [(1, 0, 9), (2, 0, 5), (3, 0, 6), (4, 1, 1), (5, 1, 1), (6, 2, 20), (7, 2, 21)],
    )
    assert spark.read.parquet(str(tmp_path / "out" / "history")).count() == 8


def test_prepared_batches_are_recomputed_only_when_missing(spark, master, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def load_batch(batch):
        for name, feed_rows in batch.items():
            deliver(
                literal_table(spark, feed_rows, RAW_ORDERS),
                str(tmp_path / "landing" / name),
            )
        job_dirs = str(tmp_path / "landing"), str(tmp_path / "out")
        loads.load_incrementally(spark, *job_dirs, master, warehouse)

    load_batch(MICRO_BATCHES[0])
    web_dir, catalog_dir = (
        tmp_path / "out" / "prepared" / name for name in ("web", "catalog")
    )
    prepared_files = set(web_dir.glob("*/*.parquet"))
    for path in catalog_dir.glob("*/*"):
        path.unlink()
    load_batch(MICRO_BATCHES[1])
    assert prepared_files and prepared_files < set(web_dir.glob("*/*.parquet"))
    prepared_df = spark.read.parquet(str(catalog_dir)).select("row_no", "batch_id")
    assert_same_rows(prepared_df, [(5, 0), (6, 0), (1, 1), (2, 1)])


def test_files_are_ingested_exactly_once_regardless_of_mtime(spark, tmp_path):
    # Synthetic files with malformed records.
    files = {"web/a.txt": 'h\n1;2\n"\n', "catalog/b.txt": 'h\n1," ,3'}
    landing = write_files(tmp_path / "in", files)
    run_stream = partial(
        ingest.ingest_order_files, spark, landing, str(tmp_path / "out")
    )
    run_stream()
    write_files(tmp_path / "in", {"web/c.txt": "h\r\n\r\n1;2\r\n1;2\r\n"})
    old_mtime = RECEIVED_AT.timestamp()
    os.utime(tmp_path / "in" / "web" / "c.txt", (old_mtime, old_mtime))
    run_stream()
    delete_last_commit(tmp_path / "out")
    assert_same_rows(
        run_stream().select("file_name", "line_no", "raw_inv"),
        [("a.txt", 2, "2"), ("b.txt", 2, None), ("c.txt", 3, "2"), ("c.txt", 4, "2")],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantined_df, [("web", "a.txt", 3, '"', 0)])
