"""Apply reviewed corrections to raw order files and export fully quoted CSV for data mining."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.concurrency import run_in_parallel
from cleanmart.filesystem import require_disjoint_paths
from cleanmart.operators.frequencies import value_counts
from cleanmart.operators.joins import find_unmatched_keys
from cleanmart.operators.lines import find_unbalanced_quotes, patch_lines
from cleanmart.operators.ordering import stack_and_number, union_sources
from cleanmart.plans.cleaning import DEFAULT_RULES, CleaningRules
from cleanmart.plans.reviewed import (
    clean_catalog_orders_reviewed,
    clean_web_orders_reviewed,
)
from cleanmart.plans.staging import (
    quarantine_malformed,
    stage_master,
    stage_patched_records,
)
from cleanmart.sources.csv_files import write_csv, write_csv_quoted
from cleanmart.sources.feeds import FEEDS, WEB, Feed, as_raw_orders
from cleanmart.sources.products import PRODUCT_COLUMNS
from cleanmart.sources.text_files import number_lines, scan_lines

logger = logging.getLogger(__name__)

EXPORT_COLUMNS = [
    "id",
    "inv",
    "pcode",
    "order_ts",
    "category",
    "qty",
    "custname",
    "custnum",
    "origen",
]


def run_reviewed_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    patches: DataFrame,
    dictionary: DataFrame,
    master_path: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Patch, validate, clean and export both feeds; return the exported orders.

    ``input_dir`` has the same layout as for ``run_orders_etl``. ``output_dir/export`` receives both
    cleaned feeds, all orders and the product master. ``output_dir/reports`` receives reports for
    review: unbalanced quotes, codes missing from the master, and row counts per channel.

    One feed's directory may be empty. If a file name occurs in both feeds, a patch must qualify it
    with the feed name, as in ``catalog/orders.txt``.
    """

    def read_feed(feed: Feed) -> DataFrame:
        return number_lines(scan_lines(spark, f"{input_dir}/{feed.name}"))

    def clean_feed(feed: Feed) -> DataFrame:
        relative_name = F.regexp_replace("file_name", f"^{feed.name}/", "")
        lines = patch_lines(raw[feed], patches.withColumn("file_name", relative_name))
        quotes_report_path = f"{output_dir}/reports/unbalanced_quotes/{feed.name}"
        records, _ = run_in_parallel(
            spark,
            partial(stage_patched_records, lines, feed, output_dir),
            partial(write_csv, find_unbalanced_quotes(lines), quotes_report_path),
        )
        clean = (
            clean_web_orders_reviewed if feed is WEB else clean_catalog_orders_reviewed
        )
        cleaned, _ = run_in_parallel(
            spark,
            lambda: checkpoint(clean(as_raw_orders(records), dictionary, rules)),
            partial(quarantine_malformed, records, feed, output_dir),
        )
        return cleaned

    require_disjoint_paths(spark, input_dir, output_dir)
    raw = dict(
        zip(
            FEEDS, run_in_parallel(spark, *(partial(read_feed, feed) for feed in FEEDS))
        )
    )
    _reject_ambiguous_patches(patches, *raw.values())
    web, catalog = run_in_parallel(
        spark, *(partial(clean_feed, feed) for feed in FEEDS)
    )
    orders = stack_and_number([web, catalog], "row_no").select(*EXPORT_COLUMNS)
    master = stage_master(spark, master_path or f"{input_dir}/products", output_dir)
    outputs = {
        "export/web_orders": web.drop("row_no"),
        "export/catalog_orders": catalog.drop("row_no"),
        "export/all_orders": orders,
        "export/products": master.select(*PRODUCT_COLUMNS),
        "reports/unknown_codes": find_unmatched_keys(
            orders, "pcode", master.select("pcode"), "origen"
        ),
        "reports/rows_per_channel": value_counts(orders, "origen"),
    }
    writes = [
        partial(write_csv_quoted, df, f"{output_dir}/{name}")
        for name, df in outputs.items()
    ]
    run_in_parallel(spark, *writes)
    logger.info("Wrote %s to %s", ", ".join(outputs), output_dir)
    return orders


def _reject_ambiguous_patches(patches: DataFrame, *feeds: DataFrame) -> None:
    tables = [patches.dropna(subset="new_text"), *feeds]
    file_names = union_sources(
        *(table.select("file_name").distinct() for table in tables)
    )
    if (
        ambiguous := value_counts(file_names, "file_name")
        .filter(F.col("row_count") == len(tables))
        .first()
    ):
        raise ValueError(
            f"Both feeds have {ambiguous.file_name}; patch it as <feed>/<file name>"
        )
