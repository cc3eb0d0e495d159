"""Pre-ingestion validation: map order fields by header and write files in the standard layout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import (
    MeasuredDataFrame,
    measure,
    new_scratch_path,
    scratch_scope,
)
from cleanmart.concurrency import run_in_parallel
from cleanmart.filesystem import require_disjoint_paths
from cleanmart.functions.delimited import field_value, is_well_quoted, split_fields
from cleanmart.functions.text import is_blank
from cleanmart.operators.columns import tag_source
from cleanmart.operators.lines import LINE_KEY, repair_lines
from cleanmart.operators.ordering import union_sources
from cleanmart.operators.skew import lookup
from cleanmart.sources.csv_files import write_csv
from cleanmart.sources.datasets import ORDER_FIELDS
from cleanmart.sources.feeds import (
    FEEDS,
    ORDER_HEADINGS,
    Feed,
    audit_order_files,
    parse_headings,
)
from cleanmart.sources.tables import write_stage
from cleanmart.sources.text_files import read_lines, write_lines

_LAYOUT_COLUMNS = ["width", "places", "missing_headings", "refused"]


def admit_order_files(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Validate and standardize the order files; return each data line's ``status`` and raw fields.

    Headers are matched regardless of order, case and padding. Unknown headers are ignored, and the
    first of any duplicates is used. A file missing any header other than ID is rejected.
    ``output_dir`` receives:

    - ``admitted``, an input directory for ``run_orders_etl``. Malformed lines are written as empty
      lines to preserve line numbers;
    - ``quarantine/refused`` with the lines and ``missing_headings`` of rejected files, and
      ``quarantine/malformed``;
    - ``reports/files``, data quality metrics for each raw file.

    With ``strict``, a rejected file raises an error and neither feed is written to ``admitted``.
    """

    def validate_feed(feed: Feed) -> tuple[DataFrame, DataFrame, DataFrame]:
        lines = read_lines(spark, f"{input_dir}/{feed.name}")
        files = measure(_audit_with_layout(lines, feed))
        # Materialize the classified lines so that outputs don't repeat the numbering, join and split.
        classified = write_stage(
            _classify_lines(lines, files, feed), f"{classified_dir}/{feed.name}"
        )
        quarantined = classified.dropna(subset="line_text")
        malformed = quarantined.filter("status = 'malformed'").select(
            *LINE_KEY, "line_text"
        )
        rejected = quarantined.filter("refused").select(
            *LINE_KEY, "line_text", "missing_headings"
        )
        rejected, *_ = run_in_parallel(
            spark,
            partial(
                write_stage, rejected, f"{output_dir}/quarantine/refused/{feed.name}"
            ),
            partial(
                write_stage, malformed, f"{output_dir}/quarantine/malformed/{feed.name}"
            ),
            partial(
                write_csv, files.df.drop(*_LAYOUT_COLUMNS), f"{reports_dir}/{feed.name}"
            ),
        )
        return files.df, tag_source(classified, "feed", feed.name), rejected

    def write_admitted(files: DataFrame, classified: DataFrame, feed: Feed) -> None:
        admitted = files.filter("NOT refused").selectExpr(
            "file_name", "data_lines + 1 AS line_count"
        )
        path = f"{output_dir}/admitted/{feed.name}"
        write_lines(_standardize_lines(classified, feed), path, files=admitted)

    require_disjoint_paths(spark, input_dir, output_dir)
    reports_dir = f"{output_dir}/reports/files"
    classified_dir = new_scratch_path(spark, "judged")
    with scratch_scope():
        results = run_in_parallel(
            spark, *(partial(validate_feed, feed) for feed in FEEDS)
        )
        files, classified, rejected = zip(*results)
        if strict and (example := union_sources(*rejected).first()):
            raise ValueError(
                f"{example.file_name} lacks the headings {example.missing_headings}"
            )
        run_in_parallel(
            spark,
            *(partial(write_admitted, *args) for args in zip(files, classified, FEEDS)),
        )

    fields = F.array(*ORDER_FIELDS)
    values = [
        field_value(fields, index).alias(name)
        for index, name in enumerate(ORDER_FIELDS)
    ]
    data_lines = union_sources(*classified).dropna(subset="status")
    return data_lines.select(*LINE_KEY, "feed", "status", *values)


def _audit_with_layout(lines: DataFrame, feed: Feed) -> DataFrame:
    """Audit each file and derive its ``_LAYOUT_COLUMNS`` from the header in the same pass."""
    with_headers = lines.withColumn(
        "headings", F.when(F.col("line_no") == 1, parse_headings("line_text"))
    )
    # Aggregate only numeric values: aggregating the header array would make Spark sort all lines.
    width = F.max(F.array_size("headings"))
    positions = {
        name: F.max(F.array_position("headings", name)) - 1 for name in ORDER_HEADINGS
    }
    missing_exprs = [
        F.when(pos < 0, name) for name, pos in positions.items() if name != "ID"
    ]
    missing_headers = F.when(
        width.isNotNull(), F.array_compact(F.array(*missing_exprs))
    )
    return audit_order_files(
        with_headers,
        feed,
        width.alias("width"),
        F.array(*positions.values()).alias("places"),
        missing_headers.alias("missing_headings"),
    ).withColumn("refused", F.size("missing_headings") > 0)


def _classify_lines(
    lines: DataFrame, files: MeasuredDataFrame, feed: Feed
) -> DataFrame:
    """Add a ``status`` to data lines and extract the raw, still quoted fields of admitted lines.

    Only quarantined lines keep their ``line_text``.
    """
    with_layout = lookup(
        lines,
        files.project("file_name", *_LAYOUT_COLUMNS),
        "file_name",
        salt_by="line_no",
    )
    repaired = repair_lines(
        with_layout.withColumn("raw_text", F.col("line_text")), feed.line_repairs
    )
    is_rejected = F.col("refused")
    fits_header = F.size("fields") <= F.col("width")
    status = (
        F.when((F.col("line_no") == 1) | is_blank("line_text"), None)
        .when(is_rejected, "file_refused")
        .when(
            is_well_quoted("line_text", "fields", feed.separator) & fits_header,
            "admitted",
        )
        .otherwise("malformed")
    )
    is_admitted = F.col("status") == "admitted"
    is_malformed = F.col("status") == "malformed"
    ordered_fields = [
        F.when(is_admitted, F.get("fields", F.col("places")[index].cast("int"))).alias(
            name
        )
        for index, name in enumerate(ORDER_FIELDS)
    ]
    return (
        repaired.withColumn(
            "fields", F.when(~is_rejected, split_fields("line_text", feed.separator))
        )
        .withColumn("status", status)
        .withColumn("line_text", F.when(is_rejected | is_malformed, F.col("raw_text")))
        .select(
            *LINE_KEY,
            "line_text",
            "refused",
            "missing_headings",
            "status",
            *ordered_fields,
        )
    )


def _standardize_lines(classified: DataFrame, feed: Feed) -> DataFrame:
    record = F.concat_ws(
        feed.separator, *(F.coalesce(name, F.lit("")) for name in ORDER_FIELDS)
    )
    text = (
        F.when(F.col("line_no") == 1, ",".join(ORDER_HEADINGS))
        .when(F.col("status") == "admitted", record)
        .otherwise("")
    )
    return classified.filter("NOT refused").withColumn("line_text", text)
