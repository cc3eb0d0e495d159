"""File formats and line parsing for the web and catalog order feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import DAY_FIRST, MONTH_YEAR_DAY, DateFormat
from cleanmart.functions.delimited import field_value, is_well_quoted, split_fields
from cleanmart.functions.text import is_blank, normalize_label
from cleanmart.functions.values import ColumnOrName
from cleanmart.operators.lines import LINE_KEY, fix_header_delimiter, repair_lines
from cleanmart.sources.datasets import ORDER_FIELDS

# Expected column names in an order file's header, in upper case.
ORDER_HEADINGS = ["ID", "INV", "DATE", "CATALOG", "PCODE", "QTY", "CUSTNUM"]
# An empty catalog category is exported with its closing quote missing.
UNCLOSED_EMPTY_FIELD = {'," ,': ',"",'}


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one sales channel's order feed."""

    name: str
    channel: str
    separator: str
    line_repairs: dict[str, str]
    date_layout: DateFormat
    # Whether customers are identified by name rather than by number.
    names_customers: bool
    # Source column mapping. The web feed's header lists these three columns in the wrong order.
    date_field: str
    category_field: str
    code_field: str

    @property
    def dataset(self) -> str:
        """The name of this feed's raw orders dataset."""
        return f"{self.name}_orders"


WEB = Feed(
    name="web",
    channel="WEB",
    separator=";",
    line_repairs={},
    date_layout=DAY_FIRST,
    names_customers=True,
    date_field="raw_catalog",
    category_field="raw_pcode",
    code_field="raw_date",
)
CATALOG = Feed(
    name="catalog",
    channel="CATALOG",
    separator=",",
    line_repairs=UNCLOSED_EMPTY_FIELD,
    date_layout=MONTH_YEAR_DAY,
    names_customers=False,
    date_field="raw_date",
    category_field="raw_catalog",
    code_field="raw_pcode",
)
FEEDS = (WEB, CATALOG)


def repair_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Convert a comma-separated header to the feed's separator and apply its ``line_repairs``."""
    return repair_lines(
        fix_header_delimiter(lines, ",", feed.separator), feed.line_repairs
    )


def parse_order_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add ``blank``, ``usual_header``, ``well_formed`` and the seven raw fields to every line.

    A line is malformed if it has invalid quoting or too many fields, in which case all its fields
    are null. ``line_text`` is retained only for malformed lines. Parsing does not depend on line
    numbers, so it can run in the scan stage.
    """
    well_quoted = is_well_quoted("line_text", "fields", feed.separator)
    well_formed = F.col("well_formed")
    # Short-circuit the header comparison for lines that start with a digit, as nearly all do.
    is_header_candidate = ~F.col("line_text").between("0", ":")
    raw_fields = {
        name: field_value("fields", index) for index, name in enumerate(ORDER_FIELDS)
    }
    return (
        lines.withColumn("fields", split_fields("line_text", feed.separator))
        .withColumn(
            "well_formed", well_quoted & (F.size("fields") <= len(ORDER_FIELDS))
        )
        .withColumns(
            {
                "blank": is_blank("line_text"),
                "usual_header": is_header_candidate
                & (parse_headings("line_text") == F.lit(ORDER_HEADINGS)),
                "line_text": F.when(~well_formed, F.col("line_text")),
                **{
                    name: F.when(well_formed, value)
                    for name, value in raw_fields.items()
                },
            }
        )
        .drop("fields")
    )


def data_lines(parsed: DataFrame) -> DataFrame:
    """Drop header and blank lines from the line-numbered output of ``parse_order_lines``."""
    return parsed.filter((F.col("line_no") > 1) & ~F.col("blank")).drop(
        "blank", "usual_header"
    )


def malformed_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the malformed lines to quarantine, with their file name, line number and text."""
    return parsed.filter(~F.col("well_formed")).select(
        *extra_columns, *LINE_KEY, "line_text"
    )


def as_raw_orders(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records as raw order rows, with ``row_no`` in file and line order."""
    return data_lines(parsed).filter("well_formed").select("row_no", *ORDER_FIELDS)


def parse_headings(header: ColumnOrName) -> Column:
    """Split an order file's header into unquoted, trimmed, upper-case column names."""
    return F.transform(F.split(F.replace(header, F.lit('"')), "[,;]"), normalize_label)


def audit_order_files(lines: DataFrame, feed: Feed, *aggregates: Column) -> DataFrame:
    """Validate each raw file's header and count its data lines by parse outcome.

    Any additional per-file ``aggregates`` are computed in the same pass.
    """
    return summarize_files(
        parse_order_lines(repair_lines(lines, feed.line_repairs), feed), *aggregates
    )


def summarize_files(parsed: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the ``audit_order_files`` metrics from already repaired and parsed lines."""
    is_data = F.col("line_no") > 1
    blank = F.col("blank")
    well_formed = F.col("well_formed")
    return parsed.groupBy("file_name").agg(
        F.bool_or(~is_data & F.col("usual_header")).alias("header_ok"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & blank).alias("blank_lines"),
        F.count_if(is_data & F.col("repaired")).alias("repaired_lines"),
        F.count_if(is_data & ~blank & ~well_formed).alias("malformed_lines"),
        F.count_if(is_data & ~blank & well_formed).alias("records"),
        *aggregates,
    )
