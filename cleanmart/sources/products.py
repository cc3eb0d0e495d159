"""Read the product master from comma-separated price lists or a table of their raw fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import checkpoint
from cleanmart.filesystem import path_exists
from cleanmart.functions.delimited import field_value, is_well_quoted, split_fields
from cleanmart.functions.numbers import coerce_decimal, coerce_integer
from cleanmart.functions.text import (
    coerce_text,
    is_blank,
    normalize_code,
    normalize_label,
)
from cleanmart.operators.lines import LINE_KEY
from cleanmart.operators.skew import lookup
from cleanmart.sources.datasets import SCHEMAS
from cleanmart.sources.tables import read_optional
from cleanmart.sources.text_files import read_lines, with_position

# Maps each price list header name to its target column and type converter.
PRODUCT_HEADINGS = {
    "ID": ("source_id", coerce_integer),
    "TYPE": ("product_type", coerce_text),
    "DESCRIP": ("description", coerce_text),
    "PRICE": ("price", coerce_decimal),
    "COST": ("cost", coerce_decimal),
    "PCODE": ("pcode", coerce_text),
    "SUPPLIER": ("supplier", coerce_text),
}
PRODUCT_COLUMNS = [name for name, _ in PRODUCT_HEADINGS.values()]


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank data lines into typed product columns and a ``well_formed`` flag.

    Fields are resolved by name from each file's header, ignoring case, padding and column order.
    Missing columns are null, and duplicate names resolve to the first occurrence.
    """
    tokenized = lines.withColumn("fields", split_fields("line_text", ","))
    well_quoted = is_well_quoted("line_text", "fields", ",")
    raw_names = F.when(well_quoted, F.col("fields")).otherwise(
        F.split("line_text", ",")
    )
    header_names = F.transform(
        raw_names, lambda name: normalize_label(F.replace(name, F.lit('"')))
    )
    headers = tokenized.filter(F.col("line_no") == 1).select(
        "file_name", header_names.alias("headings")
    )

    def get_field(header: str) -> Column:
        return field_value(
            "fields", F.array_position("headings", header).cast("int") - 1
        )

    data_rows = tokenized.filter((F.col("line_no") > 1) & ~is_blank("line_text"))
    well_formed = well_quoted & (F.size("fields") <= F.size("headings"))
    return lookup(data_rows, headers, "file_name", salt_by="line_no").select(
        *LINE_KEY,
        "line_text",
        well_formed.alias("well_formed"),
        *_convert_product_columns(get_field),
    )


def master_from_raw(raw_df: DataFrame) -> DataFrame:
    """Build the typed master, with normalised codes, from ``row_no`` and ``raw_*`` columns."""
    typed_df = raw_df.select(
        "row_no",
        *_convert_product_columns(lambda header: F.col(f"raw_{header.lower()}")),
    )
    return typed_df.withColumn("pcode", normalize_code("pcode"))


def master_from_price_lists(products: DataFrame) -> DataFrame:
    """Build the master, with normalised codes, from well-formed lines in file and line order."""
    typed_df = with_position(products, "row_no").select("row_no", *PRODUCT_COLUMNS)
    return checkpoint(typed_df.withColumn("pcode", normalize_code("pcode")))


def contains_price_lists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is text rather than a ``.parquet`` table of raw fields."""
    return not path.endswith(".parquet") and path_exists(spark, path)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the master from price lists or a table. A missing ``path`` gives an empty DataFrame."""
    if contains_price_lists(spark, path):
        products = parse_product_lines(read_lines(spark, path))
        return master_from_price_lists(products.filter("well_formed"))
    return master_from_raw(read_optional(spark, path, SCHEMAS["product_master"]))


def _convert_product_columns(get_field: Callable[[str], Column]) -> list[Column]:
    return [
        convert(get_field(header)).alias(name)
        for header, (name, convert) in PRODUCT_HEADINGS.items()
    ]
