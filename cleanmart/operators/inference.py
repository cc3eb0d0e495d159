"""Infer the data types and date formats of string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.dates import (
    parse_inferable_formats,
    parse_dayfirst,
    parse_month_year_day,
)
from cleanmart.functions.numbers import coerce_integer, coerce_number
from cleanmart.functions.text import coerce_text
from cleanmart.functions.values import encode_values, quoted
from cleanmart.operators.profiling import ColumnIndex, Tables, count_rows
from cleanmart.operators.skew import lookup

_CONVERSIONS = {
    "bigint": coerce_integer,
    "double": coerce_number,
    "string": coerce_text,
}


def infer_column_types(tables: Tables) -> DataFrame:
    """Count each column's integers, numbers and dates, and infer the narrowest compatible type.

    All rows are counted, but each distinct value is parsed only once.
    """

    def count_non_null(expr: Column) -> Column:
        return count_rows(expr.isNotNull())

    columns = ColumnIndex(tables)
    value = F.col("field_value")
    values_by_column = columns.frequencies().groupBy("column_no")
    counts = values_by_column.agg(
        count_non_null(value).alias("filled_count"),
        count_non_null(coerce_integer(value)).alias("whole_count"),
        count_non_null(coerce_number(value)).alias("number_count"),
        count_non_null(parse_dayfirst(value)).alias("web_date_count"),
        count_non_null(parse_month_year_day(value)).alias("catalog_date_count"),
    )
    non_null_count = F.nullif("filled_count", F.lit(0))
    inferred_type = (
        F.when(F.col("whole_count") == non_null_count, "bigint")
        .when(F.col("number_count") == non_null_count, "double")
        .otherwise("string")
    )
    return columns.with_names(counts.withColumn("inferred_type", inferred_type))


def convert_inferred_types(df: DataFrame) -> DataFrame:
    """Convert each string column to the type inferred by ``infer_column_types``."""
    types = dict(
        infer_column_types({"": df}).select("column_name", "inferred_type").collect()
    )
    return df.select(
        *(_CONVERSIONS[types[name]](quoted(name)).alias(name) for name in df.columns)
    )


def parse_inferred(
    df: DataFrame, column: str, order: str, into: str, per: str | None = None
) -> DataFrame:
    """Parse dates using the format of the first parseable value, month first if ambiguous.

    One format is inferred for each value of ``per``, or else for the whole table, and is added as
    the ``layout`` column. Values that do not match it parse to null.
    """
    parsed_by_format = parse_inferable_formats(column)
    group_keys = [per] if per else []
    texts = df.groupBy(*group_keys, column).agg(F.min(order).alias(order))
    matched_format = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in parsed_by_format.items())
    )
    first_format = F.min_by(
        "layout", F.when(F.isnotnull("layout"), F.col(order))
    ).alias("layout")
    formats = (
        texts.withColumn("layout", matched_format)
        .groupBy(*group_keys)
        .agg(first_format)
    )
    if per:
        return lookup(df, formats, per).withColumn(
            into, encode_values("layout", parsed_by_format)
        )
    date_format = formats.first()["layout"]
    parsed = parsed_by_format.get(date_format, F.lit(None).cast("timestamp_ntz"))
    return df.withColumns({"layout": F.lit(date_format).cast("string"), into: parsed})
