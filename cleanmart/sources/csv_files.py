"""Read and write RFC 4180 CSV: doubled inner quotes, literal backslashes and no trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructType,
)

from cleanmart.functions.delimited import NULL_TOKENS
from cleanmart.functions.numbers import coerce_decimal, coerce_integer, coerce_number
from cleanmart.functions.values import quoted
from cleanmart.operators.columns import normalize_headers
from cleanmart.operators.inference import convert_inferred_types

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrite ``path`` with CSV files, each with a header row.

    A field is quoted only if it contains a comma, a quote or a line break, unless ``quote_all`` is
    set. Nulls and empty strings are both written as empty fields.
    """
    df.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", quoteAll=quote_all, emptyValue=""
    )


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Write CSV with every field quoted, as data mining tools expect."""
    write_csv(df, path, quote_all=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Empty fields become null; malformed rows raise an error."""
    reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read external delimited files with a header row, treating ``NULL_TOKENS`` as null.

    Fields are cast to ``schema`` by position, and invalid values become null. Without a schema,
    each column is inferred as the narrowest type that fits all its values. ``multi_line`` allows
    line breaks in quoted fields, but limits parallelism to one task per file. For files that may
    have malformed quoting, use ``sources.feeds``.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, sep=separator, multiLine=multi_line
    )
    columns = [F.col(quoted(name)) for name in raw_df.columns]
    values = [F.when(~column.isin(*NULL_TOKENS), column) for column in columns]
    if schema is None:
        return convert_inferred_types(raw_df.select(*values).toDF(*raw_df.columns))
    converted = [
        _convert(value, field.dataType)
        for value, field in zip(values, schema, strict=True)
    ]
    return raw_df.select(*converted).toDF(*schema.names)


def restage_csv(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    separator: str = ",",
    uppercase_headers: bool = False,
) -> None:
    """Rewrite delimited text as comma-separated, typed and minimally quoted CSV."""
    df = read_delimited(spark, source_path, separator)
    write_csv(normalize_headers(df) if uppercase_headers else df, target_path)


def _convert(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return coerce_decimal(column, data_type.precision, data_type.scale)
    if isinstance(data_type, IntegralType):
        return coerce_integer(column).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return coerce_number(column).try_cast(data_type)
    return column.try_cast(data_type)
