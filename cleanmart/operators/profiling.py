"""Exact column profiles, with one output row per column.

Tables are first aggregated to one row per column and distinct value. All statistics, including
quartiles, are weighted aggregates of these frequencies, so no single task handles an entire column.
A histogram locates the quartiles, and only the values in those few bins are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from cleanmart.checkpoints import MeasuredDataFrame, checkpoint, measure
from cleanmart.concurrency import run_in_parallel
from cleanmart.functions.numbers import coerce_number
from cleanmart.functions.values import any_of, quoted
from cleanmart.operators.ordering import rank_within, running_total, union_sources
from cleanmart.operators.skew import lookup

Tables = Mapping[str, DataFrame]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_COUNT_COLUMNS = ["row_count", "null_count", "distinct_count", "top_value", "top_count"]
_STAT_COLUMNS = [
    "number_count",
    "mean",
    "variance",
    "stddev",
    "min_value",
    *QUARTILES,
    "max_value",
]
# Binary search depth. Each column's distinct numbers are split into 2**steps roughly equal bins.
_BIN_SEARCH_STEPS = 7
_BIN_KEY = ["column_no", "bin"]


@dataclass(frozen=True)
class ColumnIndex:
    """Maps every column in ``tables`` except ``order`` to an integer ID used during shuffles."""

    tables: Tables
    order: str | None = None

    def frequencies(self) -> DataFrame:
        """Return ``row_count`` and ``first_seen`` per ``column_no`` and string ``field_value``.

        Every column has a row for null, even if its count is zero.
        """
        columns, unpivoted_dfs = self._listed(), []
        for table, df in self.tables.items():
            stack_args = [
                f"{column_no}, string({quoted(name)})"
                for column_no, (source_table, name) in enumerate(columns)
                if source_table == table
            ]
            stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, field_value)"
            unpivoted_dfs.append(
                df.selectExpr(f"{self.order or 0} AS position", stack_sql)
            )
        placeholders = unpivoted_dfs[0].sparkSession.range(
            len(columns), numPartitions=1
        )
        return (
            union_sources(
                *unpivoted_dfs, placeholders.selectExpr("int(id) AS column_no")
            )
            .groupBy("column_no", "field_value")
            .agg(
                F.count("position").alias("row_count"),
                F.min("position").alias("first_seen"),
            )
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace ``column_no`` with leading ``table_name`` and ``column_name`` columns."""
        table_names, column_names = zip(*self._listed(), strict=True)
        return df.select(
            F.lit(list(table_names))[F.col("column_no")].alias("table_name"),
            F.lit(list(column_names))[F.col("column_no")].alias("column_name"),
            "*",
        ).drop("column_no")

    def _listed(self) -> list[tuple[str, str]]:
        return [
            (table, name)
            for table, df in self.tables.items()
            for name in df.columns
            if name != self.order
        ]


def count_rows(condition: Column) -> Column:
    """Sum ``row_count`` over the frequency table rows that satisfy ``condition``."""
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def build_frequency_tables(tables: Tables, order: str) -> DataFrame:
    """Return each column's non-null values with ``frequency_rank``, breaking ties by first seen."""
    column_index = ColumnIndex(tables, order)
    counts = column_index.frequencies().dropna(subset="field_value")
    sort_keys = [F.desc("row_count"), "first_seen"]
    ranked_df = rank_within(counts, sort_keys, "frequency_rank", within=["column_no"])
    return column_index.with_names(ranked_df)


def profile(tables: Tables, order: str | None = None) -> DataFrame:
    """Compute counts, cardinality, the most frequent value and numeric statistics for each column.

    Frequency ties are broken by first occurrence in ``order`` if given, else by smallest value.
    Uses sample variance and linearly interpolated quartiles.
    """
    column_index = ColumnIndex(tables, order)
    frequencies = checkpoint(
        column_index.frequencies().withColumn("number", coerce_number("field_value"))
    )
    numeric_df = frequencies.dropna(subset="number").select(
        "column_no", "number", "row_count"
    )
    totals = measure(_compute_totals(frequencies))
    report = totals.df.join(
        _compute_dispersion(numeric_df, totals), "column_no", "left"
    )
    return column_index.with_names(
        report.select("column_no", *_COUNT_COLUMNS, *_STAT_COLUMNS)
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``row_count`` and ``filled_count`` in a single scan."""
    dtypes = dict(df.dtypes)
    return aggregate_columns(
        df,
        data_type=lambda name: F.lit(dtypes[name]),
        row_count=lambda name: F.count("*"),
        filled_count=F.count,
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count``."""
    return aggregate_columns(df, null_count=lambda name: F.count_if(F.isnull(name)))


def numeric_variance(df: DataFrame) -> DataFrame:
    """Return the sample ``variance`` of each numeric column."""
    return aggregate_columns(
        _select_columns_by_type(df, NumericType), variance=F.var_samp
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact ``distinct_count``, excluding nulls."""
    return _count_values(df).select("column_name", "distinct_count")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return count, mean, variance, stddev, min, max and exact quartiles per numeric column."""
    return profile({"": _select_columns_by_type(df, NumericType)}).select(
        "column_name", *_STAT_COLUMNS
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Return counts, cardinality and the most frequent value for each string column."""
    return _count_values(_select_columns_by_type(df, StringType))


def aggregate_columns(
    df: DataFrame, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Apply ``aggregates`` to every column in a single scan, returning one row per column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(aggregate(name).alias(alias) for alias, aggregate in aggregates.items()),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("rows")).select(F.inline("rows"))


def _select_columns_by_type(df: DataFrame, data_type: type[DataType]) -> DataFrame:
    return df.select(
        *(quoted(f.name) for f in df.schema if isinstance(f.dataType, data_type))
    )


def _count_values(df: DataFrame) -> DataFrame:
    column_index = ColumnIndex({"": df})
    counts = column_index.frequencies().groupBy("column_no").agg(*_count_aggregates())
    return column_index.with_names(counts).drop("table_name")


def _count_aggregates() -> list[Column]:
    is_not_null = F.isnotnull("field_value")
    sort_key = F.when(
        is_not_null, F.struct(-F.col("row_count"), "first_seen", "field_value")
    )
    return [
        F.sum("row_count").alias("row_count"),
        count_rows(~is_not_null).alias("null_count"),
        F.count("field_value").alias("distinct_count"),
        F.min(sort_key)["field_value"].alias("top_value"),
        F.max(F.when(is_not_null, F.col("row_count")).otherwise(0)).alias("top_count"),
    ]


def _compute_totals(frequencies: DataFrame) -> DataFrame:
    number_count = count_rows(F.isnotnull("number"))
    num_bins = 2**_BIN_SEARCH_STEPS
    probabilities = [i / num_bins for i in range(1, num_bins)]
    return frequencies.groupBy("column_no").agg(
        *_count_aggregates(),
        number_count.alias("number_count"),
        F.try_divide(F.sum(F.col("number") * F.col("row_count")), number_count).alias(
            "mean"
        ),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.percentile_approx("number", probabilities, accuracy=2 * num_bins).alias(
            "bin_bounds"
        ),
    )


def _compute_dispersion(numeric_df: DataFrame, totals: MeasuredDataFrame) -> DataFrame:
    """Compute the variance around the precomputed mean and the quartiles from one histogram.

    Only the bin boundaries are approximate. They affect how much data is sorted, not the result.
    """
    column_stats = totals.project("column_no", "number_count", "mean", "bin_bounds")
    binned_df = _with_bin(lookup(numeric_df, column_stats, "column_no"))
    squared_deviations = F.col("row_count") * (F.col("number") - F.col("mean")) ** 2
    aggregates = F.sum("row_count").alias("rows"), F.sum(squared_deviations).alias(
        "squares"
    )
    histogram = checkpoint(
        binned_df.groupBy(*_BIN_KEY, "number_count").agg(*aggregates)
    )
    variances, quartiles = run_in_parallel(
        numeric_df.sparkSession,
        lambda: measure(_compute_variances(histogram)),
        lambda: _compute_quartiles(
            binned_df.select(*_BIN_KEY, "number", "row_count"), histogram
        ),
    )
    return lookup(quartiles, variances, "column_no")


def _with_bin(numeric_df: DataFrame) -> DataFrame:
    """Add ``bin``, the count of ``bin_bounds`` at or below each number, using binary search."""
    binned_df = numeric_df.withColumn("bin", F.lit(0))
    for step in reversed(range(_BIN_SEARCH_STEPS)):
        candidate_bin = F.col("bin") + 2**step
        meets_bound = F.col("number") >= F.element_at("bin_bounds", candidate_bin)
        binned_df = binned_df.withColumn(
            "bin", F.when(meets_bound, candidate_bin).otherwise(F.col("bin"))
        )
    return binned_df


def _compute_variances(histogram: DataFrame) -> DataFrame:
    variance = F.try_divide(F.sum("squares"), F.sum("rows") - 1)
    return histogram.groupBy("column_no").agg(
        variance.alias("variance"), F.sqrt(variance).alias("stddev")
    )


def _compute_quartiles(binned_df: DataFrame, histogram: DataFrame) -> DataFrame:
    """Compute exact quartiles by sorting only the bins they depend on (at most six per column)."""
    positions = {
        name: (F.col("number_count") - 1) * probability
        for name, probability in QUARTILES.items()
    }
    bin_rows = F.col("rows")
    rows_before = F.col("rows_before")

    def get_value_at(position: Column) -> Column:
        return F.min(
            F.when(rows_before + F.col("rows_so_far") > position, F.col("number"))
        )

    def interpolate_quantile(position: Column) -> Column:
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    def overlaps_bin(position: Column) -> Column:
        return (rows_before <= F.ceil(position)) & (
            F.floor(position) < rows_before + bin_rows
        )

    bin_window = Window.partitionBy("column_no").orderBy("bin")
    quartile_bins = (
        histogram.withColumn("rows_before", F.sum(bin_rows).over(bin_window) - bin_rows)
        .filter(any_of(map(overlaps_bin, positions.values())))
        .select(*_BIN_KEY, "number_count", "rows_before")
    )
    # Checkpoint because a global sort reads its input twice.
    candidates = checkpoint(lookup(binned_df, quartile_bins, _BIN_KEY, "inner"))
    return (
        running_total(candidates, ["number"], "row_count", "rows_so_far", _BIN_KEY)
        .groupBy("column_no", "number_count")
        .agg(
            *(
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
        .drop("number_count")
    )
