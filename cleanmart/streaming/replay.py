"""Replay an archived table as a series of deliveries, to rebuild a streaming job's output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import new_scratch_path


def arrival_time() -> Column:
    """Return ``received_at`` as epoch seconds, independent of the session time zone."""
    return F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)"
    )


def split_deliveries(
    df: DataFrame, position: Column, count: int = 2
) -> list[DataFrame]:
    """Split ``df`` into up to ``count`` equal-width ranges of ``position``, a non-null integer."""
    min_pos, max_pos = df.agg(F.min(position), F.max(position)).first()
    if min_pos is None:
        return [df]
    boundaries = [
        min_pos + (max_pos + 1 - min_pos) * i // count for i in range(count + 1)
    ]
    ranges = [(start, end) for start, end in pairwise(boundaries) if start < end]
    return [df.filter(position.between(start, end - 1)) for start, end in ranges]


def deliver(rows: DataFrame, landing: str) -> None:
    """Append rows to a landing directory as new Parquet files."""
    rows.write.parquet(landing, mode="append")


def replay(
    spark: SparkSession,
    deliveries: Sequence[DataFrame],
    job: Callable[[SparkSession, str, str], DataFrame],
    write_delivery: Callable[[DataFrame, str], None] = deliver,
) -> DataFrame:
    """Write the deliveries in order, running ``job(spark, landing, output_dir)`` after each.

    Uses fresh landing and output directories. Returns the result of the last run.
    """
    replay_dir = new_scratch_path(spark, "replay")
    for delivery in deliveries:
        write_delivery(delivery, f"{replay_dir}/landing")
        result = job(spark, f"{replay_dir}/landing", f"{replay_dir}/output")
    return result
