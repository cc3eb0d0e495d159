"""Test helpers for order-insensitive row comparison and column expression evaluation."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from cleanmart.sources.datasets import SCHEMAS, dataset_path
from cleanmart.sources.tables import literal_table

SIGNIFICANT_DIGITS = 9


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence | Mapping]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Expected rows are tuples in column order, or mappings with a key for every column.
    """
    expected_rows = [
        [row[name] for name in df.columns] if isinstance(row, Mapping) else row
        for row in expected
    ]
    actual_rows = _to_multiset(rows(df))
    expected_rows = _to_multiset(expected_rows)
    unexpected = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nmissing: {missing[:5]}"


def create_indexed_df(
    spark: SparkSession, data: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with a zero-based row index as its first column, ``at``."""
    return literal_table(
        spark, [(index, *row) for index, row in enumerate(data)], f"at int, {schema}"
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    df = literal_table(spark, enumerate(values), f"position int, value {data_type}")
    # Repartition so Spark generates code for the expression instead of constant-folding it.
    results = rows(
        df.repartition(2).select("position", column_fn("value").alias("result"))
    )
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's ``rows_read`` and ``rows_shuffled``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for info in map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        # Skipped stages run no tasks and are soon evicted from the status store in long sessions.
        if info and info.numCompletedTasks:
            stage = status_store.lastStageAttempt(info.stageId)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )


def _to_multiset(data: Iterable[Sequence]) -> Counter:
    def round_if_float(value: Any) -> Any:
        return (
            float(f"{value:.{SIGNIFICANT_DIGITS}g}")
            if isinstance(value, float)
            else value
        )

    return Counter(tuple(map(round_if_float, row)) for row in data)
