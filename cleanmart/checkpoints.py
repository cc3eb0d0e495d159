"""Checkpoint intermediate results to shared storage so they survive executor loss.

All files are written under ``spark.checkpoint.dir``. Sizes are collected as observed metrics
during checkpointing, so choosing a join strategy needs no extra pass over the data.
"""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cleanmart.filesystem import resolve_hadoop_path
from cleanmart.functions.values import ColumnOrName, quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
BYTES_PER_FIELD = 8
# Spark applies its broadcast threshold to compressed files, while sizes here are uncompressed.
COMPRESSION_RATIO = 4

Job = Callable[..., DataFrame]

_folder_lock = threading.Lock()
_scope_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


@dataclass(frozen=True)
class MeasuredDataFrame:
    """A checkpointed DataFrame with its exact row count and uncompressed size."""

    df: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return fits_broadcast(self.df.sparkSession, self.size_bytes)

    def project(self, /, *names: str, **aliases: ColumnOrName) -> MeasuredDataFrame:
        """Select or rename columns, keeping the recorded size as an upper bound."""
        return replace(
            self, df=self.df.select(*names, *aliases.values()).toDF(*names, *aliases)
        )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage, setting it if needed."""
    sc = spark.sparkContext
    with _folder_lock:
        if checkpoint_dir := sc.getCheckpointDir():
            return checkpoint_dir
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not base_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not base_dir:
            base_dir = tempfile.mkdtemp(prefix="cleanmart-")
            atexit.register(shutil.rmtree, base_dir, ignore_errors=True)
        sc.setCheckpointDir(base_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the scratch scope exits."""
    path = f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _scope_scratch_paths.get([]).append((spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the checkpoints and scratch directories created in this scope on exit.

    Use as a context manager or decorator around code that writes its results elsewhere.
    DataFrames that read the scratch files must not be used outside the scope.
    """
    scratch_paths: list[tuple[SparkSession, str]] = []
    token = _scope_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scope_scratch_paths.reset(token)
        for spark, path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def with_scratch_scope(label: str) -> Callable[[Job], Job]:
    """Decorate a function to materialize its result and delete its intermediate files."""

    def decorator(func: Job) -> Job:
        @functools.wraps(func)
        def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
            caller_context = copy_context()
            with scratch_scope():
                return caller_context.run(scratch_table, func(*args, **kwargs), label)

        return wrapper

    return decorator


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _scope_scratch_paths.get([]).append((df.sparkSession, path))
    return checkpointed_df


def checkpoint_with(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the aggregates in ``metrics`` during the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def measure(df: DataFrame | MeasuredDataFrame) -> MeasuredDataFrame:
    """Checkpoint ``df`` and record its row count and size, unless it is already measured."""
    if isinstance(df, MeasuredDataFrame):
        return df
    saved_df, stats = checkpoint_with(
        df, rows=F.count("*"), size=F.sum(row_size_bytes(df.schema))
    )
    return MeasuredDataFrame(saved_df, stats["rows"], stats["size"] or 0)


def scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Unlike a checkpoint, the table supports column pruning and has fresh size statistics. Iterative
    jobs need those: Spark's estimates multiply with every join, and a checkpoint preserves them.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an uncompressed size is within the session's broadcast threshold."""
    setting = spark.conf.get(BROADCAST_SETTING).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    threshold = int(amount) * 1024 ** ("", "k", "m", "g", "t").index(unit)
    return size_bytes <= threshold * COMPRESSION_RATIO


def row_size_bytes(schema: StructType) -> Column:
    """Return an expression for the uncompressed size in bytes of a row with ``schema``."""
    size_exprs = [
        _value_size_sql(quoted(field.name), field.dataType) for field in schema
    ]
    return F.expr(" + ".join(size_exprs))


def _value_size_sql(path: str, data_type: DataType) -> str:
    terms = [f"{BYTES_PER_FIELD}L"]
    if isinstance(data_type, StructType):
        terms += [
            _value_size_sql(f"{path}.{quoted(f.name)}", f.dataType) for f in data_type
        ]
    elif isinstance(data_type, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({path}), 0)")
    elif isinstance(data_type, (ArrayType, MapType)):
        terms.append(f"coalesce(octet_length(to_json({path})), 0)")
    return " + ".join(terms)
