"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

import dataclasses
import logging
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from cleanmart.filesystem import has_matching_files, path_exists, rename
from cleanmart.functions.values import quoted
from cleanmart.operators.columns import ensure_columns

logger = logging.getLogger(__name__)

# Sibling directory that archives a replaced table's files until their owner deletes them.
RETIRED_FOLDER = "_retired"
# Maximum input size per micro-batch, so that a backlog is processed in several batches.
MAX_BATCH_BYTES = 256 << 30
COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class ParquetTable:
    """An appendable Parquet table stored in a directory. Concurrent writers are not supported.

    ``partitions`` maps partition column names to SQL expressions over the table's columns. Files
    are sorted by ``sort_by``, so that filters on those columns skip most row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sort_by: Sequence[str] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._finish_replacing()
        if not path_exists(self.spark, self.path):
            # An empty partitioned write would produce no file to infer the schema from.
            partition_dir = "/".join(
                [self.path, *(f"{name}=0" for name in self.partitions)]
            )
            literal_table(self.spark, [], self.schema).write.parquet(partition_dir)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in the result.

        ``where`` may also reference the ``partitions`` columns, which enables partition pruning.
        """
        self._finish_replacing()
        partition_fields = [StructField(name, LongType()) for name in self.partitions]
        df = read_optional(
            self.spark, self.path, StructType([*self.schema, *partition_fields])
        )
        if where is not None and self._is_partitioned():
            return df.where(where).drop(*self.partitions)
        derived_df = self._with_partitions(df)
        return (derived_df if where is None else derived_df.where(where)).drop(
            *self.partitions
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df``, keeping only the table's columns, and return the number of rows added."""
        self._finish_replacing()
        target = (
            self if self._is_partitioned() else dataclasses.replace(self, partitions={})
        )
        metrics = Observation()
        observed_df = ensure_columns(df, self.schema).observe(
            metrics, F.count("*").alias("rows")
        )
        target._write(target._with_partitions(observed_df))
        row_count = metrics.get["rows"]
        logger.info("Added %d rows to %s", row_count, self.path)
        return row_count

    def replace(self, df: DataFrame, expected_rows: int) -> None:
        """Overwrite the table with ``df`` in compacted files. ``df`` may read from this table.

        The new files are written to a sibling staging directory, and their row count is validated
        before any existing file is touched. The directories are then swapped by renaming; an
        interrupted swap is completed on the next access. Requires atomic directory renames.
        """
        staging = dataclasses.replace(
            self, path=f"{self.path}.draft-{uuid.uuid4().hex}"
        )
        output_df = self._with_partitions(ensure_columns(df, self.schema))
        staging._write(output_df.hint("rebalance", *self.partitions))
        if (actual_rows := staging.read().count()) != expected_rows:
            raise RuntimeError(
                f"{staging.path} has {actual_rows} rows instead of {expected_rows}"
            )
        rename(self.spark, staging.path, f"{self.path}.ready")
        self._finish_replacing()

    def _finish_replacing(self) -> None:
        if path_exists(self.spark, ready_path := f"{self.path}.ready"):
            if path_exists(self.spark, self.path):
                parent, name = self.path.rsplit("/", 1)
                rename(
                    self.spark,
                    self.path,
                    f"{parent}/{RETIRED_FOLDER}/{name}-{time.time_ns()}",
                )
            rename(self.spark, ready_path, self.path)

    def _is_partitioned(self) -> bool:
        """Check for a partitioned layout. A table created unpartitioned stays so until replaced."""
        return bool(self.partitions) and not has_matching_files(
            self.spark, self.path, "*.parquet"
        )

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        partition_exprs = [
            f"{expr} AS {name}" for name, expr in self.partitions.items()
        ]
        return rows.selectExpr(*map(quoted, self.schema.names), *partition_exprs)

    def _write(self, rows: DataFrame) -> None:
        if sort_columns := [*self.partitions, *self.sort_by]:
            rows = rows.sortWithinPartitions(*sort_columns)
        rows.write.parquet(self.path, mode="append", partitionBy=list(self.partitions))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, via Arrow so Spark knows their count and size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_optional(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, falling back to an empty DataFrame only if the path does not exist."""
    if not path_exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that processes every new file, regardless of its age.

    By default Spark skips a file that was last modified a week before the newest one it has seen.
    """
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": MAX_BATCH_BYTES}
    return spark.readStream.schema(schema).options(**options)


def stage_compression(spark: SparkSession) -> str:
    """Return the session's codec, defaulting to zstd, which compresses increasing numbers well."""
    return spark.conf.get(COMPRESSION_SETTING, None) or "zstd"


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a pipeline stage's output and read it back."""
    df.write.parquet(
        path, mode="overwrite", compression=stage_compression(df.sparkSession)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
