"""Run streaming queries over the available files, with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cleanmart.checkpoints import scratch_scope
from cleanmart.filesystem import path_exists
from cleanmart.operators.columns import tag_source
from cleanmart.operators.ordering import union_sources
from cleanmart.session import default_settings
from cleanmart.sources.datasets import RAW_ORDERS
from cleanmart.sources.feeds import FEEDS
from cleanmart.sources.tables import read_optional, stream_reader

# Keep unbounded state in RocksDB on the executors' disks rather than on the JVM heap.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchedTable:
    """A Parquet table with one partition per micro-batch.

    Spark may retry a batch after a restart. Each batch overwrites its own partition, so writes are
    idempotent.
    """

    spark: SparkSession
    path: str
    columns: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``df``."""
        df.write.parquet(f"{self.path}/batch_id={batch_id}", mode="overwrite")

    def has(self, batch_id: int) -> bool:
        """Return whether a ``_SUCCESS`` marker confirms that the batch was fully written."""
        return path_exists(self.spark, f"{self.path}/batch_id={batch_id}/_SUCCESS")

    def read(self) -> DataFrame:
        """Return all rows with their ``batch_id``, or an empty DataFrame before the first batch."""
        return read_optional(self.spark, self.path, f"{self.columns}, batch_id bigint")


def stream_raw_orders(spark: SparkSession, landing: str) -> DataFrame:
    """Stream raw orders from the Parquet files in ``landing``."""
    return stream_reader(spark, RAW_ORDERS).parquet(landing)


def stream_both_feeds(spark: SparkSession, landing: str) -> DataFrame:
    """Stream ``<landing>/web`` and ``<landing>/catalog``, tagging each row with its ``feed``."""
    streams = [
        tag_source(
            stream_raw_orders(spark, f"{landing}/{feed.name}"), "feed", feed.name
        )
        for feed in FEEDS
    ]
    return union_sources(*streams)


def run_available_now(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    large_state: bool = False,
) -> None:
    """Resume from ``checkpoint_dir``, process all available data, then stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(write_batch)
    )
    # A query copies the session config at startup, so the settings are only needed for start().
    with default_settings(
        stream.sparkSession, DISK_STATE_SETTINGS if large_state else {}
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
