"""Exactly-once building blocks for `foreachBatch`.

Streaming state is held in Spark's state store, which looks up only the keys in each micro-batch. Late rows must never
be dropped, so there is no watermark to bound the state and it is stored on disk.

A *log* is a plain Parquet table partitioned by batch ID. Writes are idempotent: if Spark replays a batch after a
restart, its existing partition is left unchanged. The checkpoint shares a root with the output because batch IDs are
only meaningful relative to that checkpoint.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termgrid.session import configured
from termgrid.sources import files
from termgrid.sources.scratch import temporary_tables
from termgrid.sources.tables import empty_table, read_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share this memory limit, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The query triggers every `interval` (e.g. "10 minutes"), or processes the available data and stops if no interval
    is given. For streaming aggregations, each batch contains only the updated groups.
    """
    # Spark disables AQE for stateful streams. The jobs in `process_batch` are stateless and need it to handle skew.
    aqe_conf = {
        "spark.sql.adaptive.enabled": stream.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )
    }

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with configured(batch_df.sparkSession, aqe_conf), temporary_tables(
            batch_df.sparkSession
        ):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    with configured(stream.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{root}/checkpoint").start()


def append_to_log(root: str, name: str, df: DataFrame, batch_id: int) -> None:
    """Atomically append a batch to a log, unless a previous attempt already committed it.

    `df` is evaluated either way, because the state store is only updated when the batch is computed.
    """
    files.create_folder_atomically(
        df.sparkSession, f"{root}/{name}/batch_id={batch_id}", df.write.parquet
    )


def read_log(
    spark: SparkSession, root: str, name: str, schema: StructType
) -> DataFrame:
    """Read all committed batches in a single scan, including the `batch_id` column."""
    path = f"{root}/{name}"
    log_schema = StructType([*schema]).add("batch_id", "long")
    return (
        read_table(spark, path, log_schema)
        if files.exists(spark, path)
        else empty_table(spark, log_schema)
    )


class LiveTable(NamedTuple):
    """A merge-on-read table maintained by a streaming aggregation.

    Each batch appends its updated groups to a log, and reads select the latest row per key. Write cost therefore
    scales with batch size, and files are never rewritten.

    Attributes:
        name: Name of the log.
        source: Schema of the input stream.
        keys: Grouping columns used by `aggregate`.
        aggregate: Aggregation applied to the input stream.
        finish: Optional read-time transform of the current aggregates, for logic that spans neighbouring groups.
    """

    name: str
    source: StructType
    keys: Sequence[str]
    aggregate: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] | None = None

    def keep(
        self, stream: DataFrame, root: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that maintains the table at `root`."""

        def append_updates(updates_df: DataFrame, batch_id: int) -> None:
            append_to_log(root, self.name, updates_df.hint("rebalance"), batch_id)

        return start(self.aggregate(stream), root, append_updates, interval)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table as of the last committed batch."""
        schema = self.aggregate(empty_table(spark, self.source)).schema
        values = F.struct(*(name for name in schema.names if name not in self.keys))
        latest_df = (
            read_log(spark, root, self.name, schema)
            .groupBy(*self.keys)
            .agg(F.max_by(values, "batch_id"))
        )
        aggregates_df = (
            latest_df.toDF(*self.keys, "latest")
            .select(*self.keys, "latest.*")
            .select(*schema.names)
        )
        return self.finish(aggregates_df) if self.finish else aggregates_df
