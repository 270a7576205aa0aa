"""Spark helpers shared by the corpus operators."""

import ctypes
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termgrid.session import configured
from termgrid.sources.scratch import materialise

MAX_BROADCAST_IDS = 2_000_000
TASK_NUMBER_BITS = 32

STEP_SETTINGS = {
    # Shuffle files are as large as the corpus and are no longer needed once a step's output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches only waste memory in the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

Batches = Iterator[pa.RecordBatch]


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` to shared storage, where it survives executor loss, and return a DataFrame that reads it back."""
    with configured(df.sparkSession, STEP_SETTINGS):
        return materialise(df, compression="zstd")


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `function` with `mapInArrow` and release unused memory at the end of each task."""

    def map_partition(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(map_partition, schema)


def generate_unique_ids() -> Iterator[int]:
    """Generate monotonically increasing ids that are unique within the stage and deterministic across task retries."""
    return count(TaskContext.get().partitionId() << TASK_NUMBER_BITS)


def release_memory() -> None:
    """Return freed memory to the OS. An idle worker would otherwise retain it while the executor's JVM needs it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Runs a count; `df` should be narrow and materialised."""
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in the materialised table `ids`, using null-safe equality."""
    return _join_ids(docs, ids, "left_semi", max_broadcast_rows)


def anti_join_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in the materialised table `ids`, using null-safe equality."""
    return _join_ids(docs, ids, "left_anti", max_broadcast_rows)


def _join_ids(
    docs: DataFrame, ids: DataFrame, how: str, max_broadcast_rows: int
) -> DataFrame:
    join_keys = broadcast_if_small(ids.select("doc_id"), max_broadcast_rows)
    return docs.alias("docs").join(
        join_keys.alias("listed"), F.expr("docs.doc_id <=> listed.doc_id"), how
    )
