"""Spark session setup, configuration and execution helpers."""

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# For writes partitioned by term. Rows are much larger in memory than in shuffle files, so keep shuffle partitions
# small. Each task then handles few terms and can keep one writer open per term instead of sorting by term.
WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# For iterating over tables that grow with the input. Broadcasts would collect them to the driver on every iteration.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# None of these settings affects results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **SKEW_SETTINGS,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Schedules and listings compress about 20x, so Spark's default minimum sizes would leave cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each write task handles few terms, so it can keep one writer open per term instead of sorting by term.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming output tables have hundreds of small directories; by default Spark runs one listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_active_writes: Counter[SparkSession] = Counter()
_write_settings: dict[SparkSession, ExitStack] = {}
_writes_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("termgrid").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Overrides are session-wide, so they must not affect query results."""
    previous_settings = {
        name: old
        for name, value in settings.items()
        if (old := spark.conf.get(name, None)) != value
    }
    for name in previous_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def writing_by_term(spark: SparkSession) -> Iterator[None]:
    """Apply `WRITE_SETTINGS` until the session's last concurrent write finishes.

    A write planned without a sort fails if concurrent output writers are disabled before it starts.
    """
    with _writes_lock:
        if not _active_writes[spark]:
            _write_settings[spark] = ExitStack()
            _write_settings[spark].enter_context(configured(spark, WRITE_SETTINGS))
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _write_settings.pop(spark).close()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` while several outputs are written from it. Cached blocks are recomputed after executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def pickle_by_value(function: Callable[..., T]) -> Callable[..., T]:
    """Register the module of `function` for pickling by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
