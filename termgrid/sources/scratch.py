"""Materialise intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer accurate
size statistics, so Spark broadcasts it only when it is actually small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termgrid.session import SKEW_SETTINGS, configured, run_concurrently
from termgrid.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="termgrid-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory. Paths are grouped by application so they can expire together."""
    return f"{shared_folder(spark)}/termgrid-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so they do not accumulate in streaming jobs."""
    scratch_paths: list[str] = []
    token = _temporary_paths.set(scratch_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a `new_folder` path that is deleted when the enclosing `temporary_tables` context exits."""
    path = new_folder(spark, prefix)
    _temporary_paths.get([]).append(path)
    return path


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it."""
    path = scratch_folder(df.sparkSession, "step")
    with configured(df.sparkSession, SKEW_SETTINGS):
        # Dictionary encoding would make a table with many rows look small enough to broadcast.
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression=compression
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialise, df) for df in dfs)
    )


def materialise_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialise `df` and compute an aggregate metric in the same job, for use as a convergence check."""
    observation = Observation()
    materialised = materialise(df.observe(observation, metric.alias("measure")))
    return materialised, observation.get["measure"]


def materialise_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialise `df` and count the rows matching `condition` in the same job."""
    return materialise_with_metric(df, F.expr(f"count_if({condition})"))
