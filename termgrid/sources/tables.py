"""Read and write Parquet tables with explicit schemas, either unpartitioned or partitioned by term."""

import logging
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termgrid import schemas
from termgrid.functions.terms import (
    MAX_TERMS,
    Terms,
    in_terms,
    in_exact_terms,
    standard_terms,
)
from termgrid.session import writing_by_term
from termgrid.sources import files

logger = logging.getLogger(__name__)

# A partition column with this name is used only for file layout and is not part of the table schema.
BUCKET = "bucket"

# Parquet skips row groups and pages using min/max statistics. Timetable rows are so small that the default limits
# would produce a single row group per file.
ORDERED_FILE_OPTIONS = {
    "parquet.block.row.count.limit": 50_000,
    "parquet.page.row.count.limit": 1_000,
}

MAX_FILTERED_TERMS = 1_000

# Spark writes empty strings to the default partition and would read them back as null.
_EMPTY_TERM_FOLDER = "semester=__HIVE_DEFAULT_PARTITION__"


class Layout(NamedTuple):
    """A table's partition columns (`folders`) and sort columns (`order`). Filters on either enable data skipping."""

    folders: Sequence[str] = ()
    order: Sequence[str] = ()


FLAT = Layout()
BY_TERM = Layout(["semester"])
BY_TERM_AND_CODE = Layout(["semester"], ["code"])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table defined in `schemas.TABLES` from `<data_dir>/<name>.parquet`."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "class_schedule")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the types and column order of `schema`. Raise `FileNotFoundError` if it does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no stored table at {path}")
    has_empty_term = not files.is_file(spark, path) and files.exists(
        spark, f"{path}/{_EMPTY_TERM_FOLDER}"
    )
    return _conform_to_schema(
        spark.read.schema(schema).parquet(path), schema, has_empty_term
    )


def read_folders(
    spark: SparkSession, path: str, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given `column=value` partitions under `path` in a single scan, without listing other partitions."""
    paths = [f"{path}/{folder}" for folder in folders]
    if not paths:
        return empty_table(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return _conform_to_schema(
        df, schema, any(_EMPTY_TERM_FOLDER in folder for folder in paths)
    )


def _conform_to_schema(
    df: DataFrame, schema: StructType, has_empty_term: bool
) -> DataFrame:
    df = df.fillna({"semester": ""}) if has_empty_term else df
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def parse_partition_values(folder: str) -> tuple[str, ...]:
    """The values in a path like `semester=201609/bucket=3`."""
    return tuple(
        "" if part == _EMPTY_TERM_FOLDER else unquote(part.partition("=")[2])
        for part in folder.split("/")
    )


def save(path: str, df: DataFrame, layout: Layout = FLAT) -> None:
    """Write `df` as a new Parquet table."""
    if layout.order:
        writer = df.sortWithinPartitions(*layout.folders, *layout.order).write.options(
            **ORDERED_FILE_OPTIONS
        )
    else:
        writer = df.write
    with writing_by_term(df.sparkSession) if layout.folders else nullcontext():
        writer.parquet(path, partitionBy=list(layout.folders) or None)


def write_table(path: str, df: DataFrame, layout: Layout = FLAT) -> DataFrame:
    """Write a new table and return a DataFrame over the written files."""
    save(path, df, layout)
    return read_table(df.sparkSession, path, df.schema)


def gather_terms(df: DataFrame) -> DataFrame:
    """Rebalance by term before a partitioned write to avoid small files. Spark splits skewed partitions."""
    return df.hint("rebalance", "semester")


def term_list(df: DataFrame) -> list[str]:
    """Return the sorted distinct terms in `df`, which are its partition values when written by term."""
    terms = [
        row.semester
        for row in df.select("semester").distinct().limit(MAX_TERMS + 1).collect()
    ]
    if len(terms) > MAX_TERMS:
        raise ValueError("Too many terms to be YYYYMM values")
    return sorted(terms)


def requested_terms_filter(requests: DataFrame) -> Column:
    """Build a partition-pruning predicate that matches at least the terms in `requests`.

    User-entered terms are free text with unbounded cardinality. Above `MAX_FILTERED_TERMS`, all rows match.
    """
    terms = [
        term
        for (term,) in requests.select("semester")
        .distinct()
        .limit(MAX_FILTERED_TERMS + 1)
        .collect()
    ]
    return in_exact_terms(terms) if len(terms) <= MAX_FILTERED_TERMS else F.lit(True)


def select_terms(df: DataFrame, terms: Terms) -> DataFrame:
    """Filter `df` to `terms`. "all" selects only standard terms and logs a warning if any others are present."""
    if terms == "all":
        warn_excluded_terms(term_list(df.filter(~in_terms(terms))))
    return df.filter(in_terms(terms))


def warn_excluded_terms(terms: Iterable[str]) -> None:
    if excluded := sorted(set(terms) - set(standard_terms())):
        logger.warning(
            '"all" covers the standard terms only; name these to include them: %s',
            ", ".join(excluded),
        )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(path)
