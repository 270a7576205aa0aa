"""Load roster files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.operators.roster import (
    accepted_records,
    merge_roster,
    refused_files,
    parse_uploads,
)
from termgrid.session import cached
from termgrid.sources.snapshots import publication


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as one upload row per file. `upload_id` is the hash of the file path."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path").alias("upload_id"),
            F.col("modificationTime").alias("uploaded_at"),
            F.col("content").cast("string").alias("csv_text"),
        )
    )


def load_roster(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Write records from valid files to `roster`, and rejected files with their reasons to `refused_files`."""
    with publication(uploads.sparkSession, output_dir) as draft, cached(
        parse_uploads(uploads)
    ) as records:
        rejected = draft.write("refused_files", refused_files(records))
        return draft.write("roster", accepted_records(records, rejected))


def upsert_roster(initial: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Upsert records from valid files into the `roster` at `root` and return it. `initial` seeds the first run."""
    with publication(uploads.sparkSession, root) as draft, cached(
        parse_uploads(uploads)
    ) as records:
        existing = draft.read("roster") if "roster" in draft.outputs else initial
        rejected = draft.write("refused_files", refused_files(records))
        return draft.write(
            "roster", merge_roster(existing, accepted_records(records, rejected))
        )
