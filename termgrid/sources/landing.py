"""Landing zone for listing pages, partitioned by term as `<folder>/semester=<term>/`.

*Raw* pages use the crawler's layout of one `<page_id>.html` file each. Listing and opening these small files costs
more than reading them, so sizeable archives should be *compacted* into compressed Parquet files of many pages.
Each write task produces at most one such file per term.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termgrid import schemas
from termgrid.functions.terms import resolve_terms
from termgrid.session import pickle_by_value, writing_by_term
from termgrid.sources import files
from termgrid.sources.tables import (
    parse_partition_values,
    read_folders,
    warn_excluded_terms,
    term_list,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, semester string"


def _term_folder(folder: str, semester: str) -> str:
    escaped = "".join(
        character if not character.isascii() else quote(character, safe="")
        for character in semester
    )
    return f"{folder}/semester={escaped}"


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each page to a hidden staging file and rename it, so task retries never expose a partial page."""
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for semester in batch.column("semester").unique().to_pylist():
            file_system.create_dir(_term_folder(root, semester))
        for page_id, semester, html in zip(*batch.columns):
            folder = _term_folder(root, semester.as_py())
            staging_path = f"{folder}/_{uuid.uuid4().hex}"
            target_path = f"{folder}/{page_id.as_py()}.html"
            if not file_system.get_file_info(target_path).is_file:
                with file_system.open_output_stream(staging_path) as file:
                    file.write(html.as_buffer())
                file_system.move(staging_path, target_path)
        yield pa.record_batch({"files": [batch.num_rows]})


def land_pages(pages: DataFrame, folder: str) -> int:
    """Write each distinct non-empty page as a UTF-8 file and return the page count.

    Tasks write the files directly because Spark's writers cannot name a file per row. Existing files are skipped.
    """
    deduplicated = (
        pages.filter("html != ''")
        .select("page_id", "semester", "html")
        .dropDuplicates(["page_id"])
    )
    write_partition = partial(
        pickle_by_value(_write_files),
        files.qualify_path(pages.sparkSession, folder).replace("s3a://", "s3://"),
    )
    return (
        deduplicated.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _select_term_folders(
    spark: SparkSession, folder: str, terms: str | Iterable[str]
) -> list[str]:
    folders_by_term = _term_folders(spark, folder)
    if terms == "all":
        warn_excluded_terms(folders_by_term)
    return [
        folders_by_term[term]
        for term in resolve_terms(terms)
        if term in folders_by_term
    ]


def _term_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    return {
        parse_partition_values(name)[0]: name
        for name in files.list_names(spark, folder)
        if name.startswith("semester=")
    }


def scan_pages(
    spark: SparkSession, folder: str, terms: str | Iterable[str] = "all"
) -> DataFrame:
    """Read the raw pages for the selected terms, one row per file. Other partitions are pruned before file listing.

    Files with non-numeric names use the hash of their path as `page_id`.
    """
    term_folders = [
        f"{folder}/{name}" for name in _select_term_folders(spark, folder, terms)
    ]
    if term_folders:
        reader = spark.read.format("binaryFile").schema(_FILE_SCHEMA)
        raw_files = reader.options(basePath=folder, pathGlobFilter="*.html").load(
            term_folders
        )
    else:
        raw_files = spark.createDataFrame([], _FILE_SCHEMA)
    return raw_files.selectExpr(
        r"coalesce(try_cast(regexp_extract(path, r'([^/]*)\.html\z', 1) AS bigint), xxhash64(path)) AS page_id",
        "semester",
        "string(content) AS html",
        "length AS n_bytes",
        "modificationTime AS landed_at",
    )


def as_crawl(scanned_pages: DataFrame) -> DataFrame:
    """Convert scanned files to the `PAGES` schema as a single crawl, setting `fetched_at` to the current time."""
    return scanned_pages.withColumn("fetched_at", F.lit(datetime.now(UTC))).select(
        *schemas.PAGES.names
    )


def compact_pages(pages: DataFrame, folder: str) -> int:
    """Append new, distinct, non-empty pages to the Parquet table in `folder` and return the number added.

    Output becomes visible when the job commits, and reruns are idempotent. Only one job may write to `folder` at a time.
    """
    observation = Observation()
    terms = set(term_list(pages))
    existing_partitions = [
        name
        for term, name in _term_folders(pages.sparkSession, folder).items()
        if term in terms
    ]
    existing_pages = read_folders(
        pages.sparkSession, folder, existing_partitions, schemas.PAGES
    )
    # Deduplicating before the shuffle would sort the HTML of a whole input split, which is far larger decompressed.
    deduplicated = (
        pages.filter("html != ''")
        .select(*schemas.PAGES.names)
        .repartition("page_id")
        .dropDuplicates(["page_id"])
    )
    new_pages = deduplicated.join(existing_pages, "page_id", "left_anti").observe(
        observation, F.count("*").alias("pages")
    )
    with writing_by_term(pages.sparkSession):
        new_pages.write.parquet(
            folder, mode="append", partitionBy="semester", compression="zstd"
        )
    return observation.get["pages"]


def scan_compacted_pages(
    spark: SparkSession, folder: str, terms: str | Iterable[str] = "all"
) -> DataFrame:
    """Read compacted pages and their crawl timestamps for the selected terms, without listing other partitions."""
    return read_folders(
        spark, folder, _select_term_folders(spark, folder, terms), schemas.PAGES
    )
