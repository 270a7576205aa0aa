"""Write WARC archives, and read them in splits without an index."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid.llm.steps import broadcast_if_small, map_batches, stored
from termgrid.llm.task_files import resolve_filesystem, create_output_folder, whole_file
from termgrid.llm.text_arrays import CHUNK_BYTES, split_batches, partition_by_weight
from termgrid.llm.warc_chains import (
    find_chain_exits,
    reachable_mask,
    find_reachable_offsets,
)
from termgrid.llm.warc_format import Split, encode_record
from termgrid.operators.skew import join_summary, repartition_by_keys
from termgrid.sources import files

MIN_REVISIT_BYTES = 1000
MAX_BROADCAST_DIGESTS = 200_000
SPLIT_BYTES = 4 << 20
UNREADABLE = "unreadable"

# The WARC 1.1 profile for identical-payload revisits, and a custom header field for the page id.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CANDIDATES_SCHEMA = "file string, start long, end long, offsets array<long>, successors array<long>, exits array<long>"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    gzip_level: int | None = 3,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder`, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a response and
    the others as revisits of it. Only digests are shuffled to find duplicates. Each task writes one file, with one gzip
    member per record unless `gzip_level` is None. A `_SUCCESS` file marks the folder as complete.

    Null html is written as an empty payload, and payloads are never truncated. A null url or id is omitted from the
    header, and a page without an id is always a response. Duplicate rows produce identical records with the same record
    id. Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    duplicate_digests = (
        payloads.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where("first < original")
        .drop("first")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, create_output_folder(spark, folder), gzip_level, date
    )
    records = payloads.join(
        broadcast_if_small(stored(duplicate_digests), MAX_BROADCAST_DIGESTS),
        "digest",
        "left",
    )
    record_count = (
        stored(map_batches(records, write_partition, "records long"))
        .agg(F.sum("records"))
        .first()[0]
    )
    files.create_text_atomically(spark, folder, "_SUCCESS", "")
    return record_count or 0


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files in a folder, in parallel splits of `split_bytes`.

    A first pass finds candidate records and their successor offsets. Only candidates reachable from the start of the
    file are then read, so records or whole archives embedded in a payload cause no false positives.

    Each row has the record's `file`, `offset`, on-disk `length`, `record_type`, header `fields` keyed by lowercase
    name, optional `http_head`, and `payload`. If the record chain breaks, as in a truncated file, a single row of type
    "unreadable" covers the rest of that file. Empty files and folders produce no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    archives = stored(
        listing.selectExpr("_metadata.file_path AS file", "length AS size").where(
            "size > 0"
        )
    )
    splits = archives.selectExpr(
        "file", "size", f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
    )
    splits = splits.selectExpr(
        "file", "start", f"least(start + {split_bytes}, size) AS end"
    )
    candidates = stored(
        repartition_by_keys(splits, "file", "start").transform(
            map_batches, _scan_splits, _CANDIDATES_SCHEMA
        )
    )

    start_offsets = archives.selectExpr("file", "0L AS offset")
    edges = candidates.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    entry_offsets = candidates.selectExpr(
        "file", "explode(array_distinct(exits)) AS offset"
    ).union(start_offsets)
    reachable = find_reachable_offsets(
        start_offsets, edges.join(entry_offsets, ["file", "offset"], "left_semi")
    )

    splits_to_read = stored(
        reachable.join(archives, "file")
        .where("offset < size")
        .withColumn("start", F.expr(f"offset - offset % {split_bytes}"))
        .join(candidates.drop("exits"), ["file", "start"])
    )
    return repartition_by_keys(splits_to_read, "file", "offset").transform(
        map_batches, _read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def index_archived_pages(records: DataFrame, skip_damage: bool = False) -> DataFrame:
    """Build an index of responses and revisits with `page_id`, `url`, `record_type` and the `refers_to` page id.

    `payload_bytes` and the hex SHA-1 `payload_digest` are computed from the stored payload. A revisit takes both from
    the response it refers to, and they are null if that response is missing from `records`.

    Unless `skip_damage` is set, an unreadable byte range raises an error, since pages may be missing.
    """
    if not skip_damage:
        corruption_error = F.raise_error(
            F.format_string("%s is unreadable from byte %d", "file", "offset")
        )
        records = records.where(
            F.when(F.col("record_type") == "unreadable", corruption_error).otherwise(
                True
            )
        )
    captures = stored(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
            "fields['warc-target-uri'] AS url",
            "record_type",
            "fields[if(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = captures.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return (
        join_summary(revisits, originals.distinct(), "response_id", "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def _record_id(page_key: int | str | None, digest: str) -> str:
    """Return a deterministic UUID, so revisits can reference their response and task retries are idempotent."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(f'{page_key} {digest}'.encode()).digest()[:16], version=5).urn}>"


def _encode_page_record(page: dict, gzip_level: int | None, date: str) -> bytes:
    page_id, digest = page["page_id"], page["digest"]
    is_revisit = page_id is not None and page["original"] not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["url"] if page_id is None else page_id, digest
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["original"], digest) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    return encode_record(
        fields, http_head if is_revisit else http_head + page["payload"], gzip_level
    )


def _write_file(
    folder_uri: str,
    gzip_level: int | None,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for chunk in split_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    if first_page := next(pages, None):
        file_name = f"part-{TaskContext.get().partitionId():06}.warc{'' if gzip_level is None else '.gz'}"
        with whole_file(folder_uri, file_name) as file:
            for record_count, page in enumerate(chain([first_page], pages), 1):
                file.write(_encode_page_record(page, gzip_level, date))
        yield pa.record_batch({"records": [record_count]})


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Split]]:
    for row in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    ):
        file_system, path = resolve_filesystem(row["file"])
        with file_system.open_input_file(path) as file:
            yield row, Split(file, row["start"], row["end"])


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches):
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T.copy()
        )
        row |= {
            "offsets": offsets,
            "successors": successors,
            "exits": find_chain_exits(offsets, successors),
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches):
        offsets = np.array(row["offsets"], np.int64)
        successors = np.array(row["successors"], np.int64)
        spans = np.stack([offsets, successors], axis=1)[
            reachable_mask(offsets, successors, row["offset"])
        ]
        for start, end in partition_by_weight(spans[:, 1] - spans[:, 0], CHUNK_BYTES):
            records = []
            for offset, successor in spans[start:end].tolist():
                record = split.record(offset, successor)
                location = {
                    "file": row["file"],
                    "offset": offset,
                    "length": successor - offset,
                }
                records.append(
                    location
                    | record._asdict()
                    | {"record_type": record.fields.get("warc-type")}
                )
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
        if not len(spans):
            unreadable_range = {
                "file": row["file"],
                "offset": row["offset"],
                "length": row["size"] - row["offset"],
            }
            yield pa.RecordBatch.from_pylist(
                [unreadable_range | {"record_type": UNREADABLE}], _RECORDS_SCHEMA
            )
