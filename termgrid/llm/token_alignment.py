"""Align two tokenizers over a corpus and build a bitmap inverted index from token pairs to documents.

A *group* ends wherever both tokenizers have a token boundary. A *link* is an A token and a B token whose byte spans
overlap. Links outnumber words, so they are never exploded into rows. Instead each id pair has compressed document
bitmaps: plane 0 marks the documents that link the pair, and plane p + 1 holds bit p of their link count minus one.

1. A task aligns a *fragment* of a few thousand documents and sets their bits. Texts are read once and never shuffled.
2. Fragments are packed into *segments*, and their bitmaps are OR-merged into one per segment, pair and plane.
3. Popcounts give each pair's document count and, weighted by plane, its link count.
4. Each pair's count is scattered through its postings to the documents that link it.

Even the most frequent pair has only one row per segment and plane, so there are no hot keys.
"""

import hashlib
import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid.llm import bitmaps
from termgrid.llm.bitmaps import MAX_WORDS, WORD_BITS, Bitmaps
from termgrid.llm.steps import (
    TASK_NUMBER_BITS,
    Batches,
    map_batches,
    release_memory,
    stored,
    generate_unique_ids,
)
from termgrid.llm.text_arrays import (
    unpack_numbers,
    to_binary_array,
    coalesce_batches,
    counts_to_offsets,
    parent_indices,
)
from termgrid.llm.token_links import ID_BITS, AlignedBatch, Aligner
from termgrid.sources import files

FRAGMENT_BYTES = 3 << 20
SEGMENT_WORDS = 1 << 24

# Each task processes one bucket of a segment's pairs.
_NUM_BUCKETS = 8
_FRAGMENT_ROWS = 1 << 14
_POSITION_BITS = 16
_PLANE_BITS = 6
_TASKS_PER_ZONE = 1024

_PAIR_KEYS = ["a_id", "b_id"]
_PLANE_WEIGHT_SQL = "shiftleft(1L, greatest(plane - 1, 0))"
_KEY_SQL = f"shiftleft(shiftleft(bigint(a_id), {ID_BITS}) + b_id, {_PLANE_BITS}) + plane AS key"
_STORED_TYPES = {"keys": np.int64, "sizes": np.int32, "words": np.uint32}
_DOCUMENT_TYPE = pa.struct(
    dict.fromkeys(
        ("position", "doc_id", "n_a", "n_b", "n_groups", "n_links"), pa.int64()
    )
    | dict.fromkeys(("groups_sha256", "groups"), pa.string())
)
_PART_TYPE = pa.struct(
    {"bucket": pa.int64(), "n_words": pa.int64()}
    | dict.fromkeys(_STORED_TYPES, pa.binary())
)
_FRAGMENTS_SCHEMA = pa.schema(
    {"fragment": pa.int64(), "document": _DOCUMENT_TYPE, "part": _PART_TYPE}
)


class Tokenizers(NamedTuple):
    """Paths to a byte-level BPE tokenizer (A) and a SentencePiece model (B).

    `by_word` is several times faster, and is correct as long as no token in either tokenizer spans a word boundary.
    """

    byte_bpe_path: str
    sentencepiece_path: str
    by_word: bool = False


class Alignment(NamedTuple):
    """An aligned corpus."""

    documents: DataFrame
    """Per row: `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `groups_sha256`, `groups`, `segment` and `position`."""
    postings: DataFrame
    """Per `segment`, `a_id`, `b_id` and `plane`: the `bitmap` of positions and its popcount `n_set`."""
    pairs: DataFrame
    """Per `a_id` and `b_id`: `n_docs`, `n_links`, and `is_best` if no A token is linked more often to that B token."""


def align_corpus(
    docs: DataFrame,
    tokenizers: Tokenizers,
    keep_groups: bool = False,
    fragment_bytes: int = FRAGMENT_BYTES,
    segment_words: int = SEGMENT_WORDS,
) -> Alignment:
    """Encode each row's full `text`, prefixed with a space, with both tokenizers, then index and count the links.

    Special token strings are treated as plain text. A document's groups are serialised as `a1,a2|b1;a3|b2,b3`, which is
    larger than the text, so only the digest is kept unless `keep_groups` is set. The size parameters only tune performance.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers has no tokens: its counts
    are 0, and its groups and digest are empty. Every row is a document, so duplicate rows are counted separately and a
    null `doc_id` is kept. Other columns are ignored, and empty input produces empty tables.
    """
    spark, (path_a, path_b, by_word) = docs.sparkSession, tokenizers
    aligner_args = (
        files.read_text(spark, path_a),
        files.read_bytes(spark, path_b),
        by_word,
    )
    shared = spark.sparkContext.broadcast({"arguments": aligner_args})
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    align = partial(_align_fragments, shared, keep_groups, fragment_bytes)
    fragments = stored(map_batches(texts, align, from_arrow_schema(_FRAGMENTS_SCHEMA)))
    segment_assignments = stored(_assign_segments(fragments, segment_words))
    documents = (
        fragments.where("document.position IS NOT NULL")
        .select("fragment", "document.*")
        .join(segment_assignments, "fragment")
        .withColumn("position", F.col("position") + F.col("shift") * WORD_BITS)
        .drop("fragment", "shift")
    )
    fragment_bitmaps = (
        fragments.where("part.bucket IS NOT NULL")
        .select("fragment", "part.*")
        .join(segment_assignments, "fragment")
    )
    postings = stored(_merge_bitmaps(fragment_bitmaps))
    return Alignment(documents, postings, stored(_count_pairs(postings)))


def compute_document_scores(alignment: Alignment) -> DataFrame:
    """Return `documents` with scores for how frequent each document's links are in the corpus.

    `count_sum` is the sum of the corpus-wide count of each link's pair, and `n_best` counts the links whose pair
    `is_best`. All pairs tied for a B token's highest count are considered best.
    """
    postings = alignment.postings
    values = (
        postings.select("segment", "bucket", *_PAIR_KEYS, "plane")
        .join(alignment.pairs, _PAIR_KEYS)
        .selectExpr(
            "segment AS of_segment",
            "bucket AS of_bucket",
            _KEY_SQL,
            f"if(is_best, {_PLANE_WEIGHT_SQL}, 0L) AS n_best",
            f"n_links * {_PLANE_WEIGHT_SQL} AS count_sum",
        )
    )
    scores = (
        postings.selectExpr("segment", "bucket", _KEY_SQL, "bitmap")
        .groupBy("segment", "bucket")
        .cogroup(values.groupBy("of_segment", "of_bucket"))
        .applyInArrow(
            _scatter_to_documents,
            "segment long, position long, n_best long, count_sum long",
        )
        .groupBy("segment", "position")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    scored_docs = alignment.documents.join(scores, ["segment", "position"], "left")
    return scored_docs.fillna(0, ["n_best", "count_sum"]).drop("segment", "position")


def _assign_segments(fragments: DataFrame, segment_words: int) -> DataFrame:
    """Assign each fragment a `segment` and an offset (`shift`) within it, measured in bitmap words.

    Consecutive fragments fill a segment until it holds `segment_words` bitmap words or half its positions are used.
    """
    width = F.expr(f"max(document.position) div {WORD_BITS} + 1")
    load = F.greatest(
        F.sum("part.n_words"), width * math.ceil(2 * segment_words / MAX_WORDS)
    )
    fragment_sizes = fragments.groupBy("fragment").agg(
        width.alias("width"), load.alias("load")
    )
    zone_window, segment_window = (
        Window.partitionBy(*keys).orderBy("fragment")
        for keys in (["zone"], ["zone", "number"])
    )
    return (
        fragment_sizes.withColumn(
            "zone",
            F.expr(f"shiftright(fragment, {TASK_NUMBER_BITS}) div {_TASKS_PER_ZONE}"),
        )
        .withColumn(
            "number",
            F.floor((F.sum("load").over(zone_window) - F.col("load")) / segment_words),
        )
        .select(
            "fragment",
            F.first("fragment").over(segment_window).alias("segment"),
            (F.sum("width").over(segment_window) - F.col("width")).alias("shift"),
        )
    )


def _merge_bitmaps(fragment_bitmaps: DataFrame) -> DataFrame:
    def merge_bucket(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        arrays, counts = zip(
            *(
                unpack_numbers(rows[name].combine_chunks(), dtype)
                for name, dtype in _STORED_TYPES.items()
            )
        )
        merged = bitmaps.or_merge(
            Bitmaps(*arrays), np.repeat(rows["shift"].to_numpy(), counts[0])
        )
        packed = to_binary_array(
            merged.words, counts_to_offsets(merged.sizes) * merged.words.itemsize
        ).cast(pa.binary())
        columns = [
            *(pa.repeat(value, len(packed)) for value in group_key),
            merged.keys,
            merged.popcounts(),
            packed,
        ]
        release_memory()
        return pa.table(columns, ["segment", "bucket", "key", "n_set", "bitmap"])

    return (
        fragment_bitmaps.groupBy("segment", "bucket")
        .applyInArrow(
            merge_bucket,
            "segment long, bucket long, key long, n_set long, bitmap binary",
        )
        .selectExpr(
            "segment",
            "bucket",
            f"int(shiftright(key, {ID_BITS + _PLANE_BITS})) AS a_id",
            f"int(shiftright(key, {_PLANE_BITS}) % {1 << ID_BITS}) AS b_id",
            f"int(key % {1 << _PLANE_BITS}) AS plane",
            "n_set",
            "bitmap",
        )
    )


def _count_pairs(postings: DataFrame) -> DataFrame:
    counts = postings.groupBy(*_PAIR_KEYS).agg(
        F.expr("sum(if(plane = 0, n_set, 0)) AS n_docs"),
        F.expr(f"sum(n_set * {_PLANE_WEIGHT_SQL}) AS n_links"),
    )
    # Each window partition is bounded by tokenizer A's vocabulary size.
    return counts.withColumn(
        "is_best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def _scatter_to_documents(postings: pa.Table, values: pa.Table) -> pa.Table:
    """Add each bitmap's values to the totals of the documents whose bits are set."""
    postings = postings.sort_by("key")
    values = values.sort_by("key")
    words, sizes = unpack_numbers(postings["bitmap"].combine_chunks(), np.uint32)
    doc_bitmaps = Bitmaps(postings["key"].to_numpy(), sizes, words)
    best_weights = values["n_best"].to_numpy()
    n_best = doc_bitmaps.select(best_weights > 0).totals(best_weights[best_weights > 0])
    count_sum = doc_bitmaps.totals(values["count_sum"].to_numpy())
    positions = np.flatnonzero(count_sum)
    columns = [
        pa.repeat(postings["segment"][0], len(positions)),
        positions,
        n_best[positions],
        count_sum[positions],
    ]
    return pa.table(columns, ["segment", "position", "n_best", "count_sum"])


def _align_fragments(
    shared: Broadcast, keep_groups: bool, fragment_bytes: int, batches: Batches
) -> Batches:
    # Workers reuse their copy of a broadcast value across tasks, so storing the aligner in it preserves the word cache.
    worker_state = shared.value
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for fragment_id, docs in zip(
        generate_unique_ids(), coalesce_batches(batches, fragment_bytes, _FRAGMENT_ROWS)
    ):
        if "aligner" not in worker_state:
            worker_state["aligner"] = Aligner(*worker_state["arguments"])
        aligned = worker_state["aligner"].align(docs["text"])
        digests = [
            hashlib.sha256(groups).hexdigest() if groups else ""
            for groups in aligned.groups.to_pylist()
        ]
        groups = (
            aligned.groups.cast(pa.string())
            if keep_groups
            else pa.nulls(len(docs), pa.string())
        )
        columns = [
            np.arange(len(docs)),
            docs["doc_id"],
            *aligned.counts.values(),
            digests,
            groups,
        ]
        yield _build_fragment_batch(
            fragment_id,
            document=pa.StructArray.from_arrays(columns, fields=list(_DOCUMENT_TYPE)),
        )
        yield _build_fragment_batch(
            fragment_id,
            part=pa.array(_bucket_bitmaps(_build_bit_planes(aligned)), _PART_TYPE),
        )


def _build_fragment_batch(fragment_id: int, **columns: pa.Array) -> pa.RecordBatch:
    (n_rows,) = map(len, columns.values())
    null_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in _FRAGMENTS_SCHEMA
    }
    return pa.record_batch(
        null_columns | columns | {"fragment": np.full(n_rows, fragment_id)},
        _FRAGMENTS_SCHEMA,
    )


def _build_bit_planes(aligned: AlignedBatch) -> Bitmaps:
    """Build a fragment's bitmaps, keyed by token pair and bit plane."""
    packed_links = aligned.links << _POSITION_BITS | parent_indices(
        aligned.counts["n_links"]
    )
    postings, link_counts = np.unique(packed_links, return_counts=True)
    keys = postings >> _POSITION_BITS << _PLANE_BITS
    positions = postings.astype(np.uint16)
    remaining_bits = link_counts - 1
    planes = [bitmaps.from_members(keys, positions)]
    for plane in count(1):
        if not len(nonzero := np.flatnonzero(remaining_bits)):
            return bitmaps.concatenate(planes)
        keys = keys[nonzero]
        positions = positions[nonzero]
        remaining_bits = remaining_bits[nonzero]
        has_bit = remaining_bits & 1 == 1
        planes.append(bitmaps.from_members(keys[has_bit] + plane, positions[has_bit]))
        remaining_bits >>= 1


def _bucket_bitmaps(planes: Bitmaps) -> Iterator[dict]:
    """Pack a fragment's bitmaps into one row per bucket, since per-row overhead would exceed the size of most bitmaps."""
    buckets = (
        (planes.keys >> _PLANE_BITS) + (planes.keys >> _PLANE_BITS + ID_BITS)
    ) % _NUM_BUCKETS
    for bucket in np.unique(buckets):
        part = planes.select(buckets == bucket)
        yield {"bucket": bucket, "n_words": len(part.words)} | {
            name: array.tobytes() for name, array in part._asdict().items()
        }
