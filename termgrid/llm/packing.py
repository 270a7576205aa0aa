"""Pack documents into token sequences in space-filling-curve order.

Each document's hashed token vector is projected onto the corpus's top principal components and mapped to a Hilbert key.
Documents are range-partitioned, sorted by that key and concatenated, so each sequence contains related documents. Texts
are read once and tokens are shuffled once.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid.llm.hilbert import (
    FEATURES,
    compute_hilbert_keys,
    hash_features,
    compute_moments,
    fit_pca_projection,
)
from termgrid.llm.steps import map_batches, stored
from termgrid.llm.text_arrays import split_batches, parent_indices, runs
from termgrid.llm.tokens import TextEncoder, WordEncoder
from termgrid.sources import files

ID_BYTES = 4
_TOKENS_PER_BATCH = 1 << 20

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)


class Packing(NamedTuple):
    """Configuration for sequence packing.

    `end_id` is appended to every document. `by_word` is much faster and is valid for uncased word-level tokenizers.
    Each task packs a range partition of about `tokens_per_range` tokens; only its last sequence may need padding.
    """

    tokenizer_path: str
    end_id: int
    pad_id: int = 0
    sequence_length: int = 4096
    by_word: bool = False
    dimensions: int = 4
    tokens_per_range: int = 1 << 23


def pack_documents(docs: DataFrame, packing: Packing) -> DataFrame:
    """Tokenize and pack (`doc_id`, `text`) rows into sequences, splitting documents at sequence boundaries.

    Each output row has a `sequence_id` that increases along the curve, `ids` as little-endian unsigned 32-bit integers,
    `n_tokens` excluding padding, and `pieces`. A piece covers `length` tokens from position `start` of a document with
    `doc_tokens` tokens, placed at `offset` in the sequence. Short sequences are padded to the full length, unless their
    length is a power of two.

    Null or empty texts produce only the end token, and long texts span as many sequences as needed. Ties on the key are
    broken by `doc_id`, which spreads large groups of duplicates across tasks. Duplicate rows are each packed, and null
    ids are preserved. Other columns are ignored, and empty input produces no sequences.
    """
    spark = docs.sparkSession
    tokenizer_json = files.read_text(spark, packing.tokenizer_path)
    max_token_id = max(
        *TextEncoder(tokenizer_json).tokenizer.get_vocab().values(), packing.end_id
    )
    id_type = np.min_scalar_type(max_token_id)
    segments = stored(
        map_batches(
            docs.select(F.col("doc_id").cast("long"), "text"),
            partial(
                _encode,
                spark.sparkContext.broadcast({"definition": tokenizer_json}),
                packing,
                id_type,
            ),
            "doc_id long, start long, length long, doc_tokens long, vector binary, ids binary",
        )
    )
    moments = _sum_weighted_moments(segments)
    projection = fit_pca_projection(moments, packing.dimensions)
    n_tokens = max(moments[-1, -1], 1)

    @F.arrow_udf("long")
    def compute_curve_key(vectors: pa.Array) -> pa.Array:
        return pa.array(compute_hilbert_keys(_as_matrix(vectors), projection))

    sort_cols = ["curve_key", "doc_id", "start"]
    return (
        segments.select(
            compute_curve_key("vector").alias("curve_key"),
            "doc_id",
            "start",
            "doc_tokens",
            "ids",
        )
        .repartitionByRange(math.ceil(n_tokens / packing.tokens_per_range), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .transform(
            map_batches,
            partial(_pack_range, packing, id_type),
            from_arrow_schema(_SEQUENCES_SCHEMA),
        )
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of the packed `ids`."""
    slice_expr = (
        f"substring(ids, piece.offset * {ID_BYTES} + 1, piece.length * {ID_BYTES})"
    )
    explode_expr = f"inline(transform(pieces, piece -> named_struct('piece', piece, 'ids', {slice_expr})))"
    return sequences.selectExpr("sequence_id", explode_expr).select(
        "sequence_id", "piece.*", "ids"
    )


def _sum_weighted_moments(segments: DataFrame) -> np.ndarray:
    """Sum the moments of all vectors, weighted by token count. The result size is independent of the corpus size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            compute_moments(_as_matrix(batch["vector"]), batch["length"].to_numpy())
            for batch in batches
        )
        total = sum(batch_moments, np.zeros((FEATURES + 1, FEATURES + 1))).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total > 0]}
        )

    partial_sums = segments.select("vector", "length").transform(
        map_batches, sum_partition, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        sums["cell"].to_numpy(), sums["value"].to_numpy(), (FEATURES + 1) ** 2
    ).reshape(FEATURES + 1, -1)


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(-1, FEATURES)


def _encode(
    shared: Broadcast,
    packing: Packing,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into segments no longer than one sequence, to limit size skew between range partitions."""
    # Workers reuse their copy of a broadcast across tasks, so caching the encoder there preserves its word cache.
    worker_cache = shared.value
    for chunk in split_batches(batches):
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = (WordEncoder if packing.by_word else TextEncoder)(
                worker_cache["definition"]
            )
        ids, counts = worker_cache["encoder"].encode(chunk["text"])
        ids, counts = (
            np.insert(ids, np.cumsum(counts), packing.end_id).astype(id_type),
            counts + 1,
        )
        segment_counts = -(-counts // packing.sequence_length)
        doc_indices, starts = (
            parent_indices(segment_counts),
            runs(0, segment_counts) * packing.sequence_length,
        )
        lengths = np.minimum(counts[doc_indices] - starts, packing.sequence_length)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": counts[doc_indices],
                "vector": [
                    vector.tobytes()
                    for vector in hash_features(ids, counts)[doc_indices]
                ],
                "ids": [
                    segment.tobytes()
                    for segment in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
        )


def _fill_sequences(
    length: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Concatenate segments and yield the token ids and pieces of each sequence of up to `length` tokens."""
    id_buffer, pieces, offset = [], [], 0
    for segment in (
        row for chunk in split_batches(batches, "ids") for row in chunk.to_pylist()
    ):
        ids = np.frombuffer(segment["ids"], id_type)
        start = segment["start"]
        doc_fields = {"doc_id": segment["doc_id"], "doc_tokens": segment["doc_tokens"]}
        while len(ids):
            piece_ids = ids[: length - offset]
            ids = ids[length - offset :]
            last_piece = pieces[-1] if pieces else {}
            if (
                doc_fields.items() <= last_piece.items()
                and last_piece["start"] + last_piece["length"] == start
            ):
                last_piece["length"] += len(piece_ids)
            else:
                pieces.append(
                    doc_fields
                    | {"start": start, "length": len(piece_ids), "offset": offset}
                )
            id_buffer.append(piece_ids)
            start = start + len(piece_ids)
            offset = offset + len(piece_ids)
            if offset == length:
                yield np.concatenate(id_buffer), pieces
                id_buffer, pieces, offset = [], [], 0
    if offset:
        yield np.concatenate(id_buffer), pieces


def _pack_range(
    packing: Packing, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pad_ids(ids: np.ndarray) -> bytes:
        pad_length = (
            0 if len(ids).bit_count() == 1 else packing.sequence_length - len(ids)
        )
        return (
            ids.astype("<u4").tobytes()
            + packing.pad_id.to_bytes(ID_BYTES, "little") * pad_length
        )

    packed = enumerate(
        _fill_sequences(packing.sequence_length, id_type, batches),
        TaskContext.get().partitionId() << 32,
    )
    rows = (
        dict(zip(_SEQUENCES_SCHEMA.names, (seq_id, len(ids), pad_ids(ids), pieces)))
        for seq_id, (ids, pieces) in packed
    )
    for row_batch in batched(
        rows, math.ceil(_TOKENS_PER_BATCH / packing.sequence_length)
    ):
        yield pa.RecordBatch.from_pylist(list(row_batch), _SEQUENCES_SCHEMA)
