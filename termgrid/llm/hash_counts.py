"""A `groupBy(hash).sum()` for tables with one row per corpus token.

Stored as Spark rows, such a table is several times larger than the text. Instead, tasks pre-aggregate map-side and
shuffle the partial sums as compressed blocks, at about seven bytes per distinct hash. Shards are hash ranges, so they
are evenly sized, and frequent words cause no skew: they take no more space in a block than rare ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.steps import map_batches, release_memory
from termgrid.llm.text_arrays import split_batches
from termgrid.session import shuffle_partitions

TEXT_BYTES_PER_SHARD = 8 << 20
MAX_FAN_OUT = 1024
_BUFFER_BYTES = 32 << 20
_BLOCK_SCHEMA = "shard long, size long, width long, block binary"


class KeyedValues(NamedTuple):
    """64-bit `keys`, each with a row of eight-byte `values`."""

    keys: np.ndarray
    values: np.ndarray


def estimate_shard_count(
    texts_df: DataFrame, text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD
) -> int:
    """Estimate how many shards the `text` tokens need so that each fits in one task and the cluster is fully used."""
    text_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    return max(
        math.ceil(text_bytes / text_bytes_per_shard),
        shuffle_partitions(texts_df.sparkSession),
    )


def sum_by_hash(
    texts_df: DataFrame,
    map_chunk: Callable[[pa.RecordBatch], KeyedValues],
    finalise_shard: Callable[[int, KeyedValues], pa.Table],
    schema: str,
    n_shards: int,
    value_type: type,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Run `map_chunk` on each chunk, sum by key, and convert each sorted shard to `schema` rows with `finalise_shard`.

    With more than `fan_out` shards, each task's blocks would be tiny, so the shuffle runs in multiple stages.
    """
    stage_shards = min(n_shards, fan_out)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = _buffer_and_sum(
            _sum_by_key([map_chunk(chunk)]) for chunk in split_batches(batches)
        )
        return map(
            lambda sums: _encode_blocks(sums, min(n_shards, fan_out)), partial_sums
        )

    def make_reshard_fn(target_shards: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(
            _encode_blocks(_decode_and_sum_blocks(group, value_type), target_shards)
        )

    def reduce_shard(group: pa.Table) -> pa.Table:
        rows = finalise_shard(
            group["shard"][0].as_py(), _decode_and_sum_blocks(group, value_type)
        )
        release_memory()
        return rows

    blocks_df = map_batches(texts_df, pre_aggregate, _BLOCK_SCHEMA)
    while stage_shards < n_shards:
        salted_df = blocks_df.withColumn(
            "salt", F.spark_partition_id() % math.ceil(n_shards / stage_shards)
        )
        stage_shards = min(n_shards, stage_shards * fan_out)
        blocks_df = salted_df.groupBy("shard", "salt").applyInArrow(
            make_reshard_fn(stage_shards), _BLOCK_SCHEMA
        )
    return blocks_df.groupBy("shard").applyInArrow(reduce_shard, schema)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of `values` and each row's index into them. Counts repeat, so this is much smaller."""
    row_type = pa.binary(values.shape[1] * values.itemsize)
    encoded = pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values)]
    ).dictionary_encode()
    dictionary = np.frombuffer(
        encoded.dictionary.buffers()[1],
        values.dtype,
        len(encoded.dictionary) * values.shape[1],
    )
    return dictionary.reshape(-1, values.shape[1]), encoded.indices.to_numpy()


def _sum_by_key(partial_sums: list[KeyedValues]) -> KeyedValues:
    """Sum values by key and return them in key order. Clears the input list to free its arrays early."""
    keys, values = map(np.concatenate, zip(*partial_sums))
    partial_sums.clear()
    order = np.argsort(keys)
    keys = keys[order]
    values = values.take(order, axis=0)
    starts = run_starts(keys)
    return KeyedValues(keys[starts], np.add.reduceat(values, starts))


def _buffer_and_sum(partial_sums: Iterable[KeyedValues]) -> Iterator[KeyedValues]:
    buffer = []
    for sums in partial_sums:
        buffer += [sums] if len(sums.keys) else []
        if sum(keys.nbytes + values.nbytes for keys, values in buffer) >= _BUFFER_BYTES:
            yield _sum_by_key(buffer)
    if buffer:
        yield _sum_by_key(buffer)


def _encode_blocks(sums: KeyedValues, n_shards: int) -> pa.RecordBatch:
    """Encode one block per shard: key deltas, dictionary indices and the dictionary, byte-shuffled and compressed."""
    shard_ids = assign_shards(sums.keys, n_shards)
    starts = run_starts(shard_ids)
    blocks = []
    for keys, values in zip(
        np.split(sums.keys, starts[1:]), np.split(sums.values, starts[1:])
    ):
        dictionary, indices = dictionary_encode(values)
        words = np.concatenate(
            [
                keys[:1],
                np.diff(keys),
                indices.astype(np.uint64),
                dictionary.view(np.uint64).ravel(),
            ]
        )
        blocks.append(
            zstandard.compress(words.view(np.uint8).reshape(-1, 8).T.tobytes(), level=1)
        )
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int64),
            "size": np.diff(starts, append=len(shard_ids)),
            "width": np.full(len(starts), sums.values.shape[1]),
            "block": blocks,
        }
    )


def _decode_and_sum_blocks(group: pa.Table, value_type: type) -> KeyedValues:
    def decode_block(size: int, width: int, block: bytes) -> KeyedValues:
        words = (
            np.frombuffer(zstandard.decompress(block), np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view(np.uint64)
        )
        dictionary = words[2 * size :].view(value_type).reshape(-1, width)
        return KeyedValues(
            np.cumsum(words[:size]),
            dictionary.take(words[size : 2 * size].view(np.int64), axis=0),
        )

    return _sum_by_key(
        [
            decode_block(**row)
            for row in group.select(["size", "width", "block"]).to_pylist()
        ]
    )
