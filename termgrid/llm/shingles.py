"""Word shingle sets for a corpus, pruned to the candidates for a similarity join.

Most documents have no near-duplicate. A single compact count of all shingles rules them out, because too many of their
shingles are unique, so sets are materialised only for the rest. Shingles are compared by their 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.hash_counts import KeyedValues, estimate_shard_count, sum_by_hash
from termgrid.llm.steps import map_batches, stored, semi_join_ids
from termgrid.llm.text_arrays import (
    split_batches,
    ngram_hashes,
    parent_indices,
    split_words,
)
from termgrid.operators.skew import join_summary

_SHINGLE_COUNTS_SCHEMA = "is_shared boolean, key long, n long"
_SHINGLE_SETS_SCHEMA = "doc_id long, shingles array<long>"


class ShingleSets(NamedTuple):
    """Shingle sets and statistics for a corpus. Identical sets share a `set_id`, which is their minimum `doc_id`."""

    sizes: DataFrame
    """`doc_id` and `n_shingles` of every row."""
    members: DataFrame
    """`doc_id` and `set_id` of each near-duplicate candidate."""
    sets: DataFrame
    """`doc_id` and `shingles` array of each near-duplicate candidate."""
    frequencies: DataFrame
    """Each `shingle` that occurs in more than one row, with its row count as `frequency`."""


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_percent: int
) -> ShingleSets:
    """Build sets for rows that share at least `threshold_percent` of their shingles. No other row can be that similar."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    sizes = stored(
        map_batches(
            texts,
            partial(_compute_set_sizes, shingle_words),
            "doc_id long, n_shingles long",
        )
    )
    shingle_counts = stored(
        sum_by_hash(
            texts_with_id,
            partial(_count_shingles, shingle_words),
            _summarise_shingle_counts,
            _SHINGLE_COUNTS_SCHEMA,
            estimate_shard_count(texts_with_id),
            np.int64,
        )
    )
    unshared_counts = (
        shingle_counts.filter("NOT is_shared")
        .groupBy(F.col("key").alias("doc_id"))
        .agg(F.sum("n").alias("n_own"))
    )
    candidate_sizes = sizes.join(unshared_counts, "doc_id", "left").filter(
        f"n_shingles > 0 AND 100 * (n_shingles - coalesce(n_own, 0)) >= {threshold_percent} * n_shingles"
    )
    candidates = semi_join_ids(texts_with_id, stored(candidate_sizes.select("doc_id")))
    sets = stored(
        map_batches(
            candidates,
            partial(_extract_shingle_sets, shingle_words),
            _SHINGLE_SETS_SCHEMA,
        )
    )
    fingerprints = sets.selectExpr(
        "doc_id", "xxhash64(1, shingles) AS high", "xxhash64(2, shingles) AS low"
    ).distinct()
    set_ids = fingerprints.groupBy("high", "low").agg(F.min("doc_id").alias("set_id"))
    members = stored(
        join_summary(fingerprints, set_ids, ["high", "low"]).select("doc_id", "set_id")
    )
    frequencies = shingle_counts.filter("is_shared").selectExpr(
        "key AS shingle", "n AS frequency"
    )
    return ShingleSets(sizes, members, sets, frequencies)


def distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as one flat array, and the count per text.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words = split_words(texts)
    ngrams = ngram_hashes(words.hashes, shingle_words)
    sets = []
    for end, count in zip(np.cumsum(words.counts).tolist(), words.counts.tolist()):
        length = max(min(count, shingle_words), 1)
        sets.append(np.sort(ngrams[length - 1][end - count + length - 1 : end]))
    shingles = np.concatenate(sets)
    text_indices = parent_indices(np.array([len(hashes) for hashes in sets]))
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _compute_set_sizes(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        _, counts = distinct_shingles(chunk["text"], shingle_words)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "n_shingles": counts})


def _extract_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingles, counts = distinct_shingles(chunk["text"], shingle_words)
        shingle_lists = pa.ListArray.from_arrays(
            np.cumulative_sum(counts, include_initial=True), shingles.view(np.int64)
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_lists})


def _count_shingles(shingle_words: int, chunk: pa.RecordBatch) -> KeyedValues:
    """Emit (1, `doc_id`) per shingle for summing. If a shingle's total count is 1, the id sum identifies its document."""
    shingles, counts = distinct_shingles(chunk["text"], shingle_words)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
    return KeyedValues(shingles, np.stack([np.ones_like(doc_ids), doc_ids], axis=1))


def _summarise_shingle_counts(_shard: int, sums: KeyedValues) -> pa.Table:
    """Return the frequency of each shared shingle and the number of unshared shingles per document."""
    frequency, id_sum = sums.values.T
    is_shared = frequency > 1
    doc_ids, n_unshared = np.unique(id_sum[~is_shared], return_counts=True)
    return pa.table(
        {
            "is_shared": np.repeat([True, False], [is_shared.sum(), len(doc_ids)]),
            "key": np.concatenate([sums.keys[is_shared].view(np.int64), doc_ids]),
            "n": np.concatenate([frequency[is_shared], n_unshared]),
        }
    )
