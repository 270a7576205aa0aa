"""One shard of the search index as NumPy arrays, for use inside tasks.

A document is a vector of *impacts*, one per term, and a score is its inner product with a query's weights. A long
posting list is clustered by the similarity of those vectors and cut into blocks, and a block's *summary* is their
coordinatewise maximum, as in Seismic (Bruch, Nardini, Rulli and Venturini, 2024). Here summaries are rounded up and
never pruned, so their inner product with a query is an exact upper bound.

Terms are ranked from common to rare, and a list answers only for the documents whose rarest query term it is. So a
summary needs just its own term and commoner ones. Where it stores no coordinate, the term's `peak` in the whole shard
stands in; a list that is a single block stores nothing else.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termgrid.llm.text_arrays import (
    to_binary_array,
    counts_to_offsets,
    parent_indices,
    runs,
)

MAX_IMPACT = 1_000_000
_IMPACT_QUANTISATION_STEP = MAX_IMPACT // 16
_SKETCH_DIMENSIONS = 32

# Each byte as it stands in a term, or 0 if it separates terms.
_CASE_FOLD_TABLE = bytes(
    octet if octet > 127 or chr(octet).isalnum() else 0 for octet in range(256)
).lower()


class IndexConfig(NamedTuple):
    """The shape of an index. It steers the work and never changes a result.

    A shard holds about `shard_bytes` of text, and a block at most `block_size` documents. Summaries store coordinates
    for a shard's `summary_terms` commonest terms.
    """

    shard_bytes: int = 16 << 20
    block_size: int = 64
    summary_terms: int = 1024


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in a row, and how many each text has."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    folded = b" ".join([*encoded, b""]).translate(_CASE_FOLD_TABLE)
    starts, ends = (
        np.flatnonzero(np.diff(np.frombuffer(folded, np.uint8) != 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
    )
    return (
        to_binary_array(
            folded.translate(None, b"\0"), counts_to_offsets(ends - starts)
        ).view(pa.large_string()),
        counts,
    )


def build_posting_lists(
    terms: pa.Array,
    lengths: np.ndarray,
    impact: Callable[[np.ndarray, np.ndarray], np.ndarray],
    blocking: IndexConfig,
) -> dict[str, pa.Array]:
    """Invert documents of the given `lengths` to one row per term. `impact` takes occurrences and their documents."""
    vocabulary = terms.dictionary_encode()
    n_docs = len(lengths)
    keys = vocabulary.indices.to_numpy() * np.int64(n_docs) + parent_indices(lengths)
    keys, occurrences = np.unique(keys, return_counts=True)
    term = (keys // n_docs).astype(np.int32)
    members = (keys % n_docs).astype(np.int16)
    impacts = impact(occurrences, members).astype(np.int32)
    sizes = np.bincount(term)
    bounds = counts_to_offsets(sizes)
    ranks = np.argsort(np.argsort(-sizes, kind="stable")).astype(np.int32)
    levels = (-(-impacts // _IMPACT_QUANTISATION_STEP)).astype(np.uint8)
    is_common = ranks[term] < blocking.summary_terms
    vectors = np.zeros((n_docs, blocking.summary_terms), np.uint8)
    vectors[members[is_common], ranks[term[is_common]]] = levels[is_common]
    sketches = _compute_sketches(vectors)
    block_sizes = [None] * len(sizes)
    summaries = [None] * len(sizes)
    random = np.random.default_rng(0)
    for number in np.flatnonzero(sizes > blocking.block_size).tolist():
        own = slice(bounds[number], bounds[number + 1])
        order, starts = _cluster_documents(
            sketches[members[own]], blocking.block_size, random
        )
        members[own], impacts[own], ends = (
            members[own][order],
            impacts[own][order],
            np.append(starts[1:], len(order)),
        )
        blocks = members[own][
            np.minimum(starts + np.arange(blocking.block_size)[:, None], ends - 1)
        ]
        maxima = vectors[blocks, : ranks[number]].max(axis=0), np.maximum.reduceat(
            levels[own][order], starts
        )
        block_sizes[number], summaries[number] = (ends - starts).astype(
            np.int16
        ), np.column_stack(maxima).tobytes()
    return {
        "term": vocabulary.dictionary.cast(pa.string()),
        "n_docs": pa.array(sizes, pa.int32()),
        "rank": pa.array(ranks),
        "peak": pa.array(np.maximum.reduceat(impacts, bounds[:-1])),
        "members": pa.ListArray.from_arrays(bounds, members),
        "impacts": pa.ListArray.from_arrays(bounds, impacts),
        "block_sizes": pa.array(block_sizes, pa.list_(pa.int16())),
        "summaries": pa.array(summaries, pa.binary()),
    }


def _compute_sketches(vectors: np.ndarray) -> np.ndarray:
    """Short unit vectors whose inner products follow the cosines of the centred document vectors."""
    directions = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], _SKETCH_DIMENSIONS), np.float32
    )
    projected = vectors.astype(np.float32) @ directions
    projected -= projected.mean(axis=0)
    return projected / np.maximum(
        np.linalg.norm(projected, axis=1, keepdims=True), 1e-9
    )


def _cluster_documents(
    sketches: np.ndarray, block_size: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Give each document to the most similar of a few leaders. Return their new order and where its blocks start."""
    similarities = (
        sketches @ sketches[random.permutation(len(sketches))[::block_size]].T
    )
    leaders = similarities.argmax(axis=1)
    sizes = np.bincount(leaders)
    return np.lexsort((-similarities.max(axis=1), leaders)), np.flatnonzero(
        runs(0, sizes) % block_size == 0
    )


class ShardSearcher:
    """Searches the lists of one shard that a batch of queries asks for. They must be in order of `rank`."""

    def __init__(self, lists: pa.Table, n_docs: int):
        self.ranks, self.peaks, self.weights = (
            lists[name].to_numpy() for name in ("rank", "peak", "weight")
        )
        sizes = lists["n_docs"].to_numpy()
        members = pc.list_flatten(lists["members"]).to_numpy()
        self.members = np.split(members, np.cumsum(sizes))
        self.block_sizes = lists["block_sizes"].to_pylist()
        self.summaries = lists["summaries"].to_pylist()
        by_document = np.argsort(members, kind="stable")
        self.vector_terms = parent_indices(sizes)[by_document]
        self.vector_impacts = pc.list_flatten(lists["impacts"]).to_numpy()[by_document]
        self.vector_sizes = np.bincount(members, minlength=n_docs)
        self.vector_starts = counts_to_offsets(self.vector_sizes)

    def best(
        self, terms: np.ndarray, k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The `k` best documents that reach `floor` for the lists numbered in `terms`, and their scores.

        Lists are visited from rare to common, and the floor rises as soon as `k` documents exceed it.
        """
        weights = np.zeros_like(self.weights)
        scores = np.full(len(self.vector_sizes), -1)
        weights[terms] = self.weights[terms]
        ceilings = np.cumsum(self.weights[terms] * self.peaks[terms])
        leading = np.full(k, floor)
        for count in range(len(terms), 0, -1):
            if ceilings[count - 1] < leading[0]:
                break
            candidates = self.promising(terms[:count], leading[0])
            if len(candidates := candidates[scores[candidates] < 0]):
                scores[candidates] = self._scores(candidates, weights)
                leading = np.sort(np.concatenate([leading, scores[candidates]]))[-k:]
        found = np.flatnonzero(scores >= leading[0])
        found = found[np.argsort(-scores[found], kind="stable")[:k]]
        return found, scores[found]

    def promising(self, terms: np.ndarray, floor: int) -> np.ndarray:
        """The members of the last list in `terms`, without the blocks whose summary proves them to be below `floor`."""
        own, commoner = terms[-1], terms[:-1]
        if self.summaries[own] is None:
            return self.members[own]
        summaries = np.frombuffer(self.summaries[own], np.uint8).reshape(
            len(self.block_sizes[own]), -1
        )
        stored, others = np.split(
            commoner, [np.searchsorted(self.ranks[commoner], summaries.shape[1] - 1)]
        )
        levels = (
            summaries[:, self.ranks[stored]] @ self.weights[stored]
            + summaries[:, -1] * self.weights[own]
        )
        bounds = (
            levels * _IMPACT_QUANTISATION_STEP
            + self.weights[others] @ self.peaks[others]
        )
        return self.members[own][np.repeat(bounds >= floor, self.block_sizes[own])]

    def _scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.vector_sizes[documents]
        entries = runs(self.vector_starts[documents], sizes)
        products = weights[self.vector_terms[entries]] * self.vector_impacts[entries]
        return np.add.reduceat(products, counts_to_offsets(sizes)[:-1])
