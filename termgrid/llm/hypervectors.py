"""Executor-side hyperdimensional text profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. *Binding* encodes an n-gram by rotating each letter vector by
its position and multiplying the results. *Bundling* sums n-gram vectors into a profile. Vectors are stored as bits, so
multiplication is an XOR.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termgrid.llm.text_arrays import GAP, SPACE, distinct_small_ints, normalise_texts

_NGRAMS_PER_BATCH = 256
_WEIGHT_STEPS = 4


class VectorSpace(NamedTuple):
    """Hypervector settings: `dimensions` (divisible by 8), the n-gram length, and the seed for the letter vectors."""

    dimensions: int = 4096
    gram_length: int = 3
    seed: int = 0


class NgramCounts(NamedTuple):
    """Sparse COO matrix: text `rows[i]` contains n-gram `grams[columns[i]]` (a row of code points) `counts[i]` times."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    grams: np.ndarray


def count_ngrams(texts: pa.Array, gram_length: int) -> NgramCounts:
    """Count the n-grams of letters and word breaks in each text. A text has n-grams if and only if it has a letter."""
    normalised = normalise_texts(texts, str.isalpha, gap=gram_length)
    alphabet = distinct_small_ints(normalised.symbols)
    base = len(alphabet)
    n_positions = len(normalised.symbols) - gram_length + 1
    # Encode each position as one integer: the text index, followed by the n-gram's digits in base `len(alphabet)`.
    code_dtype = np.min_scalar_type(len(texts) * base**gram_length)
    symbol_to_digit = np.zeros(alphabet[-1] + 1, code_dtype)
    symbol_to_digit[alphabet] = range(base)
    digits = symbol_to_digit.take(normalised.symbols)
    text_offsets = np.concatenate([[0], normalised.text_starts[1:], [n_positions]])
    codes = np.repeat(np.arange(len(texts)).astype(code_dtype), np.diff(text_offsets))
    for offset in range(gram_length):
        codes = codes * base + digits[offset : offset + n_positions]
    codes, counts = np.unique(codes, return_counts=True)
    gram_codes, columns = np.unique(codes % base**gram_length, return_inverse=True)
    grams = alphabet[
        np.stack(
            [
                gram_codes // base**power % base
                for power in reversed(range(gram_length))
            ],
            1,
        ).astype(int)
    ]
    is_valid = ((grams[:, 0] != GAP) & (grams > SPACE).any(axis=1))[columns]
    return NgramCounts(
        (codes[is_valid] // base**gram_length).astype(int),
        columns[is_valid],
        counts[is_valid],
        grams,
    )


def bind(grams: np.ndarray, space: VectorSpace) -> np.ndarray:
    """Encode n-grams as bit-packed hypervectors, where a set bit represents -1."""
    n_bytes = space.dimensions // 8
    alphabet, letter_indices = np.unique(grams, return_inverse=True)
    random_bytes = b"".join(
        hashlib.shake_128(f"{space.seed}:{code_point}".encode()).digest(n_bytes)
        for code_point in alphabet
    )
    letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(
        len(alphabet), n_bytes
    )
    gram_vectors = np.zeros((len(grams), n_bytes), np.uint8)
    for offset in range(space.gram_length):
        gram_vectors ^= np.roll(letter_vectors, offset, axis=1)[
            letter_indices[:, offset]
        ]
    return gram_vectors


def bundle(
    matrix: NgramCounts, n_rows: int, space: VectorSpace, dtype: type = np.float32
) -> np.ndarray:
    """Sum each row's n-gram vectors into a profile, weighted by the square root of their counts so no phrase dominates.

    Weights are rounded to integers, which makes the sums independent of the order of addition.
    """
    weights = np.rint(_WEIGHT_STEPS * np.sqrt(matrix.counts)).astype(dtype)
    # Sorting n-grams by descending document frequency keeps the dense blocks small, as few rows contain the rare ones.
    frequency_order = np.argsort(
        -np.bincount(matrix.columns, minlength=len(matrix.grams))
    )
    vectors = bind(matrix.grams[frequency_order], space)
    block_ids, columns = np.divmod(
        np.argsort(frequency_order)[matrix.columns], _NGRAMS_PER_BATCH
    )
    block_order = np.argsort(
        block_ids.astype(np.min_scalar_type(len(vectors))), kind="stable"
    )
    negative_sums = np.zeros((n_rows, space.dimensions), dtype)
    for block_id, entry_indices in enumerate(
        np.split(block_order, np.cumsum(np.bincount(block_ids)))[:-1]
    ):
        bits = np.unpackbits(
            vectors[block_id * _NGRAMS_PER_BATCH : (block_id + 1) * _NGRAMS_PER_BATCH],
            axis=1,
        )
        dense_weights = np.zeros((n_rows, len(bits)), dtype)
        dense_weights[matrix.rows[entry_indices], columns[entry_indices]] = weights[
            entry_indices
        ]
        active_rows = distinct_small_ints(matrix.rows[entry_indices])
        negative_sums[active_rows] += dense_weights[active_rows] @ bits.astype(dtype)
    return np.bincount(matrix.rows, weights, n_rows)[:, None] - 2.0 * negative_sums


def l2_normalise(profiles: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
