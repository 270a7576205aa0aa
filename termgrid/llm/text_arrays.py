"""Helpers for processing text batches as NumPy arrays of words or characters inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 2048
SPACE = 32
GAP = 0

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The 64-bit word `hashes` of a batch of texts, in order, and the word `counts` per text."""

    hashes: np.ndarray
    counts: np.ndarray


class NormalisedTexts(NamedTuple):
    """A batch of texts as one code point array. `origins` holds each symbol's position before collapsing separators."""

    symbols: np.ndarray
    text_starts: np.ndarray
    origins: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `CHUNK_BYTES` of `column` to bound task memory. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in partition_by_weight(
            np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS), CHUNK_BYTES
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine chunks from `split_batches` up to `target_bytes` of text or `target_rows`, overshooting by under one chunk."""
    buffered = []
    for chunk in split_batches(batches):
        buffered.append(chunk)
        if (
            sum(batch["text"].nbytes for batch in buffered) >= target_bytes
            or sum(map(len, buffered)) >= target_rows
        ):
            combined, buffered = pa.concat_batches(buffered), []
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def to_binary_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from `data` and 64-bit byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.LargeBinaryArray, counts: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate consecutive values in runs of length `counts`, without copying the data."""
    _, offsets, data = values.buffers()
    return to_binary_array(
        data,
        np.frombuffer(offsets, np.int64)[values.offset + counts_to_offsets(counts)],
    )


def unpack_numbers(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat `dtype` array, and return it with the element count per value."""
    buffer = concat_runs(values.cast(pa.large_binary()), np.array([len(values)]))[
        0
    ].as_buffer()
    return (
        np.frombuffer(buffer, dtype),
        pc.binary_length(values).to_numpy() // np.dtype(dtype).itemsize,
    )


def partition_by_weight(
    weights: np.ndarray, max_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total weight of at most `max_weight`. A heavier element gets its own range."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + max_weight, "right"
                )
            ),
        )
        yield start, end
        start = end


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def runs(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for every start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace and hash each word. A null text has no words."""
    text_bytes, starts, lengths, counts = word_spans(texts, fold_case=True)
    return HashedWords(hash_spans(text_bytes, starts, lengths), counts)


def word_spans(
    texts: pa.Array, fold_case: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, each word's start offset and length, and the word count per text."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = bytearray(b" ").join([*encoded, b" " * 8])
    text_bytes = np.frombuffer(data.lower() if fold_case else data, np.uint8)
    in_word = (text_bytes != SPACE) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
    )
    return text_bytes, starts, ends - starts, counts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in eight-byte blocks. `data` must have eight bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * runs(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(blocks) + offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
    )
    return mix64(hashes + lengths.astype(np.uint64))


def ngram_hashes(tokens: np.ndarray, max_order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each position, for n from 1 to `max_order`. Callers must mask n-grams that span texts."""
    hashes_by_order = [tokens]
    for _ in range(max_order - 1):
        hashes_by_order.append(
            mix64(np.roll(hashes_by_order[-1], 1) * _GOLDEN_RATIO_64 + tokens)
        )
    return hashes_by_order


def normalise_texts(
    texts: pa.Array, should_keep: Callable[[str], bool], gap: int
) -> NormalisedTexts:
    """Lowercase the characters that pass `should_keep` and collapse each run of other characters into one space.

    Each text is padded with a space at both ends, and `gap` copies of `GAP` go before, between and after the texts.
    """
    decoded = [
        text.decode(errors="replace")
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
    joined = (" " * gap).join(["", *(f" {text} " for text in decoded), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    alphabet = distinct_small_ints(code_points)
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = [
        ord(char.lower()[0]) if should_keep(char) else SPACE
        for char in map(chr, alphabet)
    ]
    symbols = char_map.take(code_points)
    gap_starts = np.cumsum([0, *(len(text) + 2 + gap for text in decoded)])
    symbols[gap_starts[:, None] + np.arange(gap)] = GAP
    is_space = symbols == SPACE
    origins = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    return NormalisedTexts(
        symbols.take(origins), np.searchsorted(origins, gap_starts[:-1] + gap), origins
    )


def distinct_small_ints(values: np.ndarray) -> np.ndarray:
    """Deduplicate small non-negative integers, such as code points, returning them in ascending order without a sort."""
    return np.flatnonzero(np.bincount(values))
