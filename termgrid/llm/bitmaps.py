"""Many compressed bitmaps in one set of NumPy arrays, for use inside tasks.

A bitmap is cut into words of 16 bits, and only the words that are not zero are kept. Each takes 32 bits: above, its
distance from the word before it; below, its own bits.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from termgrid.llm.hash_counts import run_starts
from termgrid.llm.text_arrays import counts_to_offsets

WORD_BITS = 16
MAX_WORDS = 1 << 16
_WORD_MASK = (1 << WORD_BITS) - 1


class Bitmaps(NamedTuple):
    """Bitmaps that are not empty: their `keys`, how many words each has, and all their `words` in a row."""

    keys: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    def select(self, mask: np.ndarray) -> "Bitmaps":
        return Bitmaps(
            self.keys[mask], self.sizes[mask], self.words[np.repeat(mask, self.sizes)]
        )

    def places(self) -> np.ndarray:
        """The number that each word would have in its uncompressed bitmap."""
        reached = counts_to_offsets(self.words >> WORD_BITS)
        return reached[1:] - np.repeat(
            reached[counts_to_offsets(self.sizes)[:-1]], self.sizes
        )

    def popcounts(self) -> np.ndarray:
        """How many members each bitmap has."""
        return np.diff(
            counts_to_offsets(np.bitwise_count(self.words & _WORD_MASK))[
                counts_to_offsets(self.sizes)
            ]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each possible member, the sum of the `values` of the bitmaps that hold it."""
        sums = np.zeros(MAX_WORDS * WORD_BITS, np.int64)
        bits = self.words.astype(np.uint16)
        firsts = self.places() * WORD_BITS
        values = np.repeat(values, self.sizes)
        while len(bits):
            others = bits & (bits - 1)
            np.add.at(sums, firsts + np.bitwise_count((bits ^ others) - 1), values)
            left = np.flatnonzero(others)
            bits = others[left]
            firsts = firsts[left]
            values = values[left]
        return sums


def from_members(keys: np.ndarray, members: np.ndarray) -> Bitmaps:
    """One bitmap per key, from pairs of key and member that are in order of both."""
    return _compress(
        keys,
        members // WORD_BITS,
        np.uint32(1) << (members % WORD_BITS).astype(np.uint32),
    )


def concatenate(parts: Sequence[Bitmaps]) -> Bitmaps:
    return Bitmaps(*map(np.concatenate, zip(*parts)))


def or_merge(bitmaps: Bitmaps, shifts: np.ndarray) -> Bitmaps:
    """Move each bitmap up by its number of words in `shifts`, and unite those with one key. Keys come out sorted."""
    keys, numbers = np.unique(bitmaps.keys, return_inverse=True)
    entries = np.repeat(numbers * MAX_WORDS + shifts, bitmaps.sizes) + bitmaps.places()
    entries <<= WORD_BITS
    entries |= bitmaps.words & _WORD_MASK
    entries.sort()
    words = entries.astype(np.uint32)
    merged = _compress(
        (entries >> 32).astype(np.int32), words >> WORD_BITS, words & _WORD_MASK
    )
    return merged._replace(keys=keys[merged.keys])


def _compress(keys: np.ndarray, places: np.ndarray, bits: np.ndarray) -> Bitmaps:
    """Unite the bits of each key and place, which are in order of both."""
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (places[1:] != places[:-1])
    starts = np.flatnonzero(is_new)
    keys = keys[starts]
    places = places[starts].astype(np.uint32)
    firsts = run_starts(keys)
    distances = np.diff(places, prepend=np.uint32(0))
    distances[firsts] = places[firsts]
    words = distances << WORD_BITS | np.bitwise_or.reduceat(bits, starts)
    return Bitmaps(
        keys[firsts], np.diff(firsts, append=len(keys)).astype(np.int32), words
    )
