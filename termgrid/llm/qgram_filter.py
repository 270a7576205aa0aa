"""Finding passages of short segments in long texts within an edit budget, for use inside tasks.

The q-gram lemma (Jokinen and Ukkonen, 1991): a passage of m symbols that occurs with at most k edits shares at least
m + 1 - q(k + 1) q-grams with that place, all on k + 1 neighbouring diagonals. As in SWIFT (Rasmussen, Stoye and Myers,
2006), the q-grams of whole segments are counted in overlapping bands of diagonals. In a band that reaches the bound,
the lemma for shorter grams tells at which offsets a passage can begin, and only those are aligned.
"""

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from termgrid.llm.hash_counts import dictionary_encode, run_starts
from termgrid.llm.text_arrays import GAP, counts_to_offsets, runs, partition_by_weight

HITS_PER_BATCH = 1 << 19
_REGIONS_PER_BATCH = 1 << 10
_SHORT_GRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_TABLE_BITS = 24


class PassageIndex:
    """The q-grams of some segments, in a hash table. A collision only adds hits, so it never hides a match.

    Each segment has a row of ascending `sizes`, by default just its length, and of their edit `budgets`. A passage
    begins at every offset that leaves room for the least size, and matches if it is within the budget at any size.
    Passages are numbered in order, each segment's from its entry in `first_passages`.
    """

    def __init__(
        self,
        segments: list[str],
        budgets: np.ndarray,
        q: int,
        sizes: np.ndarray | None = None,
    ):
        self.q = q
        self.budgets = budgets.reshape(len(segments), -1)
        self.lengths = np.array([len(segment) for segment in segments])
        self.sizes = self.lengths[:, None] if sizes is None else sizes
        self.needed = self._surviving(q).min(axis=1)
        self.short_gram = min(q, _SHORT_GRAM_LENGTH)
        self.short_needed = self._surviving(self.short_gram)
        self.symbols = np.array(segments).view(np.uint32).reshape(len(segments), -1)
        self.first_passages = counts_to_offsets(self.lengths - self.sizes[:, 0] + 1)
        # A band is two strips of diagonals and overlaps the next by one, so any k + 1 diagonals lie in a single band.
        # Its first strip holds the lowest hit, from which the alignment can stray by a strip on either side.
        self.strip = max(int(budgets.max()), 1)
        self.width = 3 * self.strip
        self.span = self.symbols.shape[1] + self.width

        places = runs(
            np.arange(len(segments)) * self.symbols.shape[1], self.lengths - q + 1
        ).astype(np.int32)
        self.table_bits = min(len(places).bit_length() + 4, _MAX_TABLE_BITS)
        slots = self._slots(self.symbols.ravel())[places]
        self.gram_segments, self.gram_offsets = np.divmod(
            places[np.argsort(slots)], self.symbols.shape[1]
        )
        self.slot_starts = counts_to_offsets(
            np.bincount(slots, minlength=1 << self.table_bits)
        ).astype(np.int32)
        self.slot_is_used = np.diff(self.slot_starts) > 0

    def write(self, file: pa.NativeFile) -> None:
        """Store the index as an uncompressed Arrow file, with the bytes of each array as one column."""
        arrays = {name: np.asarray(value) for name, value in vars(self).items()}
        kinds = {
            name: json.dumps([array.dtype.str, array.shape])
            for name, array in arrays.items()
        }
        batch = pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}, metadata=kinds
        )
        with pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def mapped(cls, path: str) -> "PassageIndex":
        """A stored index, mapped into memory. The workers of a machine share one copy of it."""
        with pa.memory_map(path) as file:
            batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
        index = cls.__new__(cls)
        for name, column in zip(batch.schema.names, batch.columns):
            dtype, shape = json.loads(batch.schema.metadata[name.encode()])
            array = np.frombuffer(column[0].as_buffer(), dtype).reshape(shape)
            setattr(index, name, array if shape else array.item())
        return index

    def segment(self, number: int) -> str:
        return (
            self.symbols[number, : self.lengths[number]].tobytes().decode("utf-32-le")
        )

    def search(
        self, text: np.ndarray, hits_at_once: int = HITS_PER_BATCH
    ) -> np.ndarray:
        """Rows of passage, edits, start and end: the first of the best matches of each passage in each text.

        `text` holds the texts with `span` or more gap symbols around each. Once a passage is found in a text without
        edits, it is not aligned there again.
        """
        text_starts = np.flatnonzero((text[:-1] == GAP) & (text[1:] != GAP)) + 1

        def pairs(passages: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return passages * (len(text_starts) + 1) + np.searchsorted(
                text_starts, ends
            )

        found = [np.empty((0, 4), np.int64)]
        exact = np.empty(0, np.int64)
        for candidates in self._candidates(text, text_starts, hits_at_once):
            segments, offsets, bands = candidates
            wanted = pairs(
                self.first_passages[segments] + offsets,
                (bands - 1) * self.strip + self.span,
            )
            if (is_open := ~np.isin(wanted, exact)).any():
                found.append(
                    np.concatenate(list(self._align(text, *candidates[:, is_open])))
                )
                passages, edits, _, ends = found[-1].T
                still_ahead = exact >= pairs(self.first_passages[segments[-1]], 0)
                exact = np.append(exact[still_ahead], pairs(passages, ends)[edits == 0])
        matches = np.concatenate(found)
        passages, edits, starts, ends = matches.T
        order = np.lexsort((starts, edits, pairs(passages, ends)))
        return matches[order[run_starts(pairs(passages, ends)[order])]]

    def _candidates(
        self, text: np.ndarray, text_starts: np.ndarray, hits_at_once: int
    ) -> Iterator[np.ndarray]:
        """Batches of the segments, offsets and bands at which a passage can begin, in order of segment and band."""
        segments, bands = self._regions(text, hits_at_once)
        texts = np.searchsorted(text_starts, (bands - 1) * self.strip + self.span)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(text, (self.strip, self.span)), self.span
        )
        waiting = np.empty((3, 0), np.int64)
        for first in range(0, len(bands), _REGIONS_PER_BATCH):
            some = np.arange(first, min(first + _REGIONS_PER_BATCH, len(bands)))
            # A text that repeats itself shows a segment the same window over and over, and only the first can matter.
            shown = windows[bands[some] * self.strip]
            owners = np.stack([segments[some], texts[some]], axis=1)
            _, kinds = dictionary_encode(np.hstack([owners.astype(shown.dtype), shown]))
            new = np.unique(kinds, return_index=True)[1]
            # Comparing only the low byte of each symbol is faster, and can only add shared grams.
            regions, offsets = self._beginnings(
                segments[some[new]], shown[new].astype(np.uint8)
            )
            waiting = np.hstack(
                [
                    waiting,
                    [segments[some[new]][regions], offsets, bands[some[new]][regions]],
                ]
            )
            *full, waiting = np.hsplit(
                waiting, range(_REGIONS_PER_BATCH, waiting.shape[1], _REGIONS_PER_BATCH)
            )
            yield from full
        yield waiting

    def _surviving(self, q: int) -> np.ndarray:
        """The lemma's bound for each segment and size."""
        return self.sizes + 1 - q * (self.budgets + 1)

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """The table slot of the q-gram that starts at each position."""
        hashes = np.zeros(len(symbols) - self.q + 1, np.uint32)
        for place in range(self.q):
            hashes += symbols[place : place + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self.table_bits

    def _regions(
        self, text: np.ndarray, hits_at_once: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The segments and bands that share as many q-grams as the lemma demands."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.slot_is_used.take(slots))
        starts = self.slot_starts.take(slots[positions])
        sizes = self.slot_starts.take(slots[positions] + 1) - starts
        strips = len(text) // self.strip + 2
        cell_type = np.promote_types(
            np.min_scalar_type(-len(self.lengths) * strips * self.strip), np.int32
        )
        regions = [np.empty(0, np.int64)]
        for first, last in partition_by_weight(sizes, hits_at_once):
            # Reading on by one span lets this stretch see all hits of a match that begins in it.
            some = slice(
                first, np.searchsorted(positions, positions[last - 1] + self.span)
            )
            grams = runs(starts[some], sizes[some])
            diagonals = np.repeat(
                positions[some].astype(cell_type), sizes[some]
            ) - self.gram_offsets.take(grams)
            cells = np.sort(
                self.gram_segments.take(grams) * cell_type.type(strips)
                + diagonals // self.strip
            )
            # In sorted order, a band holds n hits if the hit n - 1 places after its first is at most one strip away.
            ahead = cells[self.needed.min() - 1 :]
            is_first = np.diff(cells[: len(ahead)], prepend=cell_type.type(-1)) > 0
            hits = np.flatnonzero((ahead - cells[: len(ahead)] <= 1) & is_first)
            in_band = np.searchsorted(cells, cells[hits] + 1, "right") - hits
            regions.append(cells[hits[in_band >= self.needed[cells[hits] // strips]]])
        return np.divmod(np.unique(np.concatenate(regions)), strips)

    def _beginnings(
        self, segments: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The regions and offsets from which a passage of some size shares enough short grams with its window."""
        symbols = self.symbols[segments].astype(np.uint8).T.copy()
        windows = windows.T.copy()
        n_grams = len(symbols) - self.short_gram + 1
        is_shared = np.zeros((n_grams, len(segments)), bool)
        for diagonal in range(self.width):
            equal = symbols == windows[diagonal : diagonal + len(symbols)]
            whole = equal[:n_grams].copy()
            for place in range(1, self.short_gram):
                whole &= equal[place : place + n_grams]
            is_shared |= whole
        is_shared &= (
            np.arange(n_grams)[:, None] <= self.lengths[segments] - self.short_gram
        )
        regions = np.flatnonzero(
            is_shared.sum(axis=0, dtype=np.int32)
            >= self.short_needed[segments].min(axis=1)
        )
        segments = segments[regions]
        offsets = np.arange(n_grams)[:, None]
        before = np.cumulative_sum(
            is_shared[:, regions], axis=0, dtype=np.int32, include_initial=True
        )
        can_begin = np.zeros((n_grams, len(regions)), bool)
        for sizes, needed in zip(self.sizes[segments].T, self.short_needed[segments].T):
            ends = offsets + sizes
            shared = (
                np.take_along_axis(
                    before, np.minimum(ends - self.short_gram + 1, n_grams), 0
                )
                - before[:-1]
            )
            can_begin |= (shared >= needed) & (ends <= self.lengths[segments])
        passed, offsets = np.nonzero(can_begin.T)
        return regions[passed], offsets

    def _align(
        self,
        text: np.ndarray,
        segments: np.ndarray,
        offsets: np.ndarray,
        bands: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Banded alignment of many passages side by side, each up to the first size at which it is within the budget.

        A cell holds edits × width + the diagonal on which its path began, so the minimum also tells where it starts.
        """
        width, corners = self.width, (bands - 1) * self.strip + offsets
        longest = int(self.sizes[segments].max())
        number = np.min_scalar_type((longest + width) * width).type
        window = text.take(corners + np.arange(longest + width)[:, None], mode="clip")
        cells = np.repeat(np.arange(width, dtype=number)[:, None], len(bands), axis=1)
        for aligned, size in pairwise([0, *np.unique(self.sizes[segments]).tolist()]):
            places = segments * self.symbols.shape[1] + offsets
            for row in range(aligned, size):
                deleted = cells[1:] + width
                cells += (
                    window[row : row + width]
                    != self.symbols.take(places + row, mode="clip")
                ) * number(width)
                np.minimum(cells[:-1], deleted, out=cells[:-1])
                for inserted in (
                    1 << power for power in range(self.strip.bit_length())
                ):
                    np.minimum(
                        cells[inserted:],
                        cells[:-inserted] + inserted * width,
                        out=cells[inserted:],
                    )
            edits, began = np.divmod(cells.min(axis=0), width)
            budgets = np.where(
                self.sizes[segments] == size, self.budgets[segments], -1
            ).max(axis=1)
            fits = offsets + size <= self.lengths[segments]
            passages = self.first_passages[segments] + offsets
            ends = corners + size + cells.argmin(axis=0)
            yield np.stack([passages, edits, corners + began, ends], axis=1)[
                fits & (edits <= budgets)
            ]
            goes_on = fits & (budgets < edits) & (edits <= self.budgets[segments, -1])
            segments, offsets, corners, cells, window = (
                values.compress(goes_on, axis=-1)
                for values in (segments, offsets, corners, cells, window)
            )
