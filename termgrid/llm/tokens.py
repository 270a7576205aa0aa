"""Turning batches of texts into token ids, for use inside tasks."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from termgrid.llm.text_arrays import (
    SPACE,
    hash_spans,
    parent_indices,
    runs,
    partition_by_weight,
    word_spans,
)

MAX_CACHED_WORDS = 1_000_000
_BYTES_PER_CALL = 1024
_SEPARATOR = " ^ "
_IS_CAPITAL, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_uppercase, string.ascii_letters, ".,;:!?")
)


class TextEncoder:
    """Encodes whole texts, with any tokenizer. Truncation and padding are switched off, and a null text is empty."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Only the batch call skips tracking offsets. A batch of one text keeps to this task's core.
        encoded = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
            [len(ids) for ids in encoded]
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word only once, which is several times faster.

    The ids are the same for an uncased word-level tokenizer: one that lower-cases, drops white space, and splits
    punctuation from letters.
    """

    def __init__(self, definition: str, remembered_words: int = MAX_CACHED_WORDS):
        super().__init__(definition)
        self.remembered_words = remembered_words
        self.separator_ids, _ = self._encode_each([_SEPARATOR])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > self.remembered_words:
            self._forget()
        octets, starts, sizes, counts = _normalised_word_spans(texts)
        words = pa.array(hash_spans(octets, starts, sizes)).dictionary_encode()
        kinds = words.indices.to_numpy()
        order = np.argsort(words.dictionary.to_numpy())
        distinct = words.dictionary.to_numpy()[order]
        examples = np.empty(len(order), np.int64)
        examples[kinds] = np.arange(len(kinds))
        is_new = np.searchsorted(self.hashes, distinct) == np.searchsorted(
            self.hashes, distinct, "right"
        )
        if is_new.any():
            new = examples[order[is_new]]
            self._learn(
                distinct[is_new], *self._encode_words(octets, starts[new], sizes[new])
            )

        known = np.empty_like(order)
        known[order] = np.searchsorted(self.hashes, distinct)
        firsts = self.firsts[known].take(kinds)
        lengths = self.lengths[known].take(kinds)
        ids_before = np.cumulative_sum(lengths, include_initial=True)
        return self.ids[runs(firsts, lengths)], np.diff(
            ids_before[np.cumsum(counts)], prepend=0
        )

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.firsts = self.lengths = np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.firsts = np.insert(
            self.firsts, places, len(self.ids) + np.cumsum(lengths) - lengths
        )
        self.lengths = np.insert(self.lengths, places, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def _encode_words(
        self, octets: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        spaced = octets[runs(starts, sizes + 1)]
        bounds = np.cumulative_sum(sizes + 1, include_initial=True)
        spaced[bounds[1:] - 1] = SPACE
        lines = (
            spaced[bounds[first] : bounds[last]]
            for first, last in partition_by_weight(sizes, _BYTES_PER_CALL)
        )
        encoded = [
            self._encode_line(line.tobytes().decode(errors="replace")) for line in lines
        ]
        return tuple(map(np.concatenate, zip(*encoded)))

    def _encode_line(self, line: str) -> tuple[np.ndarray, np.ndarray]:
        """Words that each end in a space. One call encodes them all, unless one holds the separator."""
        ids, _ = self._encode_each([line.replace(" ", _SEPARATOR)])
        ends = np.flatnonzero(ids[:, None] == self.separator_ids)
        if len(ends) != line.count(" "):
            return self._encode_each(line.split(" ")[:-1])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _normalised_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like `word_spans`, but "Word," is "word" and ",", so there are far fewer distinct words."""
    octets, starts, sizes, counts = word_spans(texts, fold_case=False)
    # A capital before a combining mark may compose differently from its small letter, so it stays.
    octets[starts[_IS_CAPITAL[octets[starts]] & (octets[starts + 1] < 128)]] += ord(
        "a"
    ) - ord("A")
    lasts = starts + sizes - 1
    has_mark = _IS_MARK[octets[lasts]] & _IS_LETTER[octets[lasts - 1]]
    after = np.flatnonzero(has_mark) + 1
    counts = counts + np.bincount(
        parent_indices(counts)[has_mark], minlength=len(counts)
    )
    return (
        octets,
        np.insert(starts, after, lasts[has_mark]),
        np.insert(sizes - has_mark, after, 1),
        counts,
    )
