"""Encode text batches with two tokenizers and align the tokens by byte offset, for use inside tasks."""

from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termgrid.llm.text_arrays import (
    SPACE,
    unpack_numbers,
    to_binary_array,
    concat_runs,
    counts_to_offsets,
)

ID_BITS = 20
MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 2048
_COUNT_FIELDS = ("n_a", "n_b", "n_groups")

# Bytes that byte-level BPE maps to themselves. The rest map to U+0100, U+0101 and so on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))

# Mask of bytes that cannot start a whitespace character in UTF-8.
_BEGINS_WORD = ~np.isin(np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])


class AlignedBatch(NamedTuple):
    """Alignment of a text batch: `counts` by name, `groups` like `1,2|7;3|8,9`, and `links` packed as a << ID_BITS | b."""

    counts: dict[str, np.ndarray]
    groups: pa.Array
    links: np.ndarray


class Aligner:
    """Aligns a byte-level BPE tokenizer (A), given space-prefixed text, with SentencePiece (B), which adds its own prefix.

    With `by_word`, text is split before each single space that precedes a word, and the most frequent words are cached.
    This is several times faster, and produces the same tokens as long as no token in either tokenizer spans a split.
    """

    def __init__(
        self,
        definition_a: str,
        model_b: bytes,
        by_word: bool,
        remembered_bytes: int = MAX_CACHE_BYTES,
    ):
        self.a = Tokenizer.from_str(definition_a)
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        vocab_size_a = self.a.get_vocab_size()
        vocab_size_b = self.b.get_piece_size()
        if max(vocab_size_a, vocab_size_b) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} entries")
        token_bytes = (
            self.a.id_to_token(i).translate(_UNPRINTABLE).encode("latin-1", "replace")
            for i in range(vocab_size_a)
        )
        self.bytes_a = pa.array(token_bytes, pa.large_binary())
        self.bytes_b = pa.array(
            map(self._piece_bytes, range(vocab_size_b)), pa.large_binary()
        )
        self.labels = pa.array(
            (
                f"{i}{sep}"
                for i in range(max(vocab_size_a, vocab_size_b))
                for sep in ",|;"
            ),
            pa.large_binary(),
        )
        self.by_word = by_word
        self.remembered_bytes = remembered_bytes
        self.known = self._align_words(pa.array([], pa.large_binary()))
        self.uses = np.empty(0, np.int64)

    def align(self, texts: pa.Array) -> AlignedBatch:
        """Align a batch. A text that is null, empty or does not round-trip through both tokenizers has no tokens."""
        words, n_words = self._words(texts)
        cache_indices = self._look_up(words)
        is_lossless = (
            _run_sums(self.known["n_a"].to_numpy()[cache_indices] == 0, n_words) == 0
        )
        cache_indices, n_words = (
            cache_indices[np.repeat(is_lossless, n_words)],
            n_words * is_lossless,
        )
        cached = self.known.drop_columns("word").take(cache_indices)
        links, n_links = unpack_numbers(concat_runs(cached["links"], n_words), np.int64)
        counts = {
            name: _run_sums(cached[name].to_numpy(), n_words) for name in _COUNT_FIELDS
        } | {"n_links": n_links}
        return AlignedBatch(
            counts,
            pc.binary_slice(concat_runs(cached["groups"], n_words), 0, -1),
            links,
        )

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self.b.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self.b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the spans that can be encoded independently, each with its leading space, and the count per text."""
        prefixed = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_bytes = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = counts_to_offsets(np.array([*map(len, prefixed)]))
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self.by_word:
            is_boundary[1:-2] = (
                (text_bytes[:-2] != SPACE)
                & (text_bytes[1:-1] == SPACE)
                & _BEGINS_WORD[text_bytes[2:]]
            )
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(text_bytes, word_offsets), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the `known` cache, adding misses. A full cache evicts its least frequently used third."""
        while self.known.nbytes > self.remembered_bytes and len(self.known):
            retained_indices = np.sort(
                np.argsort(-self.uses)[: 2 * len(self.uses) // 3]
            )
            self.known, self.uses = (
                self.known.take(retained_indices),
                self.uses[retained_indices],
            )
        n_cached = len(self.known)
        dict_encoded = pa.concat_arrays([self.known["word"], words]).dictionary_encode()
        self.known = pa.concat_batches(
            [self.known, self._align_words(dict_encoded.dictionary[n_cached:])]
        )
        cache_indices = dict_encoded.indices.to_numpy()[n_cached:]
        self.uses = np.pad(self.uses, (0, len(self.known) - n_cached)) + np.bincount(
            cache_indices, minlength=len(self.known)
        )
        return cache_indices

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Compute the counts, links and groups of each word. Every group ends in a semicolon."""
        (ids_a, n_a), (ids_b, n_b) = self._encode(words)
        decodings = concat_runs(self.bytes_a.take(ids_a), n_a), concat_runs(
            self.bytes_b.take(ids_b), n_b
        )
        is_lossless = pc.and_(
            *(pc.equal(words, decoded) for decoded in decodings)
        ).to_numpy(zero_copy_only=False)
        ids_a, ids_b, n_a, n_b = (
            ids_a[np.repeat(is_lossless, n_a)],
            ids_b[np.repeat(is_lossless, n_b)],
            n_a * is_lossless,
            n_b * is_lossless,
        )
        ends_a = np.cumsum(pc.binary_length(self.bytes_a).to_numpy()[ids_a])
        ends_b = np.cumsum(pc.binary_length(self.bytes_b).to_numpy()[ids_b])
        # Each interval between consecutive token boundaries, from either tokenizer, has exactly one overlapping pair.
        ends = np.flatnonzero(np.bincount(np.concatenate([ends_a, ends_b])))
        links = (
            ids_a[np.searchsorted(ends_a, ends)] << ID_BITS
            | ids_b[np.searchsorted(ends_b, ends)]
        )
        link_offsets = np.searchsorted(
            ends,
            counts_to_offsets(pc.binary_length(words).to_numpy() * is_lossless),
            "right",
        )
        is_group_end_a = np.isin(ends_a, ends_b)
        is_group_end_b = np.isin(ends_b, ends_a)
        order = np.argsort(
            np.concatenate(
                [
                    counts_to_offsets(is_group_end_a)[:-1],
                    counts_to_offsets(is_group_end_b)[:-1],
                ]
            ),
            kind="stable",
        )
        labels = self.labels.take(
            np.concatenate(
                [3 * ids_a + is_group_end_a, 3 * ids_b + 2 * is_group_end_b]
            )[order]
        )
        counts = (
            values.astype(np.int32)
            for values in (n_a, n_b, _run_sums(is_group_end_a, n_a))
        )
        columns = [
            words,
            to_binary_array(links, link_offsets * links.itemsize),
            concat_runs(labels, n_a + n_b),
            *counts,
        ]
        return pa.record_batch(columns, ["word", "links", "groups", *_COUNT_FIELDS])

    def _encode(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the flattened token ids and the token count per word, for tokenizers A and B."""
        ids_a, ids_b = [], []
        for batch in batched(
            (word.decode(errors="replace") for word in words.to_pylist()),
            _WORDS_PER_CALL,
        ):
            ids_a += [
                encoding.ids
                for encoding in self.a.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids_b += self.b.encode([word[1:] for word in batch], num_threads=1)
        return [
            (
                np.fromiter(chain.from_iterable(ids), np.int64),
                np.fromiter(map(len, ids), np.int64),
            )
            for ids in (ids_a, ids_b)
        ]


def _run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])
