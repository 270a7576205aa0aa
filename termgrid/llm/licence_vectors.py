"""Comparing passages with licence templates by the cosine of sparse TF-IDF vectors, for use inside tasks.

Terms are words and pairs of words, without case and without copyright holders. A term weighs more the fewer licences
use it, so a passage scores the same in any corpus. A term that no template has weighs least, and only lengthens the
passage's vector.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termgrid.llm.licence_templates import UNRECOGNISED
from termgrid.llm.posting_blocks import split_terms
from termgrid.llm.text_arrays import (
    unpack_numbers,
    hash_spans,
    ngram_hashes,
    counts_to_offsets,
    parent_indices,
    runs,
    partition_by_weight,
)

# A wording with this many terms is a licence's whole text. Related licences share most of theirs, so a whole text, and
# all of a licence file, must reach a higher cosine than a notice. The best licence must also lead the next by a margin.
FULL_TEXT_TERMS = 150
MIN_FULL_TEXT_COSINE = 0.8
MARGIN = 0.01

# With fewer terms in common a cosine counts as 0, or a line of just the German word "mit" would name a licence.
MIN_SHARED_TERMS = 3

_PASSAGE_BITS = 16
_BYTES_PER_BATCH = 1 << 21
_PASSAGES_PER_BATCH = 1 << 13

# What says nothing about a licence: the ".0" of a version, a copyright holder, and typographic punctuation.
_NOISE_PATTERN = (
    r"(?m)(\d)\.0\b"
    r"|(?:copyright\s*(?:\(c\)|©|\d{4})|©).*?(?:\.\s|$|(all rights|licen[cs]ed|released))"
    r"|[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
)
_VERSION_RE = re.compile(
    r"(?:version\W*|v\.? ?|(?<![\d.])(?=\d+\.\d))(\d+(?:\.[1-9]\d*)?)", re.IGNORECASE
)
_TITLE_RE = re.compile(rf"\s*[^\d.]{{,120}}?{_VERSION_RE.pattern}", re.IGNORECASE)


class LicenceMatch(NamedTuple):
    """The `licence` that a passage states, and the `cosine` and number of `terms` of its closest wording."""

    licence: str
    cosine: float
    terms: int


class TemplateVectors:
    """Pairs of a licence and one of its wordings, as unit vectors with an inverted index."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        self.licences = np.array([licence for licence, _ in templates])
        self.min_cosine = min_cosine
        self.versions = np.array(
            [next(iter(_VERSION_RE.findall(wording)), "") for _, wording in templates]
        )
        terms, self.wordings, frequencies = _term_frequencies(
            pa.array(wording for _, wording in templates)
        )
        self.terms, numbers, self.list_sizes = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        names, licence_numbers = np.unique(self.licences, return_inverse=True)
        users = np.bincount(
            np.unique(numbers * len(names) + licence_numbers[self.wordings])
            // len(names)
        )
        self.idf, self.list_starts = 1 + np.log(len(names) / users), counts_to_offsets(
            self.list_sizes
        )
        weights = frequencies * self.idf[numbers]
        self.sizes = np.bincount(self.wordings, minlength=len(templates))
        self.units = (
            weights / np.sqrt(np.bincount(self.wordings, weights**2))[self.wordings]
        )

    def cosines(self, passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The passages with enough known terms to reach `min_cosine`, and their cosine to each wording."""
        terms, owner, frequencies = _term_frequencies(passages)
        numbers = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        is_known = self.terms[numbers] == terms
        weights = frequencies * np.where(is_known, self.idf[numbers], 1)
        lengths = np.sqrt(np.bincount(owner, weights**2, len(passages)))
        numbers, owner, units = (
            numbers[is_known],
            owner[is_known],
            weights[is_known] / lengths[owner[is_known]],
        )
        is_hopeful = (
            np.bincount(owner, units**2, len(passages)) >= self.min_cosine**2 - 1e-6
        )
        sizes = self.list_sizes[numbers] * is_hopeful[owner]
        rows = np.cumsum(is_hopeful) - 1
        entries = runs(self.list_starts[numbers], sizes)
        shape = (is_hopeful.sum(), len(self.licences))
        cells = np.repeat(rows[owner] * shape[1], sizes) + self.wordings[entries]
        products = np.bincount(
            cells, np.repeat(units, sizes) * self.units[entries], shape[0] * shape[1]
        )
        shared = np.bincount(cells, minlength=len(products)).reshape(shape)
        is_evidence = shared >= np.minimum(self.sizes, MIN_SHARED_TERMS)
        return (
            np.flatnonzero(is_hopeful),
            products.reshape(shape).round(6) * is_evidence,
        )

    def matches(
        self, passages: pa.Array, is_licence_file: np.ndarray
    ) -> Iterator[tuple[int, LicenceMatch]]:
        """The number and the match of each passage that reaches `min_cosine` with any wording."""
        sizes = np.maximum(
            pc.binary_length(passages).to_numpy(),
            _BYTES_PER_BATCH // _PASSAGES_PER_BATCH,
        )
        for start, end in partition_by_weight(sizes, _BYTES_PER_BATCH):
            numbers, cosines = self.cosines(passages[start:end])
            is_close = cosines.max(axis=1) >= self.min_cosine
            for number, row in zip(
                (start + numbers[is_close]).tolist(), cosines[is_close]
            ):
                yield number, self._match(
                    passages[number].as_py(), row, is_licence_file[number]
                )

    def _match(
        self, passage: str, cosines: np.ndarray, is_licence_file: bool
    ) -> LicenceMatch:
        """The closest wording's licence, if the passage states its version and no other licence fits nearly as well."""
        is_whole = is_licence_file or self.sizes[cosines.argmax()] >= FULL_TEXT_TERMS
        # Further down, a whole text also names the versions of other licences.
        fitting = cosines * np.isin(
            self.versions,
            ["", *_VERSION_RE.findall(passage)[: 1 if is_whole else None]],
        )
        best = fitting.argmax()
        licence = str(self.licences[best])
        rival = fitting[self.licences != self.licences[best]].max(initial=0)
        if fitting[best] < max(
            self.min_cosine,
            MIN_FULL_TEXT_COSINE * is_whole,
            rival + MARGIN,
            cosines.max() - MARGIN,
        ):
            licence, best = UNRECOGNISED, cosines.argmax()
        return LicenceMatch(
            self._as_titled(passage, licence) if is_whole else licence,
            fitting[best],
            int(self.sizes[best]),
        )

    def _as_titled(self, text: str, licence: str) -> str:
        """A title that names another licence decides if that one's text is not a template, and is otherwise a doubt.

        Some licences differ from their relatives by a single section, and only the name tells them apart.
        """
        title = _TITLE_RE.match(text)
        titles = [title[0]] if title and title.end() < len(text) else []
        for _, named in self.matches(pa.array(titles, pa.string()), np.array([False])):
            wordings = self.licences == named.licence
            if named.licence != licence and any(self.versions[wordings]):
                return (
                    UNRECOGNISED
                    if self.sizes[wordings].max() >= FULL_TEXT_TERMS
                    else named.licence
                )
        return licence


def _term_frequencies(passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hashed term with each passage that has it, in that order, and its damped frequency there."""
    words, counts = split_terms(
        pc.replace_substring_regex(pc.utf8_lower(passages), _NOISE_PATTERN, r"\1 \2")
    )
    octets, sizes = unpack_numbers(words, np.uint8)
    singles, pairs = ngram_hashes(
        hash_spans(np.pad(octets, (0, 8)), counts_to_offsets(sizes)[:-1], sizes), 2
    )
    owner = parent_indices(counts).astype(np.uint16)
    follows = runs(0, counts) > 0
    keys = np.concatenate(
        [singles << _PASSAGE_BITS | owner, (pairs << _PASSAGE_BITS | owner)[follows]]
    )
    keys, occurrences = np.unique(keys, return_counts=True)
    return keys >> _PASSAGE_BITS, keys.astype(np.uint16), 1 + np.log(occurrences)
