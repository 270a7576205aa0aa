import hashlib
import re
from collections import Counter
from functools import cache, partial
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termgrid.llm import bitmaps, queries, token_alignment
from termgrid.llm.token_links import ID_BITS, Aligner
from tests.builders import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_text,
    run_concurrently,
    table,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(seed, 3 * seed, ("en", "de", "ru")[seed % 3])
        for seed in range(70)
    ),
    " ",
    "  two  spaces  ",
    "<s>a</s> <unk> <0x41>",
    "a block ▁ becomes a space",
    "again " * 700,
    generate_text(100, 30_000),
]
ROWS = [*enumerate(TEXTS), *[(-(2**62), "twice over")] * 2, (None, "nameless")]
COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]


@cache
def tokenizers():
    config = queries.default_tokenizer_config()
    tokenizer_a = Tokenizer.from_file(config.byte_bpe_path)
    tokenizer_a.encode_special_tokens = True
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {chr(byte): byte for byte in range(256)} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=config.sentencepiece_path),
        char_to_byte,
    )


def groups_and_links(text):
    """Return reference alignment groups and links by encoding the full text and comparing all token pairs per group."""
    tokenizer_a, tokenizer_b, char_to_byte = tokenizers()
    ids = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    token_bytes = (
        [
            bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
            for token_id in ids[0]
        ],
        [
            (
                bytes([int(piece[1:-1], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(tokenizer_b.id_to_piece, ids[1])
        ],
    )
    if not text or {b"".join(side) for side in token_bytes} != {f" {text}".encode()}:
        return [], []
    spans = [
        list(pairwise(accumulate(map(len, side), initial=0))) for side in token_bytes
    ]
    shared_boundaries = {end for _, end in spans[0]} & {end for _, end in spans[1]}
    sides = [[[]], [[]]]
    for side, token_ids, token_spans in zip(sides, ids, spans):
        for token_id, (start, end) in zip(token_ids, token_spans):
            side[-1].append((token_id, start, end))
            side += [[]] * (end in shared_boundaries)
    groups = list(zip(*sides))[:-1]
    links = [
        (x[0], y[0])
        for left, right in groups
        for x in left
        for y in right
        if x[1] < y[2] and y[1] < x[2]
    ]
    return [
        "|".join(",".join(str(token[0]) for token in side) for side in group)
        for group in groups
    ], links


def reference_alignment_scores(rows):
    aligned = [(doc_id, *groups_and_links(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups, links in aligned:
        n_a, n_b = (
            sum(group.split("|")[side].count(",") + 1 for group in groups)
            for side in (0, 1)
        )
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), digest


@pytest.fixture(scope="module")
def runs(spark, tiny_dir):
    docs = with_conflicting_columns(
        table(spark, "documents", (make_doc(*row) for row in ROWS)),
        "n_a segment position groups",
    )

    def run_alignment(docs, by_word=True, **options):
        config = queries.default_tokenizer_config()._replace(by_word=by_word)
        alignment = token_alignment.align_corpus(docs, config, **options)
        scores = (
            token_alignment.compute_document_scores(alignment)
            .select(*COLUMNS, "groups")
            .collect()
        )
        return (
            scores,
            alignment.pairs.collect(),
            alignment.postings.select("segment").distinct().count(),
        )

    return run_concurrently(
        one_segment=partial(run_alignment, docs, keep_groups=True),
        many_segments=partial(
            run_alignment, docs.repartition(9), by_word=False, segment_words=4000
        ),
        no_rows=partial(run_alignment, documents(spark, [])),
        no_tokens=partial(run_alignment, documents(spark, [None, "▁"])),
        sample=lambda: queries.tokenizer_agreement(spark, tiny_dir).collect(),
    )


@pytest.mark.parametrize("case", ["one_segment", "many_segments"])
def test_scores_and_pair_counts_match_reference(runs, case):
    scores, pairs, n_segments = runs[case].result()
    assert Counter(row[:-1] for row in scores) == Counter(
        reference_alignment_scores(ROWS)
    )
    links = [groups_and_links(text)[1] for _, text in ROWS]
    assert {(p.a_id, p.b_id): p.n_links for p in pairs} == Counter(
        link for doc_links in links for link in doc_links
    )
    assert {(p.a_id, p.b_id): p.n_docs for p in pairs} == Counter(
        link for doc_links in links for link in set(doc_links)
    )
    assert (n_segments == 1) == (case == "one_segment")


def test_tied_pairs_are_all_marked_best_and_keep_groups_returns_groups(runs):
    scores, pairs, _ = runs["one_segment"].result()
    assert max(Counter(pair.b_id for pair in pairs if pair.is_best).values()) > 1
    assert {row.doc_id: row.groups for row in scores} == {
        n: ";".join(groups_and_links(text)[0]) for n, text in ROWS
    }


def test_sample_data_scores_match_reference(runs, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    assert sorted(runs["sample"].result()) == sorted(reference_alignment_scores(rows))


def test_handles_tables_without_rows_or_tokens(runs):
    assert runs["no_rows"].result() == ([], [], 0)
    assert sorted(runs["no_tokens"].result()[0]) == [
        (n, 0, 0, 0, 0, 0, 0, "", None) for n in (0, 1)
    ]


@cache
def forgetful_aligner():
    config = queries.default_tokenizer_config()
    models = (
        Path(config.byte_bpe_path).read_text(encoding="utf-8"),
        Path(config.sentencepiece_path).read_bytes(),
    )
    return Aligner(*models, by_word=True, remembered_bytes=3000)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("    \n\t\r\x1c\x85\xa0 　▁'sat1.é«ểあ😀", max_size=14),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    aligned = forgetful_aligner().align(pa.array(texts))
    expected = list(map(groups_and_links, texts))
    assert aligned.groups.to_pylist() == [
        ";".join(groups).encode() for groups, _ in expected
    ]
    assert aligned.links.tolist() == [
        a_id << ID_BITS | b_id for _, links in expected for a_id, b_id in links
    ]


@pytest.mark.parametrize("seed", range(5))
def test_bitmaps_behave_like_sets(seed):
    rng, shifts = Random(seed), [0, 0, 3, 60_000]
    parts = [
        {
            (rng.randrange(6), rng.randrange(rng.choice([40, 60_000])))
            for _ in range(300)
        }
        for _ in shifts
    ]
    part_bitmaps = [bitmaps.from_members(*np.array(sorted(part)).T) for part in parts]
    merged = bitmaps.or_merge(
        bitmaps.concatenate(part_bitmaps),
        np.repeat(shifts, [len(part.keys) for part in part_bitmaps]),
    )
    union = {
        (key, member + bitmaps.WORD_BITS * shift)
        for part, shift in zip(parts, shifts)
        for key, member in part
    }
    assert dict(zip(merged.keys, merged.popcounts())) == Counter(
        key for key, _ in union
    )
    totals = merged.totals(1 << 10 * merged.keys)
    assert {
        (key, pos)
        for pos in np.flatnonzero(totals)
        for key in range(6)
        if totals[pos] >> 10 * key & 1
    } == union
