import os
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termgrid.llm import hilbert, packing, queries, tokens
from tests.builders import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES_BY_LANG,
    make_doc,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [*"AaIJsté.,!'^ \n\t\xa0̇̌1Σ😀", "<|endoftext|>", "<|ENDOFTEXT|>", "the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_packing_config().tokenizer_path)


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return tokens.WordEncoder(tokenizer.to_str(), remembered_words=50)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = forgetful_encoder.encode(pa.array(texts))
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(ids) for ids in expected],
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("vocabulary", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_every_token_is_packed_exactly_once(spark, vocabulary, by_word):
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{vocabulary}.json"
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000), *[generate_text(1, 40)] * 30]
    rows = [
        *(make_doc(n, text) for n, text in enumerate(texts)),
        make_doc(None, "no id"),
        *[make_doc(99, generate_text(2, 90))] * 2,
    ]
    config = packing.Packing(
        tokenizer_path,
        end_id=70_000,
        pad_id=7,
        sequence_length=96,
        by_word=by_word,
        tokens_per_range=20_000,
    )
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "ids start length vector curve_key sequence_id"
    )
    sequences = packing.pack_documents(docs, config).collect()

    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = Counter()
    actual = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, config.end_id]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, pos, token)
                for pos, token in piece_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (
            0 if offset.bit_count() == 1 else 96 - offset
        )
    assert actual == expected
    range_ids = {sequence.sequence_id >> 32 for sequence in sequences}
    assert 1 < len(range_ids) >= sum(sequence.n_tokens < 96 for sequence in sequences)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


@pytest.mark.parametrize(("n_empty", "stored_ids"), [(0, []), (4, [4]), (5, [4096])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_empty, stored_ids
):
    sequences = packing.pack_documents(
        documents(spark, [None] * n_empty), queries.default_packing_config()
    ).collect()
    assert [len(sequence.ids) // 4 for sequence in sequences] == stored_ids


def test_hilbert_order_clusters_documents_by_language(spark):
    langs = list(SYLLABLES_BY_LANG) * 60
    docs = documents(
        spark, (generate_text(seed, 150, lang) for seed, lang in enumerate(langs))
    )
    pieces = packing.explode_sequence_pieces(
        packing.pack_documents(docs, queries.default_packing_config())
    ).filter("start = 0")
    ordered_langs = [
        langs[piece.doc_id]
        for piece in sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset))
    ]
    assert sum(
        lang == next_lang for lang, next_lang in pairwise(ordered_langs)
    ) > 0.85 * len(langs)


def test_sample_checksums_match_token_ids(spark, tiny_dir, tokenizer):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_dir, "documents")}
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) == len(pieces)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )


def test_packing_order_matches_locally_computed_hilbert_keys(
    spark, tiny_dir, tokenizer
):
    rows = read_rows(tiny_dir, "documents")
    token_ids = [
        [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in rows
    ]
    counts = np.array([len(ids) for ids in token_ids])
    vectors = np.vstack(
        [
            hilbert.hash_features(np.array(ids, np.uint32), np.array([len(ids)]))
            for ids in token_ids
        ]
    )
    keys = hilbert.compute_hilbert_keys(
        vectors, hilbert.fit_pca_projection(hilbert.compute_moments(vectors, counts), 4)
    )
    docs = queries.load(spark, tiny_dir, "documents")
    config = queries.default_packing_config()._replace(tokens_per_range=20_000)
    pieces = packing.explode_sequence_pieces(
        packing.pack_documents(docs.repartition(5), config)
    )
    ordered_doc_ids = [
        piece.doc_id
        for piece in pieces.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert ordered_doc_ids == [
        doc_id for _, doc_id in sorted(zip(keys, (row["doc_id"] for row in rows)))
    ]
