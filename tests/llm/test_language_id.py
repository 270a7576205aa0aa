import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termgrid.llm import hypervectors, language_id, queries
from tests.builders import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES_BY_LANG,
    make_doc,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_doc(seed, generate_text(seed, 200, lang), lang)
        for seed in range(5)
        for lang in SYLLABLES_BY_LANG
    ]
    edge_cases = [
        make_doc(None, None, "xx"),
        make_doc(1, "123", "yy"),
        make_doc(2, generate_text(0, 50), None),
        *[make_doc(3, "th th th " * 999)] * 20,
    ]
    return language_id.train_language_model(
        with_conflicting_columns(
            table(spark, "documents", rows + edge_cases), "gram n profile"
        )
    )


def reference_ngram_counts(text, space):
    normalised = f" {' '.join(''.join(c.lower()[0] if c.isalpha() else ' ' for c in text or '').split())} "
    padded = normalised + "\0" * space.gram_length
    n = space.gram_length
    return Counter(
        padded[i : i + n]
        for i in range(len(normalised))
        if padded[i : i + n].strip(" \0")
    )


def reference_profile(text, space):
    return reference_bundle(reference_ngram_counts(text, space), space)


def reference_bundle(ngram_counts, space):
    """Build a profile by binding and bundling bipolar (+1/-1) hypervectors, one n-gram at a time."""
    profile = np.zeros(space.dimensions)
    for ngram, count in ngram_counts.items():
        char_vectors = [
            hypervectors.bind(np.array([[ord(char)]]), space._replace(gram_length=1))
            for char in ngram
        ]
        rotated = [
            np.roll(1 - 2.0 * np.unpackbits(vector), 8 * pos)
            for pos, vector in enumerate(char_vectors)
        ]
        profile += round(4 * count**0.5) * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("gram_length", [1, 3, 9])
def test_profiles_match_reference_implementation(gram_length):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100, "de"),
        "".join(map(chr, range(0x4E00, 0x4F00))),
    ]
    space = hypervectors.VectorSpace(dimensions=128, gram_length=gram_length)
    profiles = hypervectors.bundle(
        hypervectors.count_ngrams(pa.array(texts), gram_length), len(texts), space
    )
    assert (profiles == [reference_profile(text, space) for text in texts]).all()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {(row.doc_id, row.held_out) for row in predictions} == {
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_ignores_existing_label(spark, model):
    mostly_german = f"{generate_text(7, 3000)} {generate_text(8, 400_000, 'de')}"
    texts = {
        0: None,
        1: "",
        2: "12 + 3",
        3: mostly_german,
        None: generate_text(9, 4, "ru").upper(),
    }
    rows = [make_doc(doc_id, text, lang="en") for doc_id, text in texts.items()] + [
        make_doc(0, None)
    ]
    predictions = language_id.identify_languages(
        with_conflicting_columns(table(spark, "documents", rows), "score lang_pred"),
        model,
    )
    assert model.languages == ["de", "en", "ru"]
    assert Counter(
        (row.doc_id, row.lang_pred, row.score > 0) for row in predictions.collect()
    ) == {
        (0, "und", False): 2,
        (1, "und", False): 1,
        (2, "und", False): 1,
        (3, "de", True): 1,
        (None, "ru", True): 1,
    }


def test_filter_rejects_unknown_scripts_and_preserves_columns(spark, model):
    greek = "αυτό το κείμενο είναι σε άγνωστη γραφή"
    rows = [
        make_doc(0, generate_text(20, 5)),
        make_doc(1, generate_text(21, 30, "de"), None),
        make_doc(2, greek),
        make_doc(3, None),
        make_doc(4, "..."),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "row score lang_pred"
    )
    extra_values = ("extra",) * 3
    expected = [
        (*rows[0], *extra_values),
        (*make_doc(1, rows[1][1], "de"), *extra_values),
    ]
    assert sorted(language_id.keep_languages(docs, model).collect()) == expected
    assert language_id.keep_languages(docs, model, ["de"]).collect() == expected[1:]


def test_ties_are_broken_alphabetically_by_language(spark):
    docs = table(
        spark, "documents", [make_doc(0, "twin", "nn"), make_doc(1, "twin", "nb")]
    )
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    )
    assert sorted(predictions.collect()) == [(0, "nb", 1.0), (1, "nb", 1.0)]


def test_empty_tables(spark, model):
    empty_model = language_id.train_language_model(documents(spark, []))
    assert language_id.identify_languages(
        documents(spark, ["word"]), empty_model
    ).collect() == [(0, "und", 0.0)]
    assert language_id.identify_languages(documents(spark, []), model).collect() == []


def test_training_rejects_too_many_languages(spark):
    docs = table(
        spark,
        "documents",
        [make_doc(n, "word", f"l{n}") for n in range(language_id.MAX_LANGUAGES + 1)],
    )
    with pytest.raises(ValueError, match="more than"):
        language_id.train_language_model(docs, hypervectors.VectorSpace(dimensions=8))


def test_predictions_and_scores_match_reference_cosine_classifier(spark, tmp_path):
    rows = [
        make_doc(n, generate_text(n, 3 + n % 9, lang), lang if n % 7 else None)
        for n, lang in enumerate([*SYLLABLES_BY_LANG] * 12)
    ]
    data_dir = write_tables(tmp_path, documents=table(spark, "documents", rows))
    space = hypervectors.VectorSpace()
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5]
    ngrams_by_lang = {
        lang: sum(
            (reference_ngram_counts(r[1], space) for r in train_rows if r[2] == lang),
            Counter(),
        )
        for lang in SYLLABLES_BY_LANG
    }
    prototypes = {
        lang: reference_bundle(counts, space) for lang, counts in ngrams_by_lang.items()
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(rows)
    for doc_id, _, lang_pred, score in predictions:
        profile = reference_profile(rows[doc_id][1], space)
        cosines = {
            lang: profile @ p / np.linalg.norm(profile) / np.linalg.norm(p)
            for lang, p in prototypes.items()
        }
        assert (lang_pred, score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values())),
        )


def test_calibration_without_usable_rows(spark):
    for rows in ([], [make_doc(1, None), make_doc(2, "word", None)]):
        model = language_id.train_calibrated_model(table(spark, "documents", rows))
        assert (model.languages, model.usual_scores) == ([], ())
