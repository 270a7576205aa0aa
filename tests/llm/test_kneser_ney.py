import math
import zlib
from collections import Counter, defaultdict

import pytest

from termgrid.llm import kneser_ney, queries
from tests.builders import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

START, END = "start of text", "end of text"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following the textbook definition."""

    def __init__(self, texts, order):
        self.order, self.raw = order, Counter()
        for tokens in ([START, *split_words(text), END] for text in texts):
            self.raw.update(
                tuple(tokens[i : i + n])
                for n in range(1, order + 1)
                for i in range(len(tokens) - n + 1)
            )
        self.raw.pop((START,), None)
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, raw_count in self.raw.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }
        self.sums = {
            context: (
                sum(counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)] for c in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }
        self.n_words, self.n_tokens = len(self.followers[()]), sum(
            self.raw[(word,)] for word in self.followers[()]
        )

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, *kneser_ney.FALLBACK_DISCOUNTS]

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word) if context else 1 / (self.n_words + 1)
        )
        if context not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def scores(self, text):
        tokens = [START, *split_words(text), END]
        contexts = [
            tuple(tokens[max(i - self.order + 1, 0) : i]) for i in range(1, len(tokens))
        ]
        counts = [self.raw[(token,)] for token in tokens[1:]]
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(
                math.log10((count + 1) / (self.n_tokens + self.n_words + 1))
                for count in counts
            ),
            sum(
                math.log10(self.probability(context, token))
                for context, token in zip(contexts, tokens[1:])
            ),
        )


def assert_scores_match(reference_model, scored_rows, texts):
    for row in scored_rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference_model.scores(texts[row.doc_id]))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model_on_edge_cases(spark, tmp_path, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 30)] * 7,
        generate_text(2, 20_000),
    ]
    texts = dict(enumerate([*train_texts, "never seen", generate_text(3, 200)])) | {
        None: "one one"
    }
    rows = [make_doc(doc_id, text) for doc_id, text in texts.items()] + [
        make_doc(4, texts[4])
    ]
    model = kneser_ney.train_ngram_model(
        with_conflicting_columns(documents(spark, train_texts), "shard block"),
        f"{tmp_path}/m",
        order,
    )
    docs = with_conflicting_columns(table(spark, "documents", rows), "score n_tokens")
    scored_rows = kneser_ney.score_documents(docs, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert_scores_match(ReferenceKneserNeyModel(train_texts, order), scored_rows, texts)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed, 300) for seed in range(9)], 3)
    for context in [
        (),
        (START,),
        ("never", "seen"),
        tuple(split_words(generate_text(0, 2))),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.followers[()], "new"]
        ) == pytest.approx(1)


def test_sample_is_scored_by_model_fit_on_training_split(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    scored_rows = queries.language_model_scores(spark, tiny_dir).collect()
    assert_scores_match(reference_model, scored_rows, texts)
    assert {(row.doc_id, row.held_out, row.train_tokens) for row in scored_rows} == {
        (doc_id, doc_id in held_out, reference_model.n_tokens) for doc_id in texts
    }
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_saved_model_loads_from_hadoop_filesystem(spark, tmp_path):
    texts = [generate_text(seed, 50) for seed in range(5)]
    kneser_ney.train_ngram_model(documents(spark, texts), f"{tmp_path}/model", order=2)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    model = kneser_ney.load_ngram_model(spark, "viewfs://models/all/model")
    assert_scores_match(
        ReferenceKneserNeyModel(texts, 2),
        kneser_ney.score_documents(documents(spark, texts), model).collect(),
        texts,
    )
    with pytest.raises(FileExistsError):
        kneser_ney.train_ngram_model(documents(spark, texts), f"{tmp_path}/model")


def test_empty_tables(spark, tmp_path):
    model = kneser_ney.train_ngram_model(documents(spark, []), f"{tmp_path}/model")
    assert kneser_ney.score_documents(
        documents(spark, ["two words"]), model
    ).collect() == [(0, 3, 0, 0.0, 0.0, 1.0)]
    assert kneser_ney.score_documents(documents(spark, []), model).collect() == []
