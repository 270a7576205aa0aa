import math
import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from termgrid.llm import quality, quantile_sketch, queries
from termgrid.llm.quantile_sketch import BUCKET_GROWTH_FACTOR, RELATIVE_ERROR
from tests.builders import read_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
    write_tables,
)


def test_metrics_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = Random(6)
    repetitive_texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "#\t"], k=rng.randint(0, 80)))
        for _ in range(150)
    ]
    boundary_texts = [
        f"a b c d e a b c d e {generate_text(1, n_words)}" for n_words in (39, 40)
    ]
    long_text = (
        f"{generate_text(2, 50)} {generate_text(3, 5000)} {generate_text(2, 50)}"
    )
    data_dir = write_tables(
        tmp_path,
        documents=documents(
            spark, [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts, long_text]
        ),
    )
    results = queries.quality_verdicts(spark, data_dir).collect()
    assert sorted(row[:7] for row in results) == run_reference_sql(
        data_dir, "text_measures"
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_rejects_low_quality_and_keeps_clean_sample_documents(spark, sample_dir):
    results = queries.quality_verdicts(spark, sample_dir).collect()
    assert sorted(row[:7] for row in results) == run_reference_sql(
        sample_dir, "text_measures"
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    low_quality_kept, clean_kept = (
        [r.kept for r in results if not r.base_failed and labels.get(r.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.1 and np.mean(clean_kept) > 0.99


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_hashtag_text(seed):
        return generate_text(seed, 100).replace(" t", " #t")

    def generate_compound_text(seed):
        return re.sub(r"(\S+) (\S+)", r"\1\2", generate_text(seed, 200))

    inliers = [make_doc(-n, generate_text(n, 100)) for n in range(400)] + [
        make_doc(150 + n, generate_hashtag_text(n), source="tags") for n in range(80)
    ]
    inliers += [
        make_doc(230 + n, generate_compound_text(n), None, None) for n in range(80)
    ]
    inliers += [
        inliers[0],
        make_doc(None, generate_text(999, 200_000)),
        make_doc(400, generate_text(400, 100), source="tiny"),
    ]
    outliers = [
        make_doc(500, generate_hashtag_text(500)),
        make_doc(501, generate_compound_text(501)),
        make_doc(502, generate_text(502, 100), None, None),
    ]
    outliers += [
        make_doc(503, generate_text(503, 100).replace(" ", " | "), source="all junk"),
        make_doc(504, None),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", inliers + outliers),
        "kept n_words limits group signal",
    )
    assert Counter(quality.filter_by_quality(docs).collect()) == Counter(
        (*row, *["extra"] * 5) for row in inliers
    )


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    values = spark.range(5000).selectExpr(
        "id % 7 AS part", "1 AS key", "if(id < 500, 0, exp(id / 300)) AS value"
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p99": 0.99}
    single, merged = (
        quantile_sketch.estimate_quantiles(
            quantile_sketch.build_sketches(values, keys, "value"), ["key"], quantiles
        ).first()
        for keys in (["key"], ["key", "part"])
    )
    assert single == merged
    assert single[1:] == pytest.approx(
        (5000, 0, math.exp(2499 / 300), math.exp(4949 / 300)), rel=0.005
    )


def test_empty_table_and_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert quality.assess_quality(documents(spark, [])).collect() == []
    quality.measure(documents(spark, ["word"])).where("n_repeat_words > 0").explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_doubled_words_fail_unless_typical_for_language(spark):
    def generate_doubled_text(seed, n_words, interval):
        """Generate synthetic text with one in every `interval` words doubled."""
        words = generate_text(seed, n_words).split()
        return " ".join(
            word if pos % interval else f"{word} {word}"
            for pos, word in enumerate(words)
        )

    inliers = [make_doc(n, generate_text(n, 100)) for n in range(100)] + [
        make_doc(100, generate_doubled_text(100, 100, 40))
    ]
    inliers += [
        make_doc(200 + n, generate_doubled_text(n, 100, 4), lang="id")
        for n in range(50)
    ]
    outliers = [
        make_doc(500, generate_doubled_text(500, 8, 1)),
        make_doc(501, generate_doubled_text(501, 3000, 1)),
        make_doc(502, generate_doubled_text(502, 100, 4)),
    ]
    rejected = (
        quality.assess_quality(table(spark, "documents", inliers + outliers))
        .where("NOT kept")
        .collect()
    )
    assert {row.doc_id: row.failed_rules for row in rejected} == {
        row[0]: ["doubled_words"] for row in outliers
    }


def reference_signals(text):
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    chars = "".join(words)
    return {
        "n_words": len(words),
        "word_length": len(chars) / len(words),
        "symbols": len(re.findall(quality.SYMBOL_PATTERN, text)) / len(words),
        "non_letters": sum(unicodedata.category(char)[0] not in "LM" for char in chars)
        / len(chars),
        "duplicate_lines": 1 - len(set(lines)) / len(lines),
        "doubled_words": sum(word == next_word for word, next_word in pairwise(words))
        / len(words),
    }


@pytest.mark.parametrize("has_floors", [True, False])
def test_quality_results_match_reference_thresholds(spark, sample_dir, has_floors):
    rules = [
        rule._replace(least_margin=rule.least_margin * has_floors)
        for rule in quality.RULES
    ]
    rows = [
        row | reference_signals(row["text"])
        for row in read_rows(sample_dir, "documents")
    ]

    @cache
    def compute_quartiles(signal, **filters):
        values = sorted(row[signal] for row in rows if filters.items() <= row.items())
        exact = (
            values[math.ceil(quantile * len(values)) - 1]
            for quantile in (0.25, 0.5, 0.75)
        )
        bucketed = [
            value
            and BUCKET_GROWTH_FACTOR ** math.ceil(math.log(value, BUCKET_GROWTH_FACTOR))
            * (1 - RELATIVE_ERROR)
            for value in exact
        ]
        return np.array(bucketed), len(values)

    def smooth_quartiles(signal, row):
        (observed, n), (prior, _) = (
            compute_quartiles(signal, lang=row["lang"], **filters)
            for filters in ({"source": row["source"]}, {})
        )
        return (n * observed + quality.PRIOR_DOCUMENTS * prior) / (
            n + quality.PRIOR_DOCUMENTS
        )

    def passes_rule(row, rule):
        (q1, median, q3), median_words = (
            smooth_quartiles(rule.name, row),
            smooth_quartiles("n_words", row)[1],
        )
        margin = (
            max(quality.IQR_MULTIPLIER * (q3 - q1), rule.least_margin)
            * max(1, median_words / row["n_words"]) ** 0.5
        )
        return all(
            direction * (row[rule.name] - median) <= margin
            for direction in rule.directions
        )

    base_failed = {
        row[0]: row[-1] for row in run_reference_sql(sample_dir, "text_measures")
    }
    expected = {
        row["doc_id"]: not base_failed[row["doc_id"]]
        and all(passes_rule(row, r) for r in rules)
        for row in rows
    }
    results = quality.assess_quality(
        queries.load(spark, sample_dir, "documents"), rules
    )
    assert dict(results.select("doc_id", "kept").collect()) == expected


def test_adaptive_threshold_is_inclusive(spark):
    limits_expr = (
        "map('symbols', named_struct('median', 0.25D, 'margin', 0.25D)) AS limits"
    )
    thresholds = spark.sql(f"SELECT 'en' AS lang, 'web' AS source, {limits_expr}")
    metrics = quality.measure(
        documents(
            spark, [generate_text(1, 20) + "#" * n_symbols for n_symbols in (10, 11)]
        )
    )
    assert dict(
        quality.apply_quality_rules(metrics, thresholds)
        .select("doc_id", "kept")
        .collect()
    ) == {0: True, 1: False}
