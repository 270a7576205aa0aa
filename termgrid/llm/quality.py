"""Document quality rules with adaptive thresholds, using only built-in Spark SQL functions.

No fixed cutoff suits a whole corpus: German words are longer than English ones, and forums use more symbols than
newspapers. Each signal is therefore sketched per language and source, and a document fails if it is an outlier relative
to its group's median. Unlike a percentile cutoff, this rejects nothing from a clean source.

The steps are `measure`, `sketch_signals`, `fit_thresholds` and `apply_quality_rules`. Sketches from multiple loads can
be stored and unioned before fitting. `assess_quality` and `filter_by_quality` run the full pipeline.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm import quantile_sketch
from termgrid.llm.steps import broadcast_if_small, stored, anti_join_ids

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

IQR_MULTIPLIER = 6.0
PRIOR_DOCUMENTS = 20
MAX_BROADCAST_GROUPS = 100_000


class QualityRule(NamedTuple):
    """A signal, as a SQL expression over the metrics, and the directions (-1 low, 1 high) in which it can fail.

    `least_margin` is the minimum tolerance around the median, since most documents in a group may have the same value.
    """

    name: str
    signal: str
    directions: tuple[int, ...]
    least_margin: float


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", (-1, 1), 1.5),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (1,), 0.05),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", (1,), 0.2),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", (1,), 0.4),
    QualityRule("doubled_words", "try_divide(n_doubled_words, n_words)", (1,), 0.1),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row. Otherwise Spark re-evaluates it for each array element `func` iterates over."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. N-grams are compared by their 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            _evaluate_once(
                _evaluate_once(F.sort_array(ngrams), find_repeat_starts), count_covered
            ),
        ).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _count_adjacent_duplicates(words: Column) -> Column:
    """Count words equal to the previous word. The repeated n-gram check misses texts that double every word."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def measure(docs: DataFrame) -> DataFrame:
    """Compute word, symbol, line and repetition counts over each full text, keeping `doc_id`, `lang` and `source`."""
    text = F.coalesce("text", F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def compute_metrics(doc: Column) -> Column:
        metrics = {
            "n_words": F.size(doc.words),
            "word_chars": F.length(F.array_join(doc.words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(doc.lines) - F.size(F.array_distinct(doc.lines)),
            "n_repeat_words": _count_repeated_words(doc.words),
            "n_lines": F.size(doc.lines),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
            "n_doubled_words": _count_adjacent_duplicates(doc.words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return docs.select(
        "doc_id",
        "lang",
        "source",
        F.inline(F.transform(F.array(tokenized), compute_metrics)),
    )


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`: one for each rule, plus one for the word count."""
    signals = {"n_words": "n_words"} | {rule.name: rule.signal for rule in rules}
    values = metrics.filter("n_words > 0").unpivot(
        ["lang", "source"],
        [F.expr(sql).cast("double").alias(name) for name, sql in signals.items()],
        "signal",
        "value",
    )
    return quantile_sketch.build_sketches(values, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    fence: float = IQR_MULTIPLIER,
    prior_documents: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Fit `limits` per `lang` and `source`, mapping each signal to its `median` and a `margin` of `fence` * IQR.

    Each group's quartiles are shrunk toward those of its language, which act as a prior with weight `prior_documents`.
    Small sources therefore follow their language and large ones their own distribution, with a smooth transition.
    """
    quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    group_quartiles = quantile_sketch.estimate_quantiles(
        sketches, ["lang", "source", "signal"], quartiles
    ).alias("own")
    lang_quartiles = stored(
        quantile_sketch.estimate_quantiles(sketches, ["lang", "signal"], quartiles)
    )
    prior = broadcast_if_small(lang_quartiles, MAX_BROADCAST_GROUPS).alias("prior")
    lower, median, upper = (
        F.expr(
            f"(own.weight * own.{name} + {prior_documents} * prior.{name}) / (own.weight + {prior_documents})"
        )
        for name in quartiles
    )
    limit = F.struct(median.alias("median"), (fence * (upper - lower)).alias("margin"))
    return (
        group_quartiles.join(
            prior, F.expr("own.lang <=> prior.lang AND own.signal = prior.signal")
        )
        .groupBy("own.lang", "own.source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("own.signal", limit))).alias(
                "limits"
            )
        )
    )


def apply_quality_rules(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Join documents to their group's thresholds and add the `base_failed`, `failed_rules` and `kept` columns.

    Averages over few words have higher variance, so margins widen for documents shorter than their group's median.
    Documents whose group has no thresholds are checked against the base rule only.
    """
    join_key = F.struct("lang", "source").alias("group")
    limits = broadcast_if_small(
        stored(thresholds.select(join_key, "limits")), MAX_BROADCAST_GROUPS
    )
    margin_scale = F.expr(
        "sqrt(greatest(1, try_divide(limits['n_words'].median, n_words)))"
    )

    def check_rule(rule: QualityRule) -> Column:
        limit = F.col("limits")[rule.name]
        deviation = F.array_max(
            F.array(
                *(
                    sign * (F.expr(rule.signal) - limit.median)
                    for sign in rule.directions
                )
            )
        )
        return F.when(
            deviation
            > F.greatest(limit.margin, F.lit(rule.least_margin)) * margin_scale,
            rule.name,
        )

    return (
        metrics.select("*", join_key)
        .join(limits, "group", "left")
        .select(
            *metrics.columns,
            F.expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
            ),
            F.array_compact(F.array(*map(check_rule, rules))).alias("failed_rules"),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, fence: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the metrics and rule results for each (`doc_id`, `text`, `lang`, `source`) row. Texts are read once.

    Null or empty texts have no words, fail the base rule and do not affect the thresholds. A null language or source
    forms its own group. Duplicate rows are each counted and returned. Values exactly on a threshold pass. Long texts
    are not truncated. Other columns are ignored, and empty input produces an empty result.
    """
    metrics = stored(measure(docs))
    return apply_quality_rules(
        metrics, fit_thresholds(stored(sketch_signals(metrics, rules)), fence), rules
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, fence: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the full rows that pass `assess_quality`. Rows that share a `doc_id` are kept or dropped together."""
    return anti_join_ids(
        docs,
        stored(assess_quality(docs, rules, fence).filter("NOT kept").select("doc_id")),
    )
