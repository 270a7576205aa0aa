"""Substring and wildcard matching between two tables, implemented as equi-joins.

Comparing every pattern with every text would be a cross join. Instead, each text is indexed by all its n-grams of a few
fixed lengths, and each pattern looks up one n-gram that any match must contain. The full pattern is then checked
against the full text of each candidate, so the result is exact.

Each pattern uses the n-gram shared by the fewest other patterns. Many patterns have a common prefix, such as a building
name, and every text containing it would otherwise join to all of them. Where many patterns have no alternative n-gram,
such as those without literal text, a tiled join distributes the skewed key across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.text import wildcard_to_regex
from termgrid.operators.skew import join_summary, tiled_join
from termgrid.sources.scratch import materialise, materialise_with_metric

# Length 0 lets a pattern without any literal text find every candidate.
NGRAM_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 12)

# With at most this many patterns per n-gram, cost scales with the size of the texts and Spark balances the join itself.
UNTILED_NEEDLES = 256


def _ngrams_sql(text: str, length: str) -> str:
    """Build a SQL expression for the array of a text's n-grams of the given length."""
    starts_sql = (
        f"sequence(1, if({length} = 0, 1, greatest(length({text}) - {length} + 1, 1)))"
    )
    return f"transform({starts_sql}, start -> substring({text}, start, {length}))"


def _candidates(
    patterns: DataFrame,
    literals_sql: str,
    texts: DataFrame,
    text: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each distinct pattern to the texts containing an n-gram chosen from its literals, without duplicate pairs."""
    ngram_length_sql = f"array_max(filter(array{NGRAM_LENGTHS}, n -> exists({literals_sql}, piece -> n <= length(piece))))"
    patterns_with_length = patterns.selectExpr("*", f"{ngram_length_sql} AS _length")
    join_keys = [*keys, "_fragment"]
    eligible_literals_sql = f"filter({literals_sql}, piece -> length(piece) >= _length)"
    pattern_ngrams_sql = f"flatten(transform({eligible_literals_sql}, piece -> {_ngrams_sql('piece', '_length')}))"
    pattern_ngrams = patterns_with_length.selectExpr(
        *patterns.columns, f"explode(array_distinct({pattern_ngrams_sql})) AS _fragment"
    )
    rarest_ngrams, (max_frequency, lengths) = materialise_with_metric(
        join_summary(
            pattern_ngrams,
            pattern_ngrams.groupBy(*join_keys).agg(F.count("*").alias("_users")),
            join_keys,
        )
        .groupBy(*patterns.columns)
        .agg(F.expr("min(struct(_users, _fragment)) AS _rarest"))
        .select(*patterns.columns, "_rarest.*"),
        F.expr(
            "struct(coalesce(max(_users), 0), sort_array(collect_set(length(_fragment))))"
        ),
    )
    text_ngrams_sql = f"flatten(transform(array({', '.join(map(str, lengths or [0]))}), n -> {_ngrams_sql(text, 'n')}))"
    index = texts.selectExpr(
        *texts.columns, f"explode(array_distinct({text_ngrams_sql})) AS _fragment"
    )
    lookups = rarest_ngrams.drop("_users")
    if max_frequency <= UNTILED_NEEDLES:
        return index.join(lookups, join_keys).drop("_fragment")
    filtered_index = materialise(
        join_summary(
            index, lookups.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    return tiled_join(filtered_index, lookups, join_keys, UNTILED_NEEDLES).drop(
        "_fragment"
    )


def substring_join(
    substrings: DataFrame, substring: str, texts: DataFrame, text: str
) -> DataFrame:
    """Join rows where the `text` column contains the `substring` column."""
    return _candidates(substrings, f"array({substring})", texts, text, []).filter(
        F.contains(text, substring)
    )


def wildcard_join(
    patterns: DataFrame,
    pattern: str,
    texts: DataFrame,
    text: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows on `keys` where the entire `text` matches the `pattern`, ignoring case.

    `%` matches any text and `_` matches one character. There is no escape character.
    """
    regex_patterns = patterns.withColumn("_regex", wildcard_to_regex(F.lower(pattern)))
    lowercase_texts = texts.withColumn("_text", F.lower(text))
    pairs = _candidates(
        regex_patterns,
        f"split(lower({pattern}), '[%_]')",
        lowercase_texts,
        "_text",
        keys,
    )
    return pairs.filter(F.rlike("_text", "_regex")).drop("_regex", "_text")
