"""Approximate statistics from mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.terms import Terms, calendar_year, in_terms

# HyperLogLog with 2^14 buckets: 8 KB per sketch, and a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
DISTINCT_COUNT_COLUMNS = {
    "courses": "code",
    "instructors": "instructor",
    "rooms": "room",
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000


def term_summaries(schedule: DataFrame) -> DataFrame:
    """Return one row per term with its row count and HLL sketches of its distinct courses, instructors and rooms.

    Values are hashed first, because the sketch would ignore an empty string.
    """
    sketches = (
        F.hll_sketch_agg(F.xxhash64(column), SKETCH_LG_CONFIG_K).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    )
    return schedule.groupBy("semester").agg(F.count("*").alias("n_rows"), *sketches)


def _estimate_aggregates() -> list[Column]:
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    )
    return [F.sum("n_rows").alias("n_rows"), *estimates]


def estimate_terms(summaries: DataFrame, terms: Terms) -> DataFrame:
    """Merge the `term_summaries` of the given terms into a single row of estimates."""
    return summaries.filter(in_terms(terms)).agg(*_estimate_aggregates())


def estimate_periods(summaries: DataFrame) -> DataFrame:
    """Roll up the estimates by term, calendar year and all time, with the aggregation level in `grain`."""
    periods = F.expr(
        "stack(3, 'term', semester, 'year', year, 'all', 'all') AS (grain, period)"
    )
    with_periods = summaries.withColumn("year", calendar_year()).select("*", periods)
    return with_periods.groupBy("grain", "period").agg(*_estimate_aggregates())


def class_size_quantiles(schedule: DataFrame) -> DataFrame:
    """Compute the exact class count, exact maximum size and approximate size quantiles per year and class type."""
    quantiles = F.percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        schedule.groupBy("semester", "code", "crn", "schtype")
        .agg(F.max("actual").alias("size"))
        .groupBy(calendar_year().alias("calendar_year"), "schtype")
        .agg(
            F.count("*").alias("classes"),
            F.max("size").alias("largest"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
