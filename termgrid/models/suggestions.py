"""Recommend instructors who could take over a course.

Courses are usually reassigned to instructors who have recently been active in the same subject. Instructors are
therefore ranked by recency-weighted offerings, once per subject and once globally as a fallback for subjects with too
few candidates. Each course joins only to enough top-ranked rows to fill its suggestions after its past instructors are
excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.codes import extract_subject
from termgrid.functions.labels import is_named_instructor
from termgrid.functions.terms import calendar_year
from termgrid.operators.skew import explode_range, with_row_number, top
from termgrid.sources.scratch import materialise

HISTORY_CUTOFF_TERM = "201709"

# The weight of an offering halves with each year.
YEARLY_DECAY = 0.5

# Sentinel for the global ranking. Subjects never contain a space, so it cannot collide with a real one.
_ALL_SUBJECTS = "all subjects"
_PAIR_KEYS = ["code", "instructor"]

# Log-scaled activity, rounded to 3 decimals: keeps cardinality low, with similar relative precision at all levels.
_ACTIVITY_SQL = "round(ln(1 + sum(weight)), 3)"


def suggest_instructors(
    schedule: DataFrame, before: str = HISTORY_CUTOFF_TERM, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` instructors for each course who have never taught it, using only terms prior to `before`.

    A `score` of 1 or more means the instructor has taught in the course's subject.
    """
    history = materialise(
        schedule.filter(is_named_instructor() & (F.col("semester") < before))
        .select(*_PAIR_KEYS, "semester")
        .distinct()
    )
    pools = F.explode(F.array(extract_subject(), F.lit(_ALL_SUBJECTS))).alias("pool")
    age_years = F.greatest(int(before[:4]) - calendar_year().try_cast("int"), F.lit(0))
    activity = (
        history.select(
            "instructor", pools, F.pow(F.lit(YEARLY_DECAY), age_years).alias("weight")
        )
        .groupBy("pool", "instructor")
        .agg(
            F.expr(
                f"int(pool != '{_ALL_SUBJECTS}') + 1 - 1 / (1 + {_ACTIVITY_SQL}) AS score"
            )
        )
    )
    ranked = with_row_number(activity, ["pool"], ["instructor"], by=-F.col("score"))

    past_pairs = history.select(*_PAIR_KEYS).distinct()
    rank_limits = (
        past_pairs.groupBy("code")
        .agg((F.count("*") + top_n).alias("depth"))
        .select("*", pools)
    )
    candidates = (
        explode_range(rank_limits, "depth", "number")
        .join(ranked, ["pool", "number"])
        .join(past_pairs, _PAIR_KEYS, "left_anti")
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("score").alias("score"))
    )
    top_candidates = top(candidates, ["code"], [F.desc("score"), "instructor"], top_n)
    return top_candidates.select("code", "place", "instructor", "score")


def score(
    suggestions: DataFrame, schedule: DataFrame, before: str = HISTORY_CUTOFF_TERM
) -> DataFrame:
    """Return one row with the recall of the suggestions on later reassignments, alongside a random baseline.

    A reassignment is a course and an instructor that both appear before the cutoff term, but are first paired in or
    after it.
    """
    pairs = (
        schedule.filter(is_named_instructor())
        .groupBy(*_PAIR_KEYS)
        .agg((F.min("semester") < before).alias("is_past"))
    )
    past_pairs = pairs.filter("is_past")
    reassignments = (
        pairs.filter("NOT is_past")
        .join(past_pairs.select("code"), "code", "left_semi")
        .join(past_pairs.select("instructor"), "instructor", "left_semi")
    )
    baseline = F.try_divide(
        suggestions.agg(F.max("place")).scalar(),
        past_pairs.agg(F.countDistinct("instructor")).scalar(),
    )
    return (
        reassignments.join(suggestions, _PAIR_KEYS, "left")
        .selectExpr(
            "'share_found' AS metric",
            "count(*) AS examples",
            "avg(int(place IS NOT NULL)) AS model",
        )
        .withColumn("baseline", baseline)
    )
