"""Forecast lecture enrolment for each course.

Features for each course and term are based on earlier terms: a recency-weighted mean of enrolment, the same mean for
that season only, and the change in section count. A log-scale regression learns their weights. New courses fall back
to the average section size for their level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.terms import term_month
from termgrid.models import HOLDOUT_START_TERM
from termgrid.models.regression import fit
from termgrid.operators.enrolment import lecture_enrolment
from termgrid.sources.scratch import materialise

# Exponential decay factor: the weight of an offering relative to the next one.
DECAY = 0.5

_FEATURES = ("recent", "seasonal", "section_change", "is_new", "new_size")


def _recent_mean(value_col: str, weight_col: str, keys: list[str]) -> Column:
    """Return the weighted mean of `value_col` over each group's earlier terms, or null if none has a weight."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("semester")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.try_divide(
        F.sum(F.col(weight_col) * F.col(value_col)).over(window),
        F.sum(weight_col).over(window),
    )


def _recency_weight(keys: list[str]) -> Column:
    """Return a weight that decays by `DECAY` for each later training term in the group, or null for holdout terms."""
    later_term_count = F.count("known").over(
        Window.partitionBy(*keys).orderBy(F.desc("semester"))
    )
    return F.when(F.isnotnull("known"), F.pow(F.lit(DECAY), later_term_count))


def forecast(schedule: DataFrame, holdout_start: str = HOLDOUT_START_TERM) -> DataFrame:
    """Return the actual `enrolment`, `predicted` value and `baseline` per course and term from `holdout_start` onwards.

    The baseline is the median training enrolment. Seat counts from holdout terms never leak into the forecast.
    """
    course_keys = ["code"]
    season_keys = ["code", "month"]
    is_training = F.col("semester") < holdout_start
    features = materialise(
        lecture_enrolment(schedule)
        .withColumns(
            {
                "known": F.when(
                    is_training, F.log1p(F.greatest("enrolment", F.lit(0)))
                ),
                "log_sections": F.log("sections"),
                "month": term_month(),
                "level": F.regexp_extract("code", " ([0-9])", 1),
            }
        )
        .withColumns(
            {
                "weight": _recency_weight(course_keys),
                "season_weight": _recency_weight(season_keys),
            }
        )
        .withColumns(
            {
                "recent": _recent_mean("known", "weight", course_keys),
                "recent_sections": _recent_mean("log_sections", "weight", course_keys),
                "seasonal": _recent_mean("known", "season_weight", season_keys),
            }
        )
    )
    training = features.filter(is_training)
    # A level is a single digit or empty, so there are at most 11 rows to broadcast.
    size_by_level = F.broadcast(
        training.groupBy("level").agg(
            F.expr("avg(known - log_sections) AS section_size")
        )
    )
    global_mean_size = training.agg(F.expr("avg(known - log_sections)")).scalar()
    examples = (
        features.join(size_by_level, "level", "left")
        .withColumn(
            "section_size", F.coalesce("section_size", global_mean_size, F.lit(0.0))
        )
        .selectExpr(
            "semester",
            "code",
            "enrolment",
            "known",
            "coalesce(recent, 0) AS recent",
            "coalesce(seasonal - recent, 0) AS seasonal",
            "coalesce(log_sections - recent_sections, 0) AS section_change",
            "double(recent IS NULL) AS is_new",
            "if(recent IS NULL, section_size + log_sections, 0) AS new_size",
        )
    )
    log_prediction = fit(
        examples.filter(is_training),
        _FEATURES,
        F.col("known"),
        fallback=F.expr("recent + new_size"),
    )
    return examples.filter(~is_training).select(
        "semester",
        "code",
        "enrolment",
        F.greatest(F.expm1(log_prediction), F.lit(0.0)).alias("predicted"),
        training.agg(F.median("enrolment")).scalar().alias("baseline"),
    )


def score(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute error of the model and the baseline."""
    return forecasts.selectExpr(
        "'median_absolute_error' AS metric",
        "count(*) AS examples",
        "percentile_approx(abs(predicted - enrolment), 0.5) AS model",
        "percentile_approx(abs(baseline - enrolment), 0.5) AS baseline",
    )
