"""Predict a section's final enrolment from the early weeks of registration."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.clock import MICROS_PER_DAY
from termgrid.models.regression import fit
from termgrid.operators.seats import SECTION_KEY, latest_seats
from termgrid.sources.scratch import materialise


class EarlyPollCutoff(NamedTuple):
    """A term and its cutoff date. Polls before 00:00 UTC on that date count as early."""

    semester: str
    cutoff: date


# Enrolment, capacity, their geometric mean, and the interaction of each count with the poll's age in days at cutoff.
_FEATURES = {
    "taken": "actual",
    "offered": "capacity",
    "blend": "sqrt(abs(double(actual) * capacity))",
    "taken_aged": "actual * days_early",
    "offered_aged": "capacity * days_early",
}


def _build_examples(
    polls: DataFrame, schedule: DataFrame, term: EarlyPollCutoff
) -> DataFrame:
    """Build features from each section's latest early poll. Sections with no early poll or final count are dropped."""
    in_term = F.col("semester") == term.semester
    micros_to_cutoff = F.unix_date(F.lit(term.cutoff)).cast(
        "bigint"
    ) * MICROS_PER_DAY - F.unix_micros("polled_at")
    final_counts = (
        schedule.filter(in_term)
        .groupBy(*SECTION_KEY)
        .agg(F.max("actual").alias("final_actual"))
    )
    return (
        latest_seats(polls.filter(in_term & (micros_to_cutoff > 0)))
        .withColumn("days_early", micros_to_cutoff / MICROS_PER_DAY)
        .join(final_counts, SECTION_KEY)
        .selectExpr(
            *SECTION_KEY,
            "actual AS early_actual",
            "final_actual",
            *(f"double({expr}) AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def final_seats(
    polls: DataFrame,
    schedule: DataFrame,
    training: EarlyPollCutoff,
    target: EarlyPollCutoff,
) -> DataFrame:
    """Return the `early_actual`, `final_actual` and `predicted` enrolment for each section in the target term."""
    if training.semester == target.semester:
        raise ValueError("The model must be trained on another term than it predicts")
    examples = materialise(_build_examples(polls, schedule, training))
    raw_prediction = fit(
        examples, list(_FEATURES), F.col("final_actual"), fallback=F.col("taken")
    )
    predicted = F.greatest(raw_prediction, F.lit(0.0)).alias("predicted")
    return _build_examples(polls, schedule, target).select(
        "crn", "early_actual", "final_actual", predicted
    )


def score(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and the baseline, which predicts no further change."""
    return predictions.selectExpr(
        "'mean_absolute_error' AS metric",
        "count(*) AS examples",
        "avg(abs(predicted - final_actual)) AS model",
        "avg(abs(early_actual - final_actual)) AS baseline",
    )
