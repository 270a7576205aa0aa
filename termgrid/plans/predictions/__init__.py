"""Machine learning queries. Models with a held-out test set also write and log their score alongside the baseline's."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs.reports import write_predictions
from termgrid.models import enrolment_forecast as forecasting
from termgrid.models import final_seats, full_risk, room_clusters, suggestions
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule

# Each cutoff is about four weeks before the start of the term's first month.
WINTER_2021 = final_seats.EarlyPollCutoff("202101", date(2020, 12, 5))
AUTUMN_2021 = final_seats.EarlyPollCutoff("202109", date(2021, 8, 5))


def enrolment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each course's lecture enrolment from 2021 onwards, training on earlier terms."""
    forecasts = forecasting.forecast(load_schedule(spark, data_dir))
    return write_predictions(
        forecasts, forecasting.score, new_folder(spark, "forecast")
    ).drop("baseline")


def section_full_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each section's probability of reaching capacity from 2021 onwards, training on earlier terms."""
    risks = full_risk.full_risk(load_schedule(spark, data_dir))
    return write_predictions(
        risks, full_risk.score, new_folder(spark, "full_risk")
    ).drop("baseline")


def final_seats_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each autumn section's final enrolment from its early seat polls, training on the previous winter term."""
    polls = load(spark, data_dir, "seat_polls")
    schedule = load_schedule(spark, data_dir)
    predictions = final_seats.final_seats(
        polls, schedule, training=WINTER_2021, target=AUTUMN_2021
    )
    return write_predictions(
        predictions, final_seats.score, new_folder(spark, "final_seats")
    )


def room_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into four clusters by time-of-day usage."""
    return room_clusters.cluster_rooms_by_usage(load_schedule(spark, data_dir))


def instructor_course_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five replacement instructors per course, training on teaching assignments before autumn 2017."""
    schedule = load_schedule(spark, data_dir)
    score_fn = partial(suggestions.score, schedule=schedule)
    return write_predictions(
        suggestions.suggest_instructors(schedule),
        score_fn,
        new_folder(spark, "suggestions"),
    )
