"""Batch queries over the seat polls."""

from pyspark.sql import DataFrame, SparkSession

from termgrid import schemas
from termgrid.jobs import merges
from termgrid.operators import seats
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule


def apply_seat_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a stored copy of the schedule with the latest valid poll for each section."""
    schedule = load_schedule(spark, data_dir)
    polls = load(spark, data_dir, "seat_polls")
    updated = merges.apply_seat_polls(schedule, polls, new_folder(spark, "store"))
    return updated.selectExpr(*schemas.SCHEDULE.names, "polled_at")


def seat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's seat count history with validity intervals."""
    return seats.seat_history(load(spark, data_dir, "seat_polls"))


def registration_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment per course at fixed day offsets from the start of term."""
    return seats.registration_pace(load(spark, data_dir, "seat_polls"))
