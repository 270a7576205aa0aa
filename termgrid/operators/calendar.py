"""Expand weekly meeting patterns into individual class dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.clock import WEEKDAY_CODES, parse_listing_date
from termgrid.operators.intervals import (
    INTERVAL_COLUMNS,
    trim_overlaps,
    filter_valid_times,
)


def explode_class_dates(schedule: DataFrame) -> DataFrame:
    """Return one row per distinct section, `class_date`, time and room. Holidays are not excluded.

    Rows with unparseable or reversed dates are dropped. A meeting's overlapping date ranges are trimmed before the
    explode, which avoids shuffling the much larger output to deduplicate it.
    """
    meeting_keys = ["semester", "crn", "weekday", *INTERVAL_COLUMNS, "room"]
    date_ranges = (
        filter_valid_times(schedule.filter(F.col("weekday").isin(*WEEKDAY_CODES)))
        .withColumns(
            {
                "first": parse_listing_date("datestart"),
                "stop": F.date_add(parse_listing_date("dateend"), 1),
            }
        )
        .filter("first < stop")
    )
    day_of_week = (
        F.array_position(F.lit(list(WEEKDAY_CODES)), F.col("weekday")).cast("int") - 1
    )
    return (
        trim_overlaps(date_ranges, meeting_keys, ("first", "stop"))
        .withColumn(
            "first",
            F.date_add("first", F.pmod(day_of_week - F.weekday("first"), F.lit(7))),
        )
        .filter("first < stop")
        .withColumn(
            "week",
            F.expr("explode(sequence(0, int((datediff(stop, first) - 1) div 7)))"),
        )
        .selectExpr(
            "semester",
            "crn",
            "date_add(first, 7 * week) AS class_date",
            *INTERVAL_COLUMNS,
            "room"
        )
    )


def summarise_teaching_time(classes: DataFrame) -> DataFrame:
    """Aggregate `explode_class_dates` output into each section's class count, first and last date and total minutes."""
    return classes.groupBy("semester", "crn").agg(
        F.count("*").alias("n_classes"),
        F.min("class_date").alias("first_class"),
        F.max("class_date").alias("last_class"),
        F.expr("sum(end_minute - start_minute) AS minutes"),
    )
