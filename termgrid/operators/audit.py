"""Data quality and completeness checks for the stored timetable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.clock import (
    WEEKDAY_CODES,
    end_minute,
    parse_listing_date,
    start_minute,
)
from termgrid.functions.terms import standard_terms


def quality_audit(schedule: DataFrame) -> DataFrame:
    """Count the rows per term with each data quality issue that affects the room and enrolment reports.

    `split_sections` counts the CRNs whose rows have conflicting `code`, `capacity` or `actual` values.
    """
    duration_minutes = end_minute() - start_minute()
    issue_conditions: dict[str, Column] = {
        "no_time": duration_minutes.isNull(),
        "bad_time": duration_minutes <= 0,
        "bad_weekday": ~F.col("weekday").isin(*WEEKDAY_CODES),
        "bad_dates": F.coalesce(
            parse_listing_date("dateend") < parse_listing_date("datestart"), F.lit(True)
        ),
        "no_campus": F.isnull("campus"),
    }
    row_count = F.col("count")
    section_attributes = F.struct("code", "capacity", "actual")
    section_metrics = {
        "n_rows": F.sum(row_count),
        "repeated_rows": F.sum(row_count - 1),
        **{
            name: F.sum(F.when(condition, row_count).otherwise(0))
            for name, condition in issue_conditions.items()
        },
        "split_sections": (F.min(section_attributes) != F.max(section_attributes)).cast(
            "int"
        ),
    }
    return (
        schedule.groupBy(*schedule.columns)
        .count()
        .groupBy("semester", "crn")
        .agg(*(metric.alias(name) for name, metric in section_metrics.items()))
        .groupBy("semester")
        .agg(*(F.sum(name).alias(name) for name in section_metrics))
    )


def term_coverage(
    schedule: DataFrame, pages: DataFrame, expected_terms: Sequence[str] | None = None
) -> DataFrame:
    """Return row, section and crawl counts and the latest crawl time for every expected, stored or crawled term."""
    expected_terms = (
        standard_terms() if expected_terms is None else list(expected_terms)
    )
    expected_rows = schedule.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(expected_terms).cast("array<string>")).alias("semester"),
        F.lit(True).alias("is_standard"),
    )
    stored_counts = schedule.groupBy("semester", "crn").count()
    crawls = pages.select("semester", "fetched_at").distinct()
    return (
        expected_rows.unionByName(stored_counts, allowMissingColumns=True)
        .unionByName(crawls, allowMissingColumns=True)
        .groupBy("semester")
        .agg(
            F.expr("count(is_standard) > 0 AS is_standard"),
            F.expr("coalesce(sum(count), 0) AS stored_rows"),
            F.count("crn").alias("stored_sections"),
            F.count("fetched_at").alias("crawls"),
            F.max("fetched_at").alias("latest_crawl"),
        )
    )
