"""Enrolment reports.

Seat counts are repeated on every row of a section and may be inconsistent. The reports deduplicate to one row per
section, taking the maximum count, before summing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.codes import (
    Subjects,
    in_subjects,
    is_undergraduate,
    extract_subject,
)
from termgrid.functions.labels import is_full, is_lecture
from termgrid.functions.terms import calendar_year, is_six_digits, term_month
from termgrid.operators.skew import top

GROWTH_START_YEAR = "2015"
SECTION_KEYS = ("semester", "code", "crn")

# A fitted slope or projection smaller than this is floating-point noise.
_EPSILON = 1e-6


def sections(schedule: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per section with its maximum `actual` and `capacity`, plus any `extra_aggs`."""
    return schedule.groupBy(*SECTION_KEYS).agg(
        F.max("actual").alias("actual"),
        F.max("capacity").alias("capacity"),
        *extra_aggs,
    )


def filter_undergraduate_courses(
    schedule: DataFrame, since: str = GROWTH_START_YEAR, subjects: Subjects = None
) -> DataFrame:
    """Filter to undergraduate courses from the given year or term onwards."""
    return schedule.filter(
        (F.col("semester") >= since) & is_undergraduate() & in_subjects(subjects)
    )


def undergraduate_lectures(
    schedule: DataFrame, since: str = GROWTH_START_YEAR, subjects: Subjects = None
) -> DataFrame:
    return filter_undergraduate_courses(schedule, since, subjects).filter(is_lecture())


def lower_year_non_lectures(
    schedule: DataFrame, since: str = GROWTH_START_YEAR, subjects: Subjects = None
) -> DataFrame:
    """Return the non-lecture rows of first- and second-year undergraduate courses."""
    is_lower_year = F.col("code") < F.concat(extract_subject(), F.lit(" 3"))
    return filter_undergraduate_courses(schedule, since, subjects).filter(
        is_lower_year & ~is_lecture().eqNullSafe(True)
    )


def section_enrolment(lectures: DataFrame) -> DataFrame:
    """Return each section's maximum enrolment (`actual`) and the title from the row with that count."""
    max_enrolment = lectures.groupBy(*SECTION_KEYS).agg(
        F.max(F.struct("actual", "title")).alias("fullest")
    )
    return max_enrolment.select(
        calendar_year().alias("calendar_year"),
        *SECTION_KEYS,
        "fullest.title",
        "fullest.actual",
    )


def course_enrolment(lectures: DataFrame) -> DataFrame:
    """Sum section enrolments per term and course, keeping the title that sorts first."""
    by_course = section_enrolment(lectures).groupBy("calendar_year", "semester", "code")
    return by_course.agg(F.min("title").alias("title"), F.sum("actual").alias("actual"))


def lecture_enrolment(schedule: DataFrame) -> DataFrame:
    """Return the total lecture `enrolment` and number of lecture `sections` per term and course."""
    by_course = sections(schedule.filter(is_lecture())).groupBy("semester", "code")
    return by_course.agg(
        F.sum("actual").alias("enrolment"), F.count("*").alias("sections")
    )


def entry_course_trend(courses: DataFrame, entry_courses: DataFrame) -> DataFrame:
    """Return the `lecture_enrolment` of each subject's entry course per term, as a proxy for first-year intake."""
    entry_enrolment = courses.withColumn("subject", extract_subject()).join(
        entry_courses, ["subject", "code"], "left_semi"
    )
    return entry_enrolment.selectExpr("subject", "semester", "enrolment AS first_year")


def yearly_lecture_total(courses: DataFrame) -> DataFrame:
    """Sum `lecture_enrolment` by subject and calendar year."""
    by_year = courses.groupBy(
        extract_subject().alias("subject"), calendar_year().alias("calendar_year")
    )
    return by_year.agg(F.sum("enrolment").alias("total_in_lectures"))


def yearly_non_lectures(non_lectures: DataFrame) -> DataFrame:
    """Count `lower_year_non_lectures` rows (weekly meetings that need staffing) by subject and calendar year."""
    by_year = non_lectures.groupBy(
        extract_subject().alias("subject"), calendar_year().alias("calendar_year")
    )
    return by_year.agg(F.count("*").alias("lab_or_tutorial"))


def subject_growth(
    schedule: DataFrame,
    entry_courses: DataFrame,
    since: str = GROWTH_START_YEAR,
    subjects: Subjects = None,
) -> DataFrame:
    """Return the three growth metrics per subject in long format: `subject`, `metric`, `period` and `amount`."""

    def to_long_format(metric_df: DataFrame) -> DataFrame:
        _, period_col, metric_col = metric_df.columns
        return metric_df.selectExpr(
            "subject",
            f"'{metric_col}' AS metric",
            f"{period_col} AS period",
            f"{metric_col} AS amount",
        )

    courses = lecture_enrolment(filter_undergraduate_courses(schedule, since, subjects))
    return (
        to_long_format(entry_course_trend(courses, entry_courses))
        .union(to_long_format(yearly_lecture_total(courses)))
        .union(
            to_long_format(
                yearly_non_lectures(lower_year_non_lectures(schedule, since, subjects))
            )
        )
    )


def enrolment_rollup(schedule: DataFrame) -> DataFrame:
    """Roll up sections, seats and fill rate by year, subject and class type. `depth` counts the grouping keys used."""
    rollup_keys = {
        "calendar_year": calendar_year(),
        "subject": extract_subject(),
        "schtype": F.col("schtype"),
    }
    totals = (
        sections(schedule, F.min("schtype").alias("schtype"))
        .withColumns(rollup_keys)
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("sections"),
            F.sum("capacity").alias("seats"),
            F.sum("actual").alias("taken"),
            F.count_if(is_full()).alias("full_sections"),
        )
    )
    fill_rate = F.try_divide("taken", "seats").alias("fill_rate")
    return totals.select(
        "depth", *rollup_keys, "sections", "seats", "taken", "full_sections", fill_rate
    )


def _seasonal_enrolment(schedule: DataFrame) -> DataFrame:
    """Return `lecture_enrolment` with each term split into `year` and `term_month` columns."""
    courses = lecture_enrolment(schedule.filter(is_six_digits()))
    return courses.withColumns(
        {"year": calendar_year().try_cast("int"), "term_month": term_month()}
    )


def fastest_growing_courses(schedule: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` courses per subject and term by year-over-year increase in lecture enrolment."""
    previous_year_window = (
        Window.partitionBy("code", "term_month").orderBy("year").rangeBetween(-1, -1)
    )
    growing_courses = (
        _seasonal_enrolment(schedule)
        .withColumn("previous", F.max("enrolment").over(previous_year_window))
        .withColumns(
            {"gain": F.expr("enrolment - previous"), "subject": extract_subject()}
        )
        .filter("gain > 0")
    )
    top_courses = top(
        growing_courses, ["semester", "subject"], [F.desc("gain"), "code"], top_n
    )
    return top_courses.select(
        "semester", "subject", "place", "code", "enrolment", "previous", "gain"
    )


def fit_enrolment_trends(schedule: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares enrolment trend per course and season, returning its `slope` and next year's `projection`."""

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    slope = F.regr_slope("enrolment", "year")
    projection = F.avg("enrolment") + slope * (F.max("year") + 1 - F.avg("year"))
    return (
        _seasonal_enrolment(schedule)
        .groupBy("code", "term_month")
        .agg(
            F.count("*").alias("n_years"),
            F.max("year").alias("last_year"),
            zero_if_negligible(slope).alias("slope"),
            zero_if_negligible(projection).alias("projection"),
        )
        .filter(F.col("n_years") >= min_years)
    )
