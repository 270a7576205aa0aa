"""Instructor timetables, weekly workloads and career summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.functions.clock import (
    WEEKDAY_CODES,
    WORKING_DAYS,
    format_time,
    weekday_ordinal,
)
from termgrid.functions.codes import extract_subject
from termgrid.functions.labels import is_named_instructor
from termgrid.functions.terms import (
    STANDARD_MONTHS,
    calendar_year,
    is_six_digits,
    term_month,
)
from termgrid.functions.text import matches
from termgrid.operators.intervals import trim_overlaps, filter_valid_times
from termgrid.operators.weeks import busy_weeks


def instructor_timetable(
    schedule: DataFrame, subject: str | None = None, name: str | None = None
) -> DataFrame:
    """Return classes sorted by instructor, weekday and start time, with terms interleaved to show recurring slots.

    Names containing "tba" are excluded. `subject` and the wildcard pattern `name` are case-insensitive filters.
    """
    rows = schedule.filter(~F.col("instructor").rlike("(?i)tba"))
    if subject:
        rows = rows.filter(F.upper(extract_subject()) == subject.upper())
    if name:
        rows = rows.filter(matches("instructor", name))
    return rows.select(
        "instructor",
        "semester",
        "code",
        "weekday",
        weekday_ordinal(other=10).alias("weekday_o"),
        format_time("starthour", "startmin").alias("start_time"),
        format_time("endhour", "endmin").alias("end_time"),
        "room",
        "actual",
        "capacity",
    ).orderBy("instructor", "weekday_o", "start_time", "semester", "code", "room")


def contact_hours(schedule: DataFrame) -> DataFrame:
    """Compute each named instructor's weekly teaching minutes per term, counting overlapping time once."""
    keys = ["semester", "instructor"]
    rows = filter_valid_times(
        schedule.filter(is_named_instructor() & F.col("weekday").isin(*WEEKDAY_CODES))
    )
    weekly_stats = (
        trim_overlaps(rows, [*keys, "weekday"])
        .groupBy(*keys, "weekday")
        .agg(
            F.expr("sum(end_minute - start_minute) AS minutes"),
            F.expr("max(end_minute) - min(start_minute) AS span"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("minutes").alias("weekly_minutes"),
            F.count("*").cast("int").alias("teaching_days"),
            F.max("span").alias("longest_day_minutes"),
        )
    )
    section_counts = rows.groupBy(*keys).agg(F.countDistinct("crn").alias("sections"))
    return weekly_stats.join(section_counts, keys).select(
        *keys, "weekly_minutes", "teaching_days", "sections", "longest_day_minutes"
    )


def summarise_careers(schedule: DataFrame) -> DataFrame:
    """Return each named instructor's first and last term, longest run of consecutive terms, and main subject.

    Only winter and autumn terms count, so a summer without teaching does not break a run.
    """
    rows = schedule.filter(
        is_named_instructor() & is_six_digits() & term_month().isin(*STANDARD_MONTHS)
    )
    sections = rows.select("instructor", "semester", "code", "crn").distinct()

    term_number = calendar_year().try_cast("int") * 2 + (
        term_month() == STANDARD_MONTHS[-1]
    ).cast("int")
    run_id = term_number - F.row_number().over(
        Window.partitionBy("instructor").orderBy("semester")
    )
    term_stats = (
        sections.select("instructor", "semester")
        .distinct()
        .withColumn("run", run_id)
        .withColumn(
            "run_terms", F.count("*").over(Window.partitionBy("instructor", "run"))
        )
        .groupBy("instructor")
        .agg(
            F.min("semester").alias("first_term"),
            F.max("semester").alias("last_term"),
            F.count("*").alias("n_terms"),
            F.max("run_terms").alias("longest_run"),
        )
    )
    subject_stats = (
        sections.groupBy("instructor", extract_subject().alias("subject"))
        .agg(
            F.countDistinct("semester", "crn").alias("sections"),
            F.countDistinct("code").alias("courses"),
        )
        .groupBy("instructor")
        .agg(
            F.sum("courses").alias("n_courses"),
            F.expr("min(struct(-sections, subject)).subject AS main_subject"),
        )
    )
    return term_stats.join(subject_stats, "instructor").select(
        "instructor",
        "first_term",
        "last_term",
        "n_terms",
        "n_courses",
        "longest_run",
        "main_subject",
    )


def suggest_staff_meeting_times(schedule: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` weekly hours per term and subject when the fewest of its instructors teach any class.

    An hour covers slots `i` and `i + 1` of a weekday. Ties go to the earlier hour; `staff` is the instructor count.
    """
    rows = schedule.filter(is_named_instructor())
    staff = rows.select(
        "semester", extract_subject().alias("subject"), "instructor"
    ).distinct()
    slots_per_week = len(WORKING_DAYS) * slots.SLOTS_PER_DAY
    # Encode each hour as one integer sort key: the number of busy instructors, then the hour's position in the week.
    sort_keys_sql = ", ".join(
        f"count_if(week[{day}] & {0b11 << i} != 0) * {slots_per_week} + {day * slots.SLOTS_PER_DAY + i}"
        for day in range(len(WORKING_DAYS))
        for i in range(slots.LAST_SLOT)
    )
    return (
        staff.join(
            busy_weeks(rows, ["semester", "instructor"]), ["semester", "instructor"]
        )
        .groupBy("semester", "subject")
        .agg(
            F.count("*").alias("staff"),
            F.expr(f"slice(sort_array(array({sort_keys_sql})), 1, {top_n}) AS best"),
        )
        .selectExpr("*", "posexplode(best) AS (index, hour)")
        .selectExpr(
            "semester",
            "subject",
            "index + 1 AS place",
            f"array{WORKING_DAYS}[int(hour % {slots_per_week} div {slots.SLOTS_PER_DAY})] AS weekday",
            f"int(hour % {slots.SLOTS_PER_DAY}) AS i",
            f"hour div {slots_per_week} AS busy",
            "staff",
        )
    )
