"""Detect scheduling conflicts for rooms, instructors and students."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import parse_listing_date
from termgrid.functions.codes import extract_cohort, extract_requisite_courses
from termgrid.functions.labels import (
    is_lecture,
    is_named_instructor,
    is_named_physical_room,
)
from termgrid.operators.intervals import (
    INTERVAL_COLUMNS,
    compute_concurrency,
    find_overlapping_pairs,
    filter_valid_times,
)
from termgrid.operators.skew import join_summary, ordered_pairs, tiled_join
from termgrid.sources.scratch import materialise


def room_double_bookings(schedule: DataFrame) -> DataFrame:
    """Return pairs of sections booked into the same room at the same time, with their longest overlap.

    Bookings clash only if their date ranges also overlap. If either has an unparseable date, overlap is assumed.
    """
    room_day_keys = ["semester", "room", "weekday"]
    bookings = materialise(
        filter_valid_times(schedule.filter(is_named_physical_room()))
        .select(
            *room_day_keys,
            "crn",
            *INTERVAL_COLUMNS,
            parse_listing_date("datestart").alias("first"),
            parse_listing_date("dateend").alias("last"),
        )
        .distinct()
    )
    missing_date_sql = " OR ".join(
        f"{name} IS NULL" for name in ("first_a", "last_a", "first_b", "last_b")
    )
    overlap_minutes = F.least("end_minute_a", "end_minute_b") - F.greatest(
        "start_minute_a", "start_minute_b"
    )
    return (
        find_overlapping_pairs(bookings, room_day_keys, "crn")
        .filter(f"{missing_date_sql} OR (first_a <= last_b AND first_b <= last_a)")
        .groupBy(*room_day_keys, "crn_a", "crn_b")
        .agg(F.max(overlap_minutes).alias("overlap_minutes"))
    )


def find_cross_listed_courses(schedule: DataFrame) -> DataFrame:
    """Return pairs of course codes taught as one class, with the same instructor, room and time."""
    meeting_keys = ["semester", "room", "weekday", *INTERVAL_COLUMNS, "instructor"]
    meeting_codes = (
        filter_valid_times(
            schedule.filter(is_named_physical_room() & is_named_instructor())
        )
        .select(*meeting_keys, "code")
        .distinct()
    )
    # Nearly all meetings have one code, so count by hash as a cheap prefilter. Collisions only let extra rows through.
    hashed = meeting_codes.withColumn("hash", F.xxhash64(*meeting_keys))
    candidates = materialise(
        join_summary(
            hashed,
            hashed.groupBy("hash").count().filter("count > 1"),
            "hash",
            "left_semi",
        )
    )
    return (
        ordered_pairs(
            candidates.drop("hash"), meeting_keys, "code", ("code_a", "code_b")
        )
        .groupBy("code_a", "code_b")
        .agg(
            F.countDistinct("semester").alias("n_terms"),
            F.min("semester").alias("first_term"),
            F.max("semester").alias("last_term"),
        )
    )


def find_instructor_clashes(schedule: DataFrame) -> DataFrame:
    """Return the maximal intervals in which an instructor is booked in multiple rooms, with the peak room count."""
    instructor_day_keys = ["semester", "instructor", "weekday"]
    bookings = filter_valid_times(
        schedule.filter(is_named_physical_room() & is_named_instructor())
    )
    day_window = Window.partitionBy(*instructor_day_keys).orderBy("start_minute")
    return (
        compute_concurrency(bookings, instructor_day_keys, "room")
        .filter("n > 1")
        .withColumn(
            "opens",
            ~F.lag("end_minute").over(day_window).eqNullSafe(F.col("start_minute")),
        )
        .withColumn("stretch", F.count_if("opens").over(day_window))
        .groupBy(*instructor_day_keys, "stretch")
        .agg(
            F.min("start_minute").alias("start_minute"),
            F.max("end_minute").alias("end_minute"),
            F.max("n").alias("max_rooms"),
        )
        .drop("stretch")
    )


def _lecture_patterns(schedule: DataFrame) -> DataFrame:
    """Return one row per term, course and distinct weekly lecture `pattern`, with its number of `sections`.

    Sections with the same pattern have identical clashes, so grouping them limits the row count for large courses.
    """
    return (
        filter_valid_times(schedule.filter(is_lecture()))
        .groupBy("semester", "code", "crn")
        .agg(
            F.sort_array(F.collect_set(F.struct("weekday", *INTERVAL_COLUMNS))).alias(
                "pattern"
            )
        )
        .groupBy("semester", "code", "pattern")
        .agg(F.count("*").alias("sections"), F.min("crn").alias("first_crn"))
    )


def find_course_clashes(schedule: DataFrame) -> DataFrame:
    """Return pairs of courses in the same subject and year of study whose lectures overlap.

    A clash is `unavoidable` if every combination of their sections overlaps.
    """
    patterns = materialise(
        _lecture_patterns(schedule.filter(extract_cohort().isNotNull()))
    )
    section_counts = patterns.groupBy("semester", "code").agg(
        F.sum("sections").alias("total")
    )
    lectures = patterns.select(
        "*", extract_cohort().alias("cohort"), F.inline("pattern")
    ).drop("pattern")
    clash_counts = (
        find_overlapping_pairs(lectures, ["semester", "cohort", "weekday"], "code")
        .selectExpr(
            "semester",
            "code_a",
            "code_b",
            "first_crn_a",
            "first_crn_b",
            "sections_a * sections_b AS pairs",
        )
        .distinct()
        .groupBy("semester", "code_a", "code_b")
        .agg(F.sum("pairs").alias("clashing_pairs"))
    )
    return (
        clash_counts.join(
            section_counts.toDF("semester", "code_a", "total_a"), ["semester", "code_a"]
        )
        .join(
            section_counts.toDF("semester", "code_b", "total_b"), ["semester", "code_b"]
        )
        .selectExpr(
            "semester",
            "code_a",
            "code_b",
            "clashing_pairs",
            "total_a * total_b AS section_pairs",
        )
        .withColumn("unavoidable", F.expr("clashing_pairs = section_pairs"))
    )


def check_corequisites(schedule: DataFrame) -> DataFrame:
    """Check whether each course can be taken with each corequisite in the same term: "ok", "not_offered" or "clash"."""
    pair_keys = ["semester", "code", "coreq_code"]
    coreq_keys = ["semester", "coreq_code"]
    pairs = (
        schedule.select(
            "semester",
            "code",
            F.explode(extract_requisite_courses("coreq")).alias("coreq_code"),
        )
        .filter("coreq_code != code")
        .distinct()
    )
    patterns = materialise(
        _lecture_patterns(schedule).select("semester", "code", "pattern")
    )
    overlap_sql = """exists(pattern, a -> exists(coreq_pattern, b ->
        a.weekday = b.weekday AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute))"""
    clash_flags = (
        tiled_join(
            pairs.join(patterns, ["semester", "code"]),
            patterns.toDF(*coreq_keys, "coreq_pattern"),
            coreq_keys,
        )
        .groupBy(*pair_keys)
        .agg(F.expr(f"bool_and({overlap_sql}) AS always_clash"))
    )
    offered = schedule.selectExpr(
        "semester", "code AS coreq_code", "true AS offered"
    ).distinct()
    verdict = (
        F.when(F.isnull("offered"), "not_offered")
        .when(F.col("always_clash"), "clash")
        .otherwise("ok")
    )
    return (
        pairs.join(offered, coreq_keys, "left")
        .join(clash_flags, pair_keys, "left")
        .select(*pair_keys, verdict.alias("verdict"))
    )
