"""Staffing reports per subject, classifying instructors by manually maintained lists of name patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.codes import Subjects, in_subjects, extract_subject
from termgrid.functions.terms import calendar_year
from termgrid.operators.enrolment import GROWTH_START_YEAR, undergraduate_lectures
from termgrid.operators.matching import wildcard_join
from termgrid.sources.scratch import materialise

_INSTRUCTOR_KEY = ["subject", "instructor"]


def listed_instructors(
    df: DataFrame, patterns: DataFrame, staff_list: str
) -> DataFrame:
    """Return the distinct (subject, instructor) pairs whose name matches a pattern on that subject's `staff_list`."""
    staff_patterns = (
        patterns.filter(F.col("staff_list") == staff_list)
        .select("subject", "name_pattern")
        .distinct()
    )
    instructors = df.select(*_INSTRUCTOR_KEY).distinct()
    matched = wildcard_join(
        staff_patterns, "name_pattern", instructors, "instructor", ["subject"]
    )
    return materialise(matched.select(*_INSTRUCTOR_KEY).distinct())


def cohort_students(
    schedule: DataFrame,
    patterns: DataFrame,
    staff_list: str = "cohort",
    subjects: Subjects = None,
) -> DataFrame:
    """Sum enrolment per subject and year for instructors on `staff_list`. A co-taught section counts once for each."""
    rows = schedule.filter(in_subjects(subjects)).withColumn(
        "subject", extract_subject()
    )
    return (
        rows.groupBy(*_INSTRUCTOR_KEY, "semester", "crn")
        .agg(F.max("actual").alias("actual"))
        .join(
            listed_instructors(rows, patterns, staff_list), _INSTRUCTOR_KEY, "left_semi"
        )
        .groupBy("subject", calendar_year().alias("calendar_year"))
        .agg(F.sum("actual").alias("undergrads"))
    )


def lecture_sections(
    schedule: DataFrame, after: str = GROWTH_START_YEAR, subjects: Subjects = None
) -> DataFrame:
    """Select the report columns from the undergraduate lecture rows of terms that sort after `after`."""
    lectures = undergraduate_lectures(schedule, since=after).filter(
        (F.col("semester") != after) & in_subjects(subjects)
    )
    return lectures.select(
        extract_subject().alias("subject"),
        "semester",
        "code",
        "title",
        "instructor",
        "crn",
        "actual",
    )


def distinct_offerings(
    schedule: DataFrame, after: str = GROWTH_START_YEAR, subjects: Subjects = None
) -> DataFrame:
    """Return one row per term, course, title and instructor of the undergraduate lectures."""
    return deduplicate_offerings(lecture_sections(schedule, after, subjects))


def deduplicate_offerings(lectures: DataFrame) -> DataFrame:
    """Drop the section-level columns from `lecture_sections` and deduplicate the rows."""
    return lectures.drop("crn", "actual").distinct()


def with_staff_class(offerings: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add `staff_class`: "core" for names on the subject's core list, and "sessional" for all others, even `TBA`."""
    core_staff = listed_instructors(offerings, patterns, "core").withColumn(
        "staff_class", F.lit("core")
    )
    return offerings.join(core_staff, _INSTRUCTOR_KEY, "left").fillna(
        {"staff_class": "sessional"}
    )


def courses_by_staff_class(classified: DataFrame) -> DataFrame:
    return classified.groupBy("subject", "semester", "staff_class").agg(
        F.countDistinct("code").alias("courses")
    )


def staffing_mix(
    schedule: DataFrame,
    patterns: DataFrame,
    after: str = GROWTH_START_YEAR,
    subjects: Subjects = None,
) -> DataFrame:
    """Count the courses lectured by each staff class, per subject and term. A course can count in both classes."""
    offerings = deduplicate_offerings(
        lecture_sections(schedule, after, subjects).drop("title")
    )
    return courses_by_staff_class(with_staff_class(offerings, patterns))


def sessional_reliance(classified: DataFrame) -> DataFrame:
    """Measure each course's reliance on sessional instructors, from `lecture_sections` rows with a `staff_class`.

    `terms_since` counts its terms after the `last_core_term`, and `sessional_share` is the share of its `students` who
    were in sections without any core instructor. `title` is the lexicographically smallest title in its latest term.
    """
    course_term_key = ["subject", "code", "semester"]
    is_core = F.expr("bool_or(staff_class = 'core') AS is_core")
    enrolment = (
        classified.groupBy(*course_term_key, "crn")
        .agg(F.max("actual").alias("n"), is_core)
        .groupBy(*course_term_key)
        .agg(
            F.sum("n").alias("students"),
            F.expr("sum(if(is_core, 0, n)) AS with_sessionals"),
        )
    )
    return (
        classified.groupBy(*course_term_key)
        .agg(
            F.min("title").alias("title"),
            F.countDistinct("title", "instructor").alias("offerings"),
            is_core,
        )
        .join(enrolment, course_term_key)
        .withColumn(
            "last_core_term",
            F.expr(
                "max(if(is_core, semester, NULL)) OVER (PARTITION BY subject, code)"
            ),
        )
        .groupBy("subject", "code")
        .agg(
            F.max_by("title", "semester").alias("title"),
            F.sum("offerings").alias("n_offerings"),
            F.count("*").alias("n_terms"),
            F.max("last_core_term").alias("last_core_term"),
            F.expr(
                "count_if(last_core_term IS NULL OR semester > last_core_term) AS terms_since"
            ),
            F.sum("students").alias("students"),
            F.try_divide(F.sum("with_sessionals"), F.sum("students")).alias(
                "sessional_share"
            ),
        )
    )
