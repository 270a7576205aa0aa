"""Teaching workload reports for the staff roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.labels import full_name, normalise_name

WORKLOAD_SINCE = "201409"
PERSON_KEY = ("lastname", "firstname")


def roster_match(
    schedule: DataFrame, roster: DataFrame, since: str = WORKLOAD_SINCE
) -> DataFrame:
    """Join timetable rows from term `since` onwards to the roster on exact full name."""
    instructors = roster.withColumn("instructor", full_name())
    return schedule.filter(F.col("semester") >= since).join(instructors, "instructor")


def with_academic_year(df: DataFrame, academic_years: DataFrame) -> DataFrame:
    """Add `academic_year`, which is null for terms missing from the lookup table."""
    return df.join(academic_years, "semester", "left")


def workload_details(
    schedule: DataFrame,
    roster: DataFrame,
    academic_years: DataFrame,
    since: str = WORKLOAD_SINCE,
    per_section: bool = False,
) -> DataFrame:
    """Return one row per roster member and timetable row they teach, as input to the other workload reports.

    At this grain, those reports measure weekly contact: a lecture held twice a week counts twice. With `per_section`,
    each section counts once per person and class type instead.
    """
    assignments = roster_match(schedule, roster, since)
    if per_section:
        assignments = assignments.groupBy(
            *PERSON_KEY, "semester", "code", "crn", "schtype"
        ).agg(F.max("actual").alias("actual"))
    enriched = with_academic_year(assignments, academic_years)
    return enriched.selectExpr(
        "academic_year", *PERSON_KEY, "code", "schtype", "actual AS students"
    )


def workload_by_person(details: DataFrame) -> DataFrame:
    """Sum students by academic year, person and class type."""
    return details.groupBy("academic_year", *PERSON_KEY, "schtype").agg(
        F.sum("students").alias("students")
    )


def workload_year_totals(details: DataFrame) -> DataFrame:
    """Count laboratory meetings, distinct courses and students per academic year."""
    return details.groupBy("academic_year").agg(
        F.count_if(F.col("schtype").rlike("(?i)lab")).alias("labs"),
        F.countDistinct("code").alias("courses"),
        F.sum("students").alias("students"),
    )


def faculty_workload(
    schedule: DataFrame,
    roster: DataFrame,
    academic_years: DataFrame,
    since: str = WORKLOAD_SINCE,
) -> DataFrame:
    """Aggregate workload by faculty and academic year, counting each section once per instructor."""
    assignments = (
        roster_match(schedule, roster, since)
        .groupBy(*PERSON_KEY, "faculty", "semester", "code", "crn")
        .agg(F.max("actual").alias("actual"))
    )
    return (
        with_academic_year(assignments, academic_years)
        .groupBy("academic_year", "faculty")
        .agg(
            F.countDistinct(*PERSON_KEY).alias("people"),
            F.count("*").alias("assignments"),
            F.sum("actual").alias("students"),
        )
        .withColumn("students_per_person", F.expr("students / people"))
    )


def roster_match_audit(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the timetable rows matched and missed by the exact name join for each roster member.

    `loose_rows` differ only in case, spacing or initials, and `swapped_rows` have the last name first.
    """
    name_counts = (
        schedule.groupBy("instructor")
        .count()
        .withColumn("form", normalise_name("instructor"))
    )
    name_variants = roster.select(
        *PERSON_KEY,
        full_name().alias("exact"),
        normalise_name(full_name()).alias("loose"),
        normalise_name(full_name("lastname", "firstname")).alias("swapped"),
    ).withColumn("form", F.explode(F.array_distinct(F.array("loose", "swapped"))))
    return (
        name_variants.join(name_counts, "form", "left")
        .fillna({"count": 0})
        .groupBy(*PERSON_KEY)
        .agg(
            F.expr("sum(if(instructor = exact, count, 0)) AS exact_rows"),
            F.expr(
                "sum(if(instructor != exact AND form = loose, count, 0)) AS loose_rows"
            ),
            F.expr("sum(if(form != loose, count, 0)) AS swapped_rows"),
            F.expr(
                "sort_array(collect_set(nullif(instructor, exact))) AS missed_spellings"
            ),
        )
    )
