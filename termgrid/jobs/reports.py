"""Write reports as files or tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.codes import Subjects, in_subjects
from termgrid.functions.terms import Terms
from termgrid.operators import staffing, workload
from termgrid.operators.calendar import explode_class_dates
from termgrid.operators.enrolment import GROWTH_START_YEAR
from termgrid.operators.sketches import term_summaries
from termgrid.operators.student_plans import student_timetables
from termgrid.session import run_concurrently
from termgrid.sources.scratch import materialise
from termgrid.sources.snapshots import publication
from termgrid.sources.tables import select_terms
from termgrid.sources.text_files import write_csv

logger = logging.getLogger(__name__)


def workload_reports(
    schedule: DataFrame,
    roster: DataFrame,
    academic_years: DataFrame,
    output_dir: str,
    since: str = workload.WORKLOAD_SINCE,
    per_section: bool = False,
) -> dict[str, DataFrame]:
    """Match the roster once and write the `details`, `by_person`, `labs`, `courses` and `students` CSV reports."""
    details = materialise(
        workload.workload_details(schedule, roster, academic_years, since, per_section)
    )
    year_totals = materialise(workload.workload_year_totals(details))
    reports = {
        "details": details,
        "by_person": workload.workload_by_person(details),
        "labs": year_totals.filter("labs > 0")
        .select("academic_year", "labs")
        .orderBy("academic_year"),
        "courses": year_totals.select("academic_year", "courses").orderBy(
            "academic_year"
        ),
        "students": year_totals.select("academic_year", "students").orderBy(
            "academic_year"
        ),
    }
    with publication(schedule.sparkSession, output_dir) as draft:
        run_concurrently(
            draft.spark,
            *(
                partial(write_csv, draft.new_path(name), df)
                for name, df in reports.items()
            )
        )
    return reports


def staffing_reports(
    schedule: DataFrame,
    patterns: DataFrame,
    output_dir: str,
    subjects: Subjects = None,
    first_term: str | None = None,
) -> dict[str, DataFrame]:
    """Write the `offerings`, `sessional_reliance`, `staffing_mix` and `cohort_students` CSV reports for `subjects`.

    The first three start at `first_term`, or in 2015 by default. The cohort report covers all years.
    """
    lectures = staffing.lecture_sections(
        schedule, "" if first_term else GROWTH_START_YEAR, subjects
    )
    lectures = lectures.filter(F.col("semester") >= (first_term or "")).distinct()
    classified = materialise(staffing.with_staff_class(lectures, patterns))
    reports = {
        "offerings": staffing.deduplicate_offerings(
            classified.select(*lectures.columns, "staff_class")
        ),
        "sessional_reliance": staffing.sessional_reliance(classified),
        "staffing_mix": staffing.courses_by_staff_class(classified),
        "cohort_students": staffing.cohort_students(
            schedule, patterns, subjects=subjects
        ),
    }
    with publication(schedule.sparkSession, output_dir) as draft:
        run_concurrently(
            draft.spark,
            *(
                partial(write_csv, draft.new_path(name), df)
                for name, df in reports.items()
            )
        )
    return reports


def write_class_calendar(schedule: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per class and date to `calendar` and return the stored table."""
    with publication(schedule.sparkSession, output_dir) as draft:
        return draft.write("calendar", explode_class_dates(schedule))


def write_student_timetables(
    schedule: DataFrame, output_dir: str, terms: Terms = None, subjects: Subjects = None
) -> DataFrame:
    """Write each cohort's best combination of sections to `student_timetables` and return the stored table."""
    with publication(schedule.sparkSession, output_dir) as draft:
        filtered_schedule = select_terms(schedule, terms).filter(in_subjects(subjects))
        return draft.write("student_timetables", student_timetables(filtered_schedule))


def write_term_summaries(schedule: DataFrame, output_dir: str) -> DataFrame:
    """Write the mergeable per-term sketches to `term_summaries` and return the stored table."""
    with publication(schedule.sparkSession, output_dir) as draft:
        return draft.write("term_summaries", term_summaries(schedule))


def write_predictions(
    predictions: DataFrame, score_fn: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write a model's `predictions` and its one-row held-out `score` as tables, and log that score."""
    with publication(predictions.sparkSession, output_dir) as draft:
        stored_predictions = draft.write("predictions", predictions)
        metrics = draft.write("score", score_fn(stored_predictions)).first()
    logger.info("%s on %s held-out examples: model %s, baseline %s", *metrics)
    return stored_predictions
