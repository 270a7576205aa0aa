"""Enrolment and growth reports."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs import exports
from termgrid.operators import enrolment, sketches
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule


def section_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment of each undergraduate lecture section since 2015."""
    return enrolment.section_enrolment(
        enrolment.undergraduate_lectures(load_schedule(spark, data_dir))
    )


def course_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate undergraduate lecture enrolment by course and term since 2015, counting each section once."""
    return enrolment.course_enrolment(
        enrolment.undergraduate_lectures(load_schedule(spark, data_dir))
    )


def subject_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subject's growth since 2015 in entry-course enrolment, lecture seats and lower-year labs or tutorials."""
    return enrolment.subject_growth(
        load_schedule(spark, data_dir), load(spark, data_dir, "entry_courses")
    )


def science_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timetable sorted by course code, then compare computing and chemistry growth, reading only their data."""
    stored_schedule = exports.extract_subjects(
        load_schedule(spark, data_dir), new_folder(spark, "store"), terms=None
    )
    return enrolment.subject_growth(
        stored_schedule, load(spark, data_dir, "entry_courses"), subjects="CSCI, CHEM"
    )


def enrolment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sections, seats and fill rates by year, subject and class type, with subtotals."""
    return enrolment.enrolment_rollup(load_schedule(spark, data_dir))


def fastest_growing_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three courses per subject and term by year-over-year increase in lecture enrolment."""
    return enrolment.fastest_growing_courses(load_schedule(spark, data_dir))


def enrolment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear enrolment trend per course and season, and project it one year ahead."""
    return enrolment.fit_enrolment_trends(load_schedule(spark, data_dir))


def approx_class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of class size per year and class type."""
    return sketches.class_size_quantiles(load_schedule(spark, data_dir))
