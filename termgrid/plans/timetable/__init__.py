"""Queries that build derived tables, exports and audits from the stored schedule."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs import exports, lookups, reports
from termgrid.operators import audit, calendar, sketches
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load_schedule


def build_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six lookup tables and return their sizes."""
    tables = lookups.build_lookup_tables(
        load_schedule(spark, data_dir), new_folder(spark, "lookups")
    )
    return lookups.table_sizes(tables).drop("n_terms")


def export_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the schedule as semicolon-delimited text and return the records as written."""
    return exports.export_schedule(
        load_schedule(spark, data_dir), new_folder(spark, "export")
    )


def subject_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the standard-term rows for three science subjects into a separate table."""
    return exports.extract_subjects(
        load_schedule(spark, data_dir), new_folder(spark, "extract"), "csci,Chem,PHY"
    )


def schedule_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per term, the data quality issues that distort room and enrolment reports."""
    return audit.quality_audit(load_schedule(spark, data_dir))


def class_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar of dated classes and use it to total the teaching time per section."""
    classes = reports.write_class_calendar(
        load_schedule(spark, data_dir), new_folder(spark, "calendar")
    )
    return calendar.summarise_teaching_time(classes)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct course, instructor and room counts per term, per year and overall from stored sketches."""
    summaries = reports.write_term_summaries(
        load_schedule(spark, data_dir), new_folder(spark, "summaries")
    )
    return sketches.estimate_periods(summaries)
