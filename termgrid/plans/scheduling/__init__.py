"""Queries that detect and resolve timetable clashes."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs import reports
from termgrid.operators import clashes, exams, repair, room_assignment
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load_schedule


def room_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sections booked into the same room at the same time."""
    return clashes.room_double_bookings(load_schedule(spark, data_dir))


def cross_listed_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses taught as one class under two codes, which would otherwise look like double bookings."""
    return clashes.find_cross_listed_courses(load_schedule(spark, data_dir))


def instructor_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekly intervals in which an instructor is scheduled in two or more rooms."""
    return clashes.find_instructor_clashes(load_schedule(spark, data_dir))


def course_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lecture clashes between courses of the same subject and year, and flag whether students can avoid them."""
    return clashes.find_course_clashes(load_schedule(spark, data_dir))


def corequisite_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each course can be taken with its corequisites in the same term."""
    return clashes.check_corequisites(load_schedule(spark, data_dir))


def assign_missing_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign free rooms with sufficient capacity to meetings whose room is still to be announced."""
    return room_assignment.assign_missing_rooms(load_schedule(spark, data_dir))


def exam_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exam periods to each term's lecture courses so that courses sharing staff or a cohort never clash."""
    return exams.assign_exam_periods(load_schedule(spark, data_dir))


def timetable_optimisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each term's times and rooms to resolve clashes and heavily oversized rooms with few changes."""
    return repair.repair_timetable(load_schedule(spark, data_dir))


def student_timetables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sections that maximise the number of courses a student can take, per term, subject and year of study."""
    return reports.write_student_timetables(
        load_schedule(spark, data_dir), new_folder(spark, "plans")
    )
