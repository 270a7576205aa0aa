"""Teaching staff queries: roster, workloads, staffing and instructor timetables."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs import reports
from termgrid.jobs import roster as roster_jobs
from termgrid.operators import identity, instructors, roster, staffing, workload
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule


def _workload_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name)
        for name in ("class_schedule", "staff_roster", "academic_years")
    ]


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load roster uploads into a typed table, rejecting files that violate the schema or key constraint."""
    uploads = load(spark, data_dir, "roster_uploads")
    return roster_jobs.load_roster(uploads, new_folder(spark, "roster")).drop(
        "uploaded_at"
    )


def upsert_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid uploads into a stored copy of the roster and return the change type for each person."""
    existing = load(spark, data_dir, "staff_roster")
    uploads = load(spark, data_dir, "roster_uploads")
    return roster.classify_roster_changes(
        roster_jobs.upsert_roster(existing, uploads, new_folder(spark, "roster")),
        existing,
    )


def workload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five teaching workload reports and return the per-person report."""
    return reports.workload_reports(
        *_workload_inputs(spark, data_dir), new_folder(spark, "workload")
    )["by_person"]


def workload_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule row taught by a roster member, labelled with its academic year."""
    return workload.workload_details(*_workload_inputs(spark, data_dir))


def workload_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labs, distinct courses and students taught by roster members per academic year."""
    return workload.workload_year_totals(workload_details(spark, data_dir))


def faculty_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate teaching load by faculty and academic year, counting each section once per person."""
    return workload.faculty_workload(*_workload_inputs(spark, data_dir))


def roster_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per roster member, the teaching missed by the workload reports' exact name match."""
    return workload.roster_match_audit(
        load_schedule(spark, data_dir), load(spark, data_dir, "staff_roster")
    )


def instructor_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's name variants and roster entries to a single identity."""
    return identity.resolve_identities(
        load_schedule(spark, data_dir), load(spark, data_dir, "staff_roster")
    )


def cohort_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students taught per year by each subject's instructor cohort."""
    return staffing.cohort_students(
        load_schedule(spark, data_dir), load(spark, data_dir, "staff_patterns")
    )


def staff_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lecturers of each undergraduate course per term since 2015, classified as core or sessional."""
    offerings = (
        staffing.distinct_offerings(load_schedule(spark, data_dir))
        .drop("title")
        .distinct()
    )
    return staffing.with_staff_class(offerings, load(spark, data_dir, "staff_patterns"))


def staffing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lecture courses taught by core and sessional staff per subject and term."""
    return staffing.staffing_mix(
        load_schedule(spark, data_dir), load(spark, data_dir, "staff_patterns")
    )


def sessional_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staffing reports for all subjects and return the per-course sessional reliance report."""
    schedule = load_schedule(spark, data_dir)
    patterns = load(spark, data_dir, "staff_patterns")
    return reports.staffing_reports(schedule, patterns, new_folder(spark, "staffing"))[
        "sessional_reliance"
    ]


def instructor_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instructor's classes in weekly order."""
    return instructors.instructor_timetable(load_schedule(spark, data_dir))


def instructor_contact_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instructor's weekly contact hours per term, counting overlapping time once."""
    return instructors.contact_hours(load_schedule(spark, data_dir))


def instructor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instructor's first and last term, main subject and longest streak of consecutive terms."""
    return instructors.summarise_careers(load_schedule(spark, data_dir))


def staff_meeting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three weekly one-hour meeting slots for each subject's instructors, per term."""
    return instructors.suggest_staff_meeting_times(load_schedule(spark, data_dir))
