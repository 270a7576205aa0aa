"""Jobs that export the timetable for downstream consumers."""

from pyspark.sql import DataFrame

from termgrid.functions.codes import Subjects, in_subjects
from termgrid.functions.terms import Terms
from termgrid.sources.snapshots import publication
from termgrid.sources.tables import BY_TERM_AND_CODE, gather_terms, select_terms
from termgrid.sources.text_files import read_export_records, write_export


def export_schedule(schedule: DataFrame, output_dir: str) -> DataFrame:
    """Write the full timetable to `export` as semicolon-separated text, then read back and return its records."""
    with publication(schedule.sparkSession, output_dir) as draft:
        write_export(draft.new_path("export"), schedule)
    return read_export_records(schedule.sparkSession, draft.path("export"))


def extract_subjects(
    schedule: DataFrame,
    output_dir: str,
    subjects: Subjects = None,
    terms: Terms = "all",
) -> DataFrame:
    """Write the rows for the given subjects and terms to the `extract` table, then read it back and return it."""
    filtered_schedule = select_terms(schedule, terms).filter(in_subjects(subjects))
    with publication(schedule.sparkSession, output_dir) as draft:
        return draft.write("extract", gather_terms(filtered_schedule), BY_TERM_AND_CODE)
