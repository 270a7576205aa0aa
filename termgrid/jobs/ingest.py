"""Jobs that ingest listing pages into the timetable and publish it."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from termgrid.functions.codes import Subjects, in_subjects
from termgrid.functions.terms import Terms
from termgrid.jobs.lookups import drop_lookups, write_lookups
from termgrid.operators import listings
from termgrid.operators.rooms import RoomChoice
from termgrid.session import cached, run_concurrently
from termgrid.sources.snapshots import Draft, Snapshot, publication
from termgrid.sources.tables import BY_TERM_AND_CODE, gather_terms, select_terms


def write_rejects(draft: Draft, sections: DataFrame) -> DataFrame:
    """Write invalid pages and sections to the `rejects` table, each with its rejection reason."""
    return draft.write("rejects", listings.rejects(sections).hint("rebalance"))


def _drop_timetable_outputs(draft: Draft) -> None:
    """Remove from the draft any stale tables that belong to a previous timetable in the same folder."""
    drop_lookups(draft)
    for table_name in ("rejects", "loaded_crawls", "loaded_pages"):
        draft.outputs.pop(table_name, None)


def _load_latest_crawls(
    draft: Draft, pages: DataFrame, terms: Terms, subjects: Subjects, campus_prefix: str
) -> DataFrame:
    """Parse each term's latest crawl once, write the `schedule` and `rejects` tables, and return the schedule."""
    _drop_timetable_outputs(draft)
    latest_pages = listings.get_latest_crawls(select_terms(pages, terms))
    with cached(listings.parse_sections(latest_pages, campus_prefix)) as sections:
        timetable_rows = gather_terms(
            listings.build_timetable_rows(sections.filter(in_subjects(subjects)))
        )
        write_schedule = partial(
            draft.write, "schedule", timetable_rows, BY_TERM_AND_CODE
        )
        schedule, _ = run_concurrently(
            draft.spark, write_schedule, partial(write_rejects, draft, sections)
        )
    return schedule


def ingest_schedule(
    pages: DataFrame,
    folder: str,
    terms: Terms = None,
    subjects: Subjects = None,
    campus_prefix: str = listings.CAMPUS_PREFIX,
) -> DataFrame:
    """Load the latest crawl of each term into the `schedule` table, then read it back and return it.

    Malformed records are written to the `rejects` table instead of failing the load.
    """
    with publication(pages.sparkSession, folder) as draft:
        return _load_latest_crawls(draft, pages, terms, subjects, campus_prefix)


def publish_snapshot(
    pages: DataFrame,
    root: str,
    terms: str | Iterable[str] = "all",
    subjects: Subjects = None,
    campus_prefix: str = listings.CAMPUS_PREFIX,
    rooms: RoomChoice = RoomChoice(),
) -> Snapshot:
    """Stage the timetable, its rejects and its six lookup tables, then publish them atomically."""
    with publication(pages.sparkSession, root) as draft:
        write_lookups(
            draft,
            _load_latest_crawls(draft, pages, terms, subjects, campus_prefix),
            rooms,
        )
    return draft


def publish_timetable(
    schedule: DataFrame, root: str, rooms: RoomChoice = RoomChoice()
) -> Snapshot:
    """Publish an existing timetable and its lookup tables for `rooms` as the current snapshot, indexed for serving."""
    with publication(schedule.sparkSession, root) as draft:
        draft.settings["indexed"] = True
        _drop_timetable_outputs(draft)
        write_lookups(
            draft,
            draft.write("schedule", gather_terms(schedule), BY_TERM_AND_CODE),
            rooms,
        )
    return draft


def quarantine(pages: DataFrame, folder: str) -> DataFrame:
    """Validate the pages of all crawls, not just the latest, then write and return the `rejects` table."""
    with publication(pages.sparkSession, folder) as draft:
        return write_rejects(draft, listings.parse_sections(pages))
