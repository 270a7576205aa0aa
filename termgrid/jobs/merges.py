"""Merge updates into a stored timetable.

Each job publishes a new snapshot of the store at `root`, rewriting only the terms in its input. The first run seeds the
store from `initial`. An interrupted job leaves the previous snapshot current, and reruns are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.jobs.ingest import write_rejects
from termgrid.jobs.lookups import update_lookups
from termgrid.operators import listings
from termgrid.operators.crawls import merge_sections
from termgrid.operators.seats import apply_polls, filter_valid_polls
from termgrid.session import cached
from termgrid.sources.scratch import materialise
from termgrid.sources.snapshots import Draft, publication
from termgrid.sources.tables import BY_TERM_AND_CODE, gather_terms, term_list

# Row lineage: the source crawl and the poll that set the seat counts. Both are null for the initial rows.
_LINEAGE_COLUMNS = {
    "fetched_at": "timestamp",
    "polled_at": "timestamp",
    "poll_id": "bigint",
}


def _with_lineage_columns(df: DataFrame) -> DataFrame:
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _LINEAGE_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def _rewrite_terms(
    draft: Draft,
    initial: DataFrame,
    terms: list[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to the stored rows of `terms`, and update the lookup tables if the store has them."""
    is_first_load = "schedule" not in draft.outputs
    is_affected = F.col("semester").isin(terms)
    existing = _with_lineage_columns(
        initial if is_first_load else draft.read("schedule")
    )
    updated = transform(existing.filter(is_affected))
    output_rows = (
        updated.unionByName(existing.filter(~is_affected)) if is_first_load else updated
    )
    partitions = draft.replace_terms(
        "schedule", gather_terms(output_rows), terms, BY_TERM_AND_CODE
    )
    if "rooms" in draft.outputs:
        update_lookups(
            draft, draft.read("schedule", partitions).filter(is_affected), terms
        )


def upsert_sections(
    initial: DataFrame,
    pages: DataFrame,
    root: str,
    campus_prefix: str = listings.CAMPUS_PREFIX,
) -> DataFrame:
    """Upsert each crawl into the store by section, so that a failed or partial crawl deletes nothing."""
    spark = pages.sparkSession
    with publication(spark, root) as draft, cached(
        listings.parse_sections(pages, campus_prefix)
    ) as sections:
        write_rejects(draft, sections)
        crawled = _with_lineage_columns(
            materialise(listings.build_timetable_rows(sections, "fetched_at"))
        )
        _rewrite_terms(
            draft, initial, term_list(crawled), lambda df: merge_sections(df, crawled)
        )
    return draft.read("schedule")


def apply_seat_polls(initial: DataFrame, polls: DataFrame, root: str) -> DataFrame:
    """Update each stored section's seat counts from its latest valid poll. Polls for unknown sections are ignored."""
    with publication(polls.sparkSession, root) as draft:
        _rewrite_terms(
            draft,
            initial,
            term_list(filter_valid_polls(polls)),
            lambda df: apply_polls(df, polls),
        )
    return draft.read("schedule")
