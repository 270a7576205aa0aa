"""Incrementally refresh the published timetable from a stream of crawled pages.

A crawl replaces all data for its term. Its pages may span batches, be duplicated, or arrive after a newer crawl, so
each snapshot tracks its ingested inputs in `loaded_crawls` and `loaded_pages`. A page is parsed only if it belongs to
its term's latest crawl and has not been loaded yet. A crawl's first pages overwrite the term's partition, and later
pages are appended. Either way, each batch writes one plain Parquet folder per table and term, and the term's next crawl
supersedes all of them.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termgrid.functions.terms import in_exact_terms
from termgrid.jobs.lookups import update_lookups, write_lookups
from termgrid.operators import listings
from termgrid.operators.crawls import CRAWL_KEYS
from termgrid.operators.rooms import RoomChoice
from termgrid.operators.skew import broadcast_if_small
from termgrid.session import cached, run_concurrently
from termgrid.sources.scratch import materialise_with_metric
from termgrid.sources.snapshots import Draft
from termgrid.sources.tables import BY_TERM_AND_CODE, gather_terms
from termgrid.streaming.batches import start


def _unloaded_pages(
    draft: Draft, pages: DataFrame
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the new pages of each term's latest crawl, the terms to overwrite, and the terms to append to."""
    batch_stats = F.expr("struct(collect_set(semester), min(page_id), max(page_id))")
    incoming_df, (terms, *id_range) = materialise_with_metric(
        pages.select(*listings.PAGE_COLUMNS).distinct(), batch_stats
    )
    crawls_df = incoming_df.select(*CRAWL_KEYS, F.lit(False).alias("continues"))
    if "loaded_crawls" in draft.outputs:
        crawls_df = crawls_df.union(
            draft.read("loaded_crawls").select(*CRAWL_KEYS, F.lit(True))
        )
        # Page IDs increase over time, so the range filter skips files from all but the most recent batches.
        loaded_df = draft.read("loaded_pages").filter(
            in_exact_terms(terms) & F.col("page_id").between(*id_range)
        )
        incoming_df = incoming_df.join(loaded_df, "page_id", "left_anti")
    latest_crawls_df = crawls_df.groupBy("semester").agg(
        F.max(F.struct("fetched_at", "continues")).alias("newest")
    )
    latest_pages_df = incoming_df.join(
        draft.write("loaded_crawls", latest_crawls_df.select("semester", "newest.*")),
        CRAWL_KEYS,
    )
    changed_terms = F.expr(
        "array(collect_set(if(continues, NULL, semester)), collect_set(if(continues, semester, NULL)))"
    )
    pending_df, (overwrite_terms, append_terms) = materialise_with_metric(
        latest_pages_df, changed_terms
    )
    return pending_df, overwrite_terms, append_terms


def _ingest_batch(
    draft: Draft,
    pages: DataFrame,
    initial: DataFrame,
    campus_prefix: str,
    rooms: RoomChoice,
) -> None:
    """Ingest a batch of pages and publish a snapshot. A batch with no new data, such as a replay, is a no-op."""
    pending_df, overwrite_terms, append_terms = _unloaded_pages(draft, pages)
    is_initial_load = "schedule" not in draft.outputs
    if not (overwrite_terms or append_terms or is_initial_load):
        return
    new_pages_df = pages.join(
        broadcast_if_small(pending_df.select("page_id")), "page_id", "left_semi"
    )
    with cached(listings.parse_sections(new_pages_df, campus_prefix)) as sections_df:
        schedule_df = listings.build_timetable_rows(sections_df)
        if is_initial_load:
            schedule_df = schedule_df.unionByName(
                initial.filter(~in_exact_terms(overwrite_terms))
            )
        written_folders, *_ = run_concurrently(
            draft.spark,
            partial(
                draft.replace_terms,
                "schedule",
                gather_terms(schedule_df),
                overwrite_terms,
                BY_TERM_AND_CODE,
            ),
            partial(
                draft.replace_terms,
                "rejects",
                gather_terms(listings.rejects(sections_df)),
                overwrite_terms,
            ),
            partial(
                draft.replace_terms,
                "loaded_pages",
                gather_terms(pending_df.drop("continues")),
                overwrite_terms,
            ),
        )
    if is_initial_load or "rooms" not in draft.outputs:
        write_lookups(draft, draft.read("schedule"), rooms)
    else:
        update_lookups(
            draft,
            draft.read("schedule", written_folders),
            overwrite_terms,
            append_terms,
        )
    draft.publish()


def keep_timetable_current(
    pages: DataFrame,
    initial: DataFrame,
    root: str,
    interval: str | None = None,
    campus_prefix: str = listings.CAMPUS_PREFIX,
    rooms: RoomChoice = RoomChoice(),
) -> StreamingQuery:
    """Start a streaming query that publishes the timetable and its lookup tables to `root` as pages arrive.

    An empty store is seeded from `initial` and `rooms`. A store with existing lookups retains its room selection.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _ingest_batch(
            Draft(batch_df.sparkSession, root), batch_df, initial, campus_prefix, rooms
        )

    return start(pages, root, process_batch, interval)
