"""Build and incrementally update the lookup tables for the room finder and the course search.

Every store has the six `LOOKUP_TABLES`. An *indexed* store also has the `INDEX_TABLES`, which serve batches of
requests without scanning the timetable rows or search text.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs import room_grid
from termgrid.operators import rooms, search
from termgrid.operators.rooms import RoomChoice
from termgrid.session import run_concurrently
from termgrid.sources.snapshots import Draft, Snapshot, publication
from termgrid.sources.tables import FLAT, Layout, gather_terms

LOOKUP_TABLES = ("slots", "days", "rooms", "availability", "search_text", "occupancy")
INDEX_TABLES = ("room_weeks", "course_weeks", "search_tokens", "search_postings")

_TERM_TOKEN_LAYOUT = Layout(["semester"], ["token"])


def is_indexed(snapshot: Snapshot) -> bool:
    return snapshot.settings.get("indexed", False)


def drop_lookups(draft: Draft) -> None:
    for name in (*LOOKUP_TABLES, *INDEX_TABLES, *room_grid.SUMMARY_TABLES):
        draft.outputs.pop(name, None)


def write_lookups(
    draft: Draft, schedule: DataFrame, room_choice: RoomChoice = RoomChoice()
) -> None:
    """Write all lookup tables for `schedule` to the draft, and save `room_choice` in its settings for later updates."""
    drop_lookups(draft)
    draft.settings["rooms"] = room_choice
    run_concurrently(
        draft.spark,
        partial(room_grid.write_grid, draft, schedule),
        partial(draft.add, "slots", rooms.slot_table(draft.spark), FLAT),
        *_incremental_lookup_steps(draft, schedule),
        *(_full_index_steps(draft, schedule) if is_indexed(draft) else []),
    )


def update_lookups(
    draft: Draft,
    new_rows: DataFrame,
    replaced: Sequence[str],
    extended: Sequence[str] = (),
) -> None:
    """Update the lookup tables after `new_rows` overwrote the `replaced` terms and appended to the `extended` terms."""
    run_concurrently(
        draft.spark,
        partial(room_grid.update_grid, draft, new_rows, replaced, extended),
        *_incremental_lookup_steps(draft, new_rows, replaced),
        *(
            _incremental_index_steps(draft, new_rows, replaced)
            if is_indexed(draft)
            else []
        ),
    )


def _incremental_lookup_steps(
    draft: Draft, new_rows: DataFrame, replaced: Sequence[str] = ()
) -> list[Callable]:
    """Return the write steps for the lookup tables that new timetable rows only append to."""
    occupancy = rooms.expand_slots(gather_terms(rooms.occupancy_masks(new_rows)))
    return [
        partial(
            draft.replace_terms,
            "search_text",
            gather_terms(search.search_text(new_rows)),
            replaced,
        ),
        partial(draft.replace_terms, "occupancy", occupancy, replaced),
    ]


def _incremental_index_steps(
    draft: Draft, new_rows: DataFrame, replaced: Sequence[str] = ()
) -> list[Callable]:
    """Return the write steps for the appendable indexes. Readers merge a token's or course's rows across batches."""

    def write_token_index() -> None:
        postings = search.token_postings(search.search_text(new_rows))
        partitions = draft.replace_terms(
            "search_postings", postings, replaced, _TERM_TOKEN_LAYOUT
        )
        counts = search.token_counts(draft.read("search_postings", partitions))
        draft.replace_terms("search_tokens", gather_terms(counts), replaced)

    course_weeks = gather_terms(rooms.course_weeks(new_rows))
    return [
        write_token_index,
        partial(draft.replace_terms, "course_weeks", course_weeks, replaced),
    ]


def _full_index_steps(draft: Draft, schedule: DataFrame) -> list[Callable]:
    return [
        *_incremental_index_steps(draft, schedule),
        partial(room_grid.write_room_weeks, draft, schedule),
    ]


def index_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Republish the current snapshot with indexes. Later loads, merges and streaming batches maintain them."""
    with publication(spark, root) as draft:
        if not is_indexed(draft):
            run_concurrently(spark, *_full_index_steps(draft, draft.read("schedule")))
            draft.settings["indexed"] = True
    return draft


def build_lookup_tables(
    schedule: DataFrame, output_dir: str, room_choice: RoomChoice = RoomChoice()
) -> dict[str, DataFrame]:
    """Rebuild all six lookup tables in `output_dir` and return the stored tables."""
    with publication(schedule.sparkSession, output_dir) as draft:
        write_lookups(draft, schedule, room_choice)
    return {name: draft.read(name) for name in LOOKUP_TABLES}


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` and `n_terms` for each table. `n_terms` is null if the table has no `semester` column."""
    has_terms = {name: "semester" in table.columns for name, table in tables.items()}
    tagged_dfs = [
        table.selectExpr(
            f"'{name}' AS table_name",
            f"string({'semester' if has_terms[name] else 'NULL'}) AS term",
        )
        for name, table in tables.items()
    ]
    # A single aggregation over the union needs far fewer stages than one per table.
    term_counts = (
        reduce(DataFrame.union, tagged_dfs).groupBy("table_name", "term").count()
    )

    def build_size_expr(name: str) -> str:
        n_rows = f"coalesce(sum(if(table_name = '{name}', count, 0)), 0)"
        n_terms = (
            f"count_if(table_name = '{name}' AND term IS NOT NULL)"
            if has_terms[name]
            else "bigint(NULL)"
        )
        return f"named_struct('table_name', '{name}', 'n_rows', {n_rows}, 'n_terms', {n_terms})"

    return term_counts.selectExpr(
        f"inline(array({', '.join(map(build_size_expr, tables))}))"
    )
