"""Build and incrementally update the `rooms`, `days` and `availability` tables.

A new meeting adds busy cells and removes free ones. After a store's first update, each term's `availability` is
therefore split into append-only partitions of busy cells and buckets of free cells, hashed by room. A bucket is
rewritten when one of its rooms changes. It holds at most one week per room regardless of the timetable's size, and
readers only need a plain scan.

Updates read only the changed rows and the two `SUMMARY_TABLES`, which have a few rows per room and term. The rest of
the timetable is read only when a weekday, or a room with existing meetings, is added or removed.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.terms import in_exact_terms
from termgrid.operators import rooms
from termgrid.operators.skew import repartition_by_keys
from termgrid.operators.weeks import merge_week_masks, expand_slots
from termgrid.session import run_concurrently
from termgrid.sources.scratch import materialise_with_metric
from termgrid.sources.snapshots import Draft
from termgrid.sources.tables import BUCKET, BY_TERM, Layout, gather_terms, term_list

SUMMARY_TABLES = ("room_use", "room_weeks")

# The bucket count scales with the room count within these limits, and is fixed when the grid is first bucketed.
ROOMS_PER_BUCKET = 32
MIN_BUCKETS, MAX_BUCKETS = 16, 256

_BUSY = "busy"
_PARTITION_COLUMNS = ["semester", BUCKET]
_PARTITION_SCHEMA = pa.schema(dict.fromkeys(_PARTITION_COLUMNS, pa.string()))


def write_grid(draft: Draft, schedule: DataFrame) -> None:
    """Build the three tables in a draft that has none. Partitions by term only, as most stores are never updated."""
    masks = rooms.availability_masks(schedule, *_write_dimensions(draft, schedule))
    draft.add("availability", expand_slots(gather_terms(masks)), BY_TERM)


def write_room_weeks(draft: Draft, schedule: DataFrame) -> None:
    draft.write("room_weeks", gather_terms(rooms.room_weeks(schedule)), BY_TERM)


def update_grid(
    draft: Draft, rows: DataFrame, replaced: Sequence[str], extended: Sequence[str]
) -> None:
    """Update the grid after new `rows` overwrote the `replaced` terms and appended to the `extended` terms."""
    if "room_use" not in draft.outputs:
        schedule = draft.read("schedule")
        write_usage = partial(
            draft.write, "room_use", gather_terms(rooms.room_use(schedule)), BY_TERM
        )
        usage, _ = run_concurrently(
            draft.spark, write_usage, partial(write_room_weeks, draft, schedule)
        )
        _rebuild_availability(draft, *_write_dimensions(draft, usage))
        return

    prev_usage, prev_weeks, prev_profile, prev_days = map(
        draft.read, (*SUMMARY_TABLES, "rooms", "days")
    )
    retained_terms = draft.terms("room_use") - set(replaced)
    usage = rooms.room_use(
        prev_usage.filter(in_exact_terms(extended)).unionByName(
            rows, allowMissingColumns=True
        )
    )
    weeks = prev_weeks.filter(in_exact_terms(extended)).unionByName(
        rooms.room_weeks(rows)
    )
    summaries = zip(
        SUMMARY_TABLES,
        map(
            gather_terms,
            (usage, weeks.groupBy("semester", "room").agg(merge_week_masks())),
        ),
    )
    run_concurrently(
        draft.spark,
        *(
            partial(draft.replace_terms, *table, [*replaced, *extended])
            for table in summaries
        ),
    )
    profile, days = _write_dimensions(draft, draft.read("room_use"))
    if set(days.collect()) != set(prev_days.collect()):
        _rebuild_availability(draft, profile, days)
        return

    changed_rooms, changed_buckets, stale_keys = _find_affected_rooms(
        draft, rows, profile, prev_profile
    )
    all_buckets = map(str, range(draft.settings["room_buckets"]))
    stale_keys |= {
        *product(retained_terms, changed_buckets),
        *product(draft.terms("room_use") - retained_terms, all_buckets),
    }
    # Small enough to broadcast: at most one row per term and bucket.
    stale_table = pa.Table.from_pylist(
        [dict(zip(_PARTITION_COLUMNS, key)) for key in stale_keys], _PARTITION_SCHEMA
    )
    room_terms = profile.select("*", _bucket(draft)).join(
        F.broadcast(draft.spark.createDataFrame(stale_table)), BUCKET
    )

    changed_room_usage = prev_usage.filter(in_exact_terms(retained_terms)).join(
        changed_rooms, "room", "left_semi"
    )
    if stale_terms := term_list(changed_room_usage) if changed_buckets else []:
        rows = rows.filter(~in_exact_terms(stale_terms)).unionByName(
            draft.read("schedule").filter(in_exact_terms(stale_terms))
        )
    _add_cells(
        draft,
        room_terms,
        rows,
        profile,
        days,
        [*stale_keys, *product(stale_terms, [_BUSY]), *zip(replaced)],
    )


def _write_dimensions(draft: Draft, rows: DataFrame) -> list[DataFrame]:
    """Write and return the bookable rooms and days."""
    return run_concurrently(
        draft.spark,
        partial(
            draft.write,
            "rooms",
            rooms.room_profile(rows, *draft.settings.get("rooms", ())),
        ),
        partial(draft.write, "days", rooms.observed_days(rows)),
    )


def _bucket(draft: Draft) -> Column:
    return (
        F.pmod(F.xxhash64("room"), F.lit(draft.settings["room_buckets"]))
        .cast("string")
        .alias(BUCKET)
    )


def _rebuild_availability(draft: Draft, profile: DataFrame, days: DataFrame) -> None:
    """Rewrite the whole `availability` table in the bucketed layout."""
    draft.settings["room_buckets"] = min(
        max(profile.count() // ROOMS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS
    )
    del draft.outputs["availability"]
    room_terms = rooms.cross_join_terms(
        repartition_by_keys(profile, "room"),
        rooms.observed_terms(draft.read("room_use")),
    )
    _add_cells(draft, room_terms, draft.read("schedule"), profile, days)


def _find_affected_rooms(
    draft: Draft, rows: DataFrame, profile: DataFrame, prev_profile: DataFrame
) -> tuple[DataFrame, list[str], set[tuple[str, str]]]:
    """Return the rooms added to or removed from a campus, their buckets, and the (term, bucket) keys of new `rows`."""
    campus_labels = profile.union(prev_profile).select("room", "campus")
    # A label present in both profiles cancels out under XOR. A room in neither profile yields null.
    has_changed = F.expr(
        "bit_xor(xxhash64(campus)) FILTER (WHERE campus IS NOT NULL) != 0 AS moved"
    )
    affected = (
        campus_labels.unionByName(
            rows.select("room", "semester"), allowMissingColumns=True
        )
        .groupBy("room")
        .agg(has_changed, F.collect_set("semester").alias("terms"))
        .filter("moved IS NOT NULL")
        .select(
            "room", "moved", _bucket(draft), F.explode_outer("terms").alias("semester")
        )
        .filter("moved OR semester IS NOT NULL")
    )
    new_row_partitions = F.collect_set(
        F.when(F.isnotnull("semester"), F.array(*_PARTITION_COLUMNS))
    )
    metric = F.struct(
        F.collect_set(F.when(F.col("moved"), F.col(BUCKET))), new_row_partitions
    )
    affected, (changed_buckets, partition_keys) = materialise_with_metric(
        affected, metric
    )
    return affected.filter("moved"), changed_buckets, set(map(tuple, partition_keys))


def _add_cells(
    draft: Draft,
    room_terms: DataFrame,
    rows: DataFrame,
    profile: DataFrame,
    days: DataFrame,
    stale_keys: Sequence[tuple[str, ...]] = (),
) -> None:
    """Add the free cells of `room_terms` and the busy cells of the timetable `rows` to `availability`."""
    weeks = room_terms.join(draft.read("room_weeks"), ["semester", "room"], "left")
    free_masks = rooms.free_masks(rooms.expand_bookable_days(weeks, days)).withColumn(
        BUCKET, _bucket(draft)
    )
    masks = free_masks.unionByName(
        rooms.busy_masks(rows, profile, days).withColumn(BUCKET, F.lit(_BUSY))
    )
    draft.add(
        "availability",
        expand_slots(masks.hint("rebalance", *_PARTITION_COLUMNS)),
        Layout(_PARTITION_COLUMNS),
        stale_keys,
    )
