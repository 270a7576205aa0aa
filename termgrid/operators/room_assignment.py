"""Assign rooms to meetings without creating clashes.

Two optimisations avoid a cross join of requests and rooms:

* Requests with the same time, room pool and size limits are interchangeable and are grouped into one *demand*. A demand
  that still needs k rooms proposes the k smallest free ones.
* A demand probes its eligible rooms in ascending size order, starting with a few per missing room and increasing the
  limit on each pass. It fails only after probing them all, so the limit never causes a missed room or a worse fit.

In a large pool, competing demands would still probe most rooms repeatedly. A large pool that shares no room with
another, such as a campus, is therefore allocated in a single pass, grouped by term and weekday (see `room_packing`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.codes import extract_subject
from termgrid.functions.labels import TO_BE_ANNOUNCED, is_named_physical_room
from termgrid.operators.intervals import (
    INTERVAL_COLUMNS,
    select_disjoint_intervals,
    anti_join_overlaps,
    filter_valid_times,
)
from termgrid.operators.room_packing import pack_day
from termgrid.operators.room_planning import ROOM_DAY, room_sizes
from termgrid.operators.skew import (
    explode_range,
    join_summary,
    with_row_number,
    repartition_by_keys,
)
from termgrid.session import pickle_by_value
from termgrid.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_count,
)

UNBOUNDED_SIZE = 2**31 - 1
INITIAL_PROBES = 8
PROBE_GROWTH_FACTOR = 4
MAX_PROBED_ROOMS = 512

_POOL_DAY_KEYS = ["semester", "weekday", "pool"]
_DEMAND_KEYS = ["semester", "weekday", *INTERVAL_COLUMNS, "pool", "seats", "max_size"]


def _aggregate_demands(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Group requests into demands, with `missing` and `eligible` room counts and the `first` eligible room number."""

    def count_rooms_sql(condition: str) -> str:
        return f"aggregate(sizes, 0L, (total, step) -> total + if({condition}, step.count, 0))"

    size_counts = rooms.groupBy("pool", "size").count()
    size_histograms = size_counts.groupBy("pool").agg(
        F.expr("collect_list(struct(size, count)) AS sizes")
    )
    return (
        requests.groupBy(*_DEMAND_KEYS)
        .agg(F.count("*").alias("missing"))
        .transform(join_summary, size_histograms, "pool")
        .selectExpr(
            *_DEMAND_KEYS,
            "missing",
            f"{count_rooms_sql('step.size < seats')} AS first",
            f"{count_rooms_sql('step.size BETWEEN seats AND max_size')} AS eligible",
        )
        .filter("eligible > 0")
    )


def _proposals(
    demands: DataFrame, rooms: DataFrame, bookings: DataFrame, probe_limit: int
) -> DataFrame:
    """Propose up to `missing` of the smallest free rooms per demand, probing `probe_limit` rooms per missing room."""
    with_probe_counts = demands.withColumn(
        "n_probes",
        F.expr(
            f"if(eligible / missing > {probe_limit}, missing * {probe_limit}, eligible)"
        ),
    )
    candidates = explode_range(with_probe_counts, "n_probes", "probe").selectExpr(
        *_DEMAND_KEYS, "missing", "first + probe AS number"
    )
    free_rooms = materialise(
        anti_join_overlaps(
            candidates.join(rooms, ["pool", "number"]), bookings, ROOM_DAY
        ).drop("number")
    )
    # Break size ties differently for each demand, so that competing demands rarely propose the same room.
    ranked_rooms = with_row_number(
        free_rooms, _DEMAND_KEYS, [*_DEMAND_KEYS, "room"], by=F.col("size")
    )
    return ranked_rooms.filter("number < missing").select(*_DEMAND_KEYS, "room")


def _accept_proposals(proposals: DataFrame) -> DataFrame:
    """Accept the largest set of non-overlapping proposals per room-day, preferring larger classes for identical times."""
    claims = proposals.withColumn(
        "claimant", F.expr("struct(-seats, pool, seats, max_size)")
    )
    return (
        select_disjoint_intervals(claims, ROOM_DAY, "claimant")
        .select("*", "claimant.*")
        .select(*_DEMAND_KEYS, "room")
    )


def _find_packable_pools(rooms: DataFrame) -> DataFrame:
    """Return the pools that are too large to probe and share no room with another pool."""
    return (
        rooms.withColumn("n_pools", F.count("*").over(Window.partitionBy("room")))
        .groupBy("pool")
        .agg(
            F.expr(f"count(*) > {MAX_PROBED_ROOMS} AND max(n_pools) = 1 AS is_packable")
        )
        .filter("is_packable")
        .select("pool")
    )


def _assign_by_packing(
    demands: DataFrame, rooms: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Assign rooms in a single pass, indexed by `number` within each demand. Pools must be disjoint."""
    pool_bookings = bookings.join(rooms, "room").select(
        *(F.col(name).alias(name) for name in _POOL_DAY_KEYS),
        "number",
        *INTERVAL_COLUMNS,
    )
    grouped_demands, grouped_bookings = (
        repartition_by_keys(df, *_POOL_DAY_KEYS).groupBy(*_POOL_DAY_KEYS)
        for df in (demands, pool_bookings)
    )
    schema = demands.selectExpr(
        "*", "0L AS number", "0L AS room_number"
    ).schema.toNullable()
    assignments = grouped_demands.cogroup(grouped_bookings).applyInArrow(
        pickle_by_value(pack_day), schema
    )
    room_lookup = rooms.selectExpr("pool", "number AS room_number", "room")
    return materialise(
        assignments.join(room_lookup, ["pool", "room_number"]).select(
            *_DEMAND_KEYS, "room", "number"
        )
    )


def _probe_candidate_rooms(
    demands: DataFrame, rooms: DataFrame, bookings: DataFrame, probe_limit: int
) -> DataFrame:
    """Assign rooms by iterative probing, indexed by `number` within each demand. Pools may share rooms."""
    demands, n_pending = materialise_with_count(demands)
    assignments = demands.selectExpr(*_DEMAND_KEYS, "string(NULL) AS room").limit(0)
    if n_pending:
        bookings = materialise(bookings.join(rooms, "room", "left_semi").distinct())
    while n_pending:
        proposals = materialise(_proposals(demands, rooms, bookings, probe_limit))
        accepted = materialise(_accept_proposals(proposals))
        assignments = assignments.union(accepted)
        bookings = bookings.unionByName(accepted.select(*ROOM_DAY, *INTERVAL_COLUMNS))
        outcomes = proposals.withColumn("won", F.lit(0)).unionByName(
            accepted.withColumn("won", F.lit(1))
        )
        demands, n_pending = materialise_with_count(
            demands.join(
                outcomes.groupBy(*_DEMAND_KEYS).agg(F.sum("won").alias("won")),
                _DEMAND_KEYS,
                "left",
            )
            .filter(f"won IS NOT NULL OR eligible / missing > {probe_limit}")
            .selectExpr(
                *_DEMAND_KEYS,
                "missing - coalesce(won, 0) AS missing",
                "first",
                "eligible",
            )
            .filter("missing > 0")
        )
        probe_limit = min(probe_limit * PROBE_GROWTH_FACTOR, 2**62)
    return with_row_number(assignments, _DEMAND_KEYS, ["room"])


def allocate_rooms(
    requests: DataFrame,
    pools: DataFrame,
    bookings: DataFrame,
    first_probes: int = INITIAL_PROBES,
) -> DataFrame:
    """Add `new_room` to each request: the smallest suitable room not booked or assigned to an overlapping request.

    Args:
        requests: Distinct rows with `semester`, `weekday`, `start_minute`, `end_minute`, the `pool` to choose from, and
            the minimum and maximum room size as `seats` and `max_size`.
        pools: Distinct rows of `pool`, `room` and the room's `size`.
        bookings: Existing bookings, with `semester`, `weekday`, `room`, `start_minute` and `end_minute`.
        first_probes: Number of rooms to probe per request in the first pass.
    """
    requests, rooms = materialise_all(
        with_row_number(requests, _DEMAND_KEYS, requests.columns),
        with_row_number(pools, ["pool"], ["room"], by=F.col("size")),
    )
    demands = _aggregate_demands(requests, rooms)
    bookings = bookings.select(*ROOM_DAY, *INTERVAL_COLUMNS)
    packable_pools, n_packable = materialise_with_count(_find_packable_pools(rooms))
    if n_packable:
        inputs = materialise(demands), rooms
        packing_inputs, probing_inputs = (
            [df.join(packable_pools, "pool", how) for df in inputs]
            for how in ("left_semi", "left_anti")
        )
        assignments = _assign_by_packing(*packing_inputs, bookings).unionByName(
            _probe_candidate_rooms(*probing_inputs, bookings, first_probes)
        )
    else:
        assignments = _probe_candidate_rooms(demands, rooms, bookings, first_probes)
    return requests.join(
        assignments.withColumnRenamed("room", "new_room"),
        [*_DEMAND_KEYS, "number"],
        "left",
    ).drop("number")


def assign_missing_rooms(
    schedule: DataFrame, first_probes: int = INITIAL_PROBES
) -> DataFrame:
    """Assign each meeting in room `TBA` a `new_room` that is free, large enough and already used by its subject."""
    meeting_keys = ["semester", "code", "crn", "weekday", *INTERVAL_COLUMNS]
    requests = (
        filter_valid_times(schedule.filter(F.col("room") == TO_BE_ANNOUNCED))
        .groupBy(*meeting_keys)
        .agg(F.max("capacity").alias("seats"))
        .withColumns({"pool": extract_subject(), "max_size": F.lit(UNBOUNDED_SIZE)})
    )
    physical_meetings = schedule.filter(is_named_physical_room())
    room_usage = materialise(
        physical_meetings.groupBy(extract_subject().alias("pool"), "room").agg(
            F.max("capacity").alias("capacity")
        )
    )
    pools = room_usage.select("pool", "room").join(room_sizes(room_usage), "room")
    return allocate_rooms(
        requests, pools, filter_valid_times(physical_meetings), first_probes
    ).select(*meeting_keys, "seats", "new_room")
