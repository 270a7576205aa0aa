"""Booking rooms for competing requests, earlier requests first.

Requests are not served one by one. In each pass the requests without a room propose windows that no earlier request
holds, and of overlapping claims the earliest stays; a later holder that is displaced proposes again. This ends when
nobody can propose, and each request then has a window or finds all its windows held by earlier ones.

Nor is a request ever compared with each room:

* Requests with the same windows are one *demand*, however they were typed. A demand looks for windows once, and its
  k-th waiting request takes the k-th.
* A demand probes a few rooms per waiting request, spread over all its options, and more on each pass.
* Before that, a summary per kind of room strikes out the windows that earlier requests hold in every such room. So a
  demand that has nothing left to hope for probes no room at all.

Later passes concern few demands, so the stored market is sieved for what a pass needs before any of it is shuffled.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.operators.room_planning import ROOM_DAY
from termgrid.operators.room_requests import (
    RUN_GROUP_KEY,
    RUN_COLUMNS,
    SCOPE_KEY,
    RequestMatches,
    match_requests,
)
from termgrid.operators.skew import (
    NUMBERING_SHARDS,
    explode_range,
    join_summary,
    with_row_number,
    with_adaptive_row_number,
    set_fingerprint,
    apply_bloom_filter,
)
from termgrid.operators.weeks import expand_slots
from termgrid.session import shuffle_partitions
from termgrid.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_count,
    materialise_with_metric,
)

INITIAL_PROBES = 16
PROBE_GROWTH_FACTOR = 8

_RESERVATION_COLUMNS = ["request_id", "turn", *ROOM_DAY, "campus", "i", "j"]

# A turn's leading bits number its block: a range of neighbouring turns that one task can sort.
_BLOCK_SHIFT = 33
_NO_CONFLICT_PRIORITY = 2**62

# The earliest turn among the `held` windows that overlap `slots` slots from `i`.
_CONFLICT_PRIORITY_SQL = f"coalesce(array_min(filter(held, hold -> hold.i < i + slots AND i <= hold.j).turn), {_NO_CONFLICT_PRIORITY}L)"


def _materialise_matches(market: RequestMatches) -> RequestMatches:
    """The market in scratch tables, with a `number` for the rooms of each kind that suits some scope."""
    fitting, kinds = materialise_all(market.fitting, market.kinds)
    runs = apply_bloom_filter(
        market.runs.select(*RUN_GROUP_KEY, "room"), kinds, RUN_GROUP_KEY
    )
    runs = with_adaptive_row_number(
        runs, kinds.withColumnRenamed("rooms", "size"), RUN_GROUP_KEY, ["room"]
    )
    return RequestMatches(market.parsed, fitting, kinds, materialise(runs))


def _build_request_queue(market: RequestMatches) -> DataFrame:
    """The requests that have windows, each with its `demand`, its number of `options`, and an ascending `turn`."""
    scopes = market.kinds.groupBy(*SCOPE_KEY).agg(
        set_fingerprint(F.to_json(F.struct(*RUN_GROUP_KEY))).alias("supply")
    )
    option = F.struct("supply", "slots", *RUN_COLUMNS, "starts")
    demands = (
        join_summary(market.fitting, scopes, SCOPE_KEY)
        .groupBy("request_id")
        .agg(set_fingerprint(option).alias("demand"), F.sum("rooms").alias("options"))
    )
    order = ["received_at", "request_id"]
    timed = materialise(demands.join(market.parsed.select(*order), "request_id"))
    ordered = timed.repartitionByRange(
        shuffle_partitions(timed.sparkSession), *order
    ).sortWithinPartitions(*order)
    return materialise(
        ordered.withColumn("turn", F.monotonically_increasing_id()).drop("received_at")
    )


def _allocate_probes(
    demands: DataFrame, market: RequestMatches, probes: int, seed: int
) -> DataFrame:
    """For each demand and kind of run, the `n` rooms to probe: `probes` per waiting request in all, or every one."""

    def share(numerator: str, denominator: str, *keys: str) -> str:
        """A quotient, rounded up or down by hash in proportion to its remainder."""
        return f"({numerator} + pmod(xxhash64({seed}, demand, {', '.join(keys)}), {denominator})) div {denominator}"

    fitting = apply_bloom_filter(market.fitting, demands, ["request_id"])
    kinds = apply_bloom_filter(market.kinds, fitting, [*SCOPE_KEY, "weekday"])
    return (
        fitting.join(demands, "request_id")
        .withColumn(
            "n",
            F.expr(share("rooms", f"ceil(options / waiting / {probes})", *RUN_COLUMNS)),
        )
        .filter("n > 0")
        .join(kinds.withColumnRenamed("rooms", "of_kind"), [*SCOPE_KEY, *RUN_COLUMNS])
        .withColumn("n", F.expr(share("n * of_kind", "rooms", *RUN_GROUP_KEY)))
        .filter("n > 0")
        .select("demand", "turn", "slots", "starts", *RUN_GROUP_KEY, "of_kind", "n")
    )


def _exclude_reserved_starts(sampled: DataFrame, held_runs: DataFrame) -> DataFrame:
    """Take off `starts` the windows that requests before a demand's first hold in all rooms of the kind."""
    length = [*RUN_GROUP_KEY, "slots"]
    taken = (
        held_runs.join(sampled.select(*length).distinct(), RUN_GROUP_KEY)
        .withColumn(
            "i", F.expr("explode(sequence(run_first, int(run_last - slots + 1)))")
        )
        .groupBy(*length, "i")
        .agg(
            F.count("*").alias("rooms"),
            F.expr(f"max({_CONFLICT_PRIORITY_SQL}) AS rival"),
        )
        .groupBy(*length)
        .agg(F.collect_list(F.struct("i", "rooms", "rival")).alias("taken"))
    )
    lost = "filter(taken, window -> window.rooms = of_kind AND window.rival < turn)"
    open_starts = f"coalesce(aggregate({lost}, starts, (mask, window) -> mask & ~shiftleft(1, window.i)), starts)"
    narrowed = join_summary(sampled, taken, length, "left").withColumn(
        "starts", F.expr(open_starts)
    )
    return narrowed.filter("starts != 0").drop("taken")


def _sample_free_runs(kinds: DataFrame, runs: DataFrame, seed: int) -> DataFrame:
    """The free runs of `n` rooms of each kind."""
    number = F.expr(f"(probe + pmod(xxhash64({seed}, demand), of_kind)) % of_kind")
    return (
        explode_range(kinds, "n", "probe")
        .withColumn("number", number)
        .join(runs, [*RUN_GROUP_KEY, "number"])
        .drop("number")
    )


def _candidate_windows(probed: DataFrame, held: DataFrame) -> DataFrame:
    """Windows of each demand that its first request could take and that do not overlap, with their earliest `rival`."""
    starts = "filter(sequence(run_first, run_last), i -> bit_get(starts, i) = 1)"
    candidates = f"""array_sort(transform({starts}, i -> struct(
        -{_CONFLICT_PRIORITY_SQL} AS preference, i, shiftleft(shiftleft(1, int(slots)) - 1, i) AS mask)))"""
    packed = f"""aggregate(
        filter({candidates}, window -> -window.preference > turn),
        struct(0 AS starts, 0 AS mask),
        (chosen, window) -> if(chosen.mask & window.mask != 0, chosen,
            struct(chosen.starts | shiftleft(1, window.i) AS starts, chosen.mask | window.mask AS mask))).starts"""
    # As a generator, the packing is not computed again for each slot.
    rooms = join_summary(probed, held, ROOM_DAY, "left").selectExpr(
        "*", f"explode(array({packed})) AS packed"
    )
    windows = expand_slots(rooms, "packed")
    return windows.selectExpr(
        "demand",
        *ROOM_DAY,
        "campus",
        "i",
        "int(i + slots - 1) AS j",
        f"{_CONFLICT_PRIORITY_SQL} AS rival",
    )


def _proposals(
    waiting: DataFrame, windows: DataFrame, sizes: DataFrame, seed: int
) -> DataFrame:
    """Give each demand's requests, earliest first, its free windows by lot and then those with the latest rivals."""
    requests = with_row_number(
        waiting, ["demand"], ["turn"], F.shiftright("turn", _BLOCK_SHIFT), shards=1
    )
    lotted = windows.selectExpr(
        "*",
        "-rival AS preference",
        f"xxhash64({seed}, demand, room, weekday, i) AS lot",
    )
    block = F.expr(
        f"shiftright(preference, {_BLOCK_SHIFT}) - if(rival = {_NO_CONFLICT_PRIORITY}L, pmod(lot, {NUMBERING_SHARDS}), 0)"
    )
    offers = with_adaptive_row_number(
        lotted, sizes, ["demand"], ["preference", "lot", "campus"], block, shards=1
    )
    return (
        requests.join(offers, ["demand", "number"])
        .filter("turn < rival")
        .select(*_RESERVATION_COLUMNS)
    )


def _resolve_claim_conflicts(claims: DataFrame) -> DataFrame:
    """The claims that are the earliest on each of their slots."""
    cells = claims.select(
        "request_id", "turn", *ROOM_DAY, slots.slot_range_mask("i", "j").alias("slots")
    )
    cells = expand_slots(cells)
    cell = [*ROOM_DAY, "i"]
    outbid = join_summary(
        cells, cells.groupBy(*cell).agg(F.min("turn").alias("first")), cell
    ).filter("turn != first")
    return claims.join(outbid, "request_id", "left_anti")


def _allocate_reservations(
    queue: DataFrame, market: RequestMatches, first_probes: int
) -> DataFrame:
    blank = (f"'' AS {name}" for name in (*ROOM_DAY, "campus"))
    holds = queue.selectExpr("request_id", "turn", *blank, "0 AS i", "0 AS j").limit(0)
    for seed in count():
        probes = min(first_probes * PROBE_GROWTH_FACTOR**seed, 2**62)
        waiting = queue.join(holds, "request_id", "left_anti")
        first = F.min(F.struct("turn", "request_id", "options")).alias("first")
        demands, most_options = materialise_with_metric(
            waiting.groupBy("demand")
            .agg(first, F.count("*").alias("waiting"))
            .select("demand", "first.*", "waiting"),
            F.expr("max(options / waiting)"),
        )
        if not most_options:
            return holds
        held = holds.groupBy(*ROOM_DAY).agg(
            F.collect_list(F.struct("turn", "i", "j")).alias("held")
        )
        sampled = materialise(_allocate_probes(demands, market, probes, seed))
        runs = apply_bloom_filter(market.runs, sampled, RUN_GROUP_KEY)
        kinds = _exclude_reserved_starts(
            sampled, apply_bloom_filter(runs, holds, ROOM_DAY).join(held, ROOM_DAY)
        )
        windows, n_windows = materialise_with_count(
            _candidate_windows(_sample_free_runs(kinds, runs, seed), held)
        )
        if n_windows:
            most_windows = (
                F.least("options", F.col("waiting") * float(probes))
                * slots.SLOTS_PER_DAY
            )
            proposals = _proposals(
                waiting, windows, demands.withColumn("size", most_windows), seed
            )
            holds = materialise(
                _resolve_claim_conflicts(holds.unionByName(materialise(proposals)))
            )
        elif most_options <= probes:
            return holds


def book_rooms(
    requests: DataFrame,
    schedule: DataFrame,
    rooms: DataFrame | None = None,
    first_probes: int = INITIAL_PROBES,
) -> DataFrame:
    """One row per distinct request with its `outcome` and, if that is "booked", its window.

    The other outcomes are "missing_semester", "invalid", "no_window", and "taken" if each of its windows overlaps one
    booked for an earlier request. Requests are in order of `received_at` and then id. Booked windows never overlap in
    a room of the same name.
    """
    market = _materialise_matches(match_requests(requests, schedule, rooms))
    queue = _build_request_queue(market)
    outcome = """CASE WHEN status != 'ok' THEN status WHEN options IS NULL THEN 'no_window'
                      WHEN room IS NULL THEN 'taken' ELSE 'booked' END AS outcome"""
    return (
        market.parsed.join(queue, "request_id", "left")
        .join(
            _allocate_reservations(queue, market, first_probes).drop("semester"),
            "request_id",
            "left",
        )
        .selectExpr(
            "request_id", "semester", outcome, "weekday", "room", "campus", "i", "j"
        )
    )
