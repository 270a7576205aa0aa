"""Batch processing of user-entered room availability requests.

Both tables can be large, and many requests have no room filter, so the job avoids a cross join of requests and rooms:

1. Group rooms into *zones*, so that each search pattern and each room maps to only a few zones (see `room_zones`).
2. Count each zone's free runs per *run group*: campus, flex band, capacity band, weekday and slot range.
3. Group requests with the same term, patterns and thresholds into a *scope*, and sum its matching run groups. A scope
   has at most 1,500 aggregate rows regardless of the number of rooms, and these give each request its exact total.
4. Join back to individual rooms only for requests within the reply limit, and only on runs known to contain a window.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.functions.clock import parse_minute_of_day
from termgrid.functions.codes import parse_course_codes
from termgrid.functions.text import (
    extract_int_group,
    is_null_or_empty,
    wildcard_to_regex,
)
from termgrid.operators import rooms as room_grid
from termgrid.operators.room_finder import WINDOW_COLUMNS, label_windows, window_order
from termgrid.operators.room_zones import Zones, room_zones
from termgrid.operators.skew import join_summary, tiled_join
from termgrid.operators.weeks import by_weekday, merge_week_masks, expand_slots
from termgrid.session import run_concurrently
from termgrid.sources.scratch import materialise, materialise_all
from termgrid.sources.tables import requested_terms_filter

MAX_REPLY_WINDOWS = 1000

# Accepted numeric formats: hours are digits with an optional decimal point, and counts are one to nine digits.
HOURS_PATTERN = r"\A *+(?=\.?[0-9])([0-9]*+)\.?([0-9]*+) *+\z"
COUNT_PATTERN = r"\A *([0-9]{1,9}) *\z"

SCOPE_KEY = ["semester", "room_pattern", "campus_pattern", "min_flex", "min_capacity"]
RUN_COLUMNS = ["weekday", "run_first", "run_last"]
RUN_GROUP_KEY = [
    "semester",
    "zone",
    "campus",
    "flex_band",
    "capacity_band",
    *RUN_COLUMNS,
]


class WeeklyOccupancy(NamedTuple):
    """The timetable aggregates needed to answer requests, small enough to store alongside the timetable.

    Attributes:
        rooms: One row per term and room, as returned by `room_weeks`.
        courses: Rows with the schema of `course_weeks`; a course may have several.
        terms: At least one row for each term in the timetable.
    """

    rooms: DataFrame
    courses: DataFrame
    terms: DataFrame


def duration_slots(hours: Column) -> dict[str, Column]:
    """Parse hours into `slots` (rounded up) and `slots_down` (rounded down), or null if invalid. Exact at any scale."""
    integer_part = F.concat(F.lit("0"), F.regexp_extract(hours, HOURS_PATTERN, 1))
    whole_hour_slots = F.try_multiply(
        F.when(hours.rlike(HOURS_PATTERN), integer_part).try_cast("bigint"), F.lit(2)
    )
    fractional_part = F.rtrim(F.regexp_extract(hours, HOURS_PATTERN, 2), F.lit("0"))
    floor_slots = whole_hour_slots + (fractional_part >= "5").cast("int")
    return {
        "slots": F.try_add(floor_slots, (~fractional_part.isin("", "5")).cast("int")),
        "slots_down": floor_slots,
    }


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add their `status` and parsed arguments, which are null unless the status is "ok".

    A null duration, flex or capacity defaults to 1. A null or empty time bound is treated as unbounded.
    """

    def default_to_one(name: str) -> Column:
        return F.coalesce(name, F.lit("1"))

    arguments = {
        **duration_slots(default_to_one("duration")),
        "min_flex": extract_int_group(default_to_one("flex"), COUNT_PATTERN),
        "min_capacity": extract_int_group(default_to_one("cap"), COUNT_PATTERN),
        "after_minute": parse_minute_of_day("after_time"),
        "before_minute": parse_minute_of_day("before_time"),
        "avoid_codes": parse_course_codes("avoid"),
    }
    is_valid = (
        F.expr("slots > 0 AND min_flex IS NOT NULL AND min_capacity IS NOT NULL")
        & (is_null_or_empty("after_time") | F.isnotnull("after_minute"))
        & (is_null_or_empty("before_time") | F.isnotnull("before_minute"))
    )
    status = (
        F.when(is_null_or_empty("semester"), "missing_semester")
        .when(is_valid, "ok")
        .otherwise("invalid")
    )
    parsed = (
        requests.dropDuplicates(["request_id"])
        .withColumns(arguments)
        .withColumn("status", status)
    )
    return parsed.withColumns(
        {name: F.expr(f"if(status = 'ok', {name}, NULL)") for name in arguments}
    )


def _zone_runs(
    zones: Zones,
    requests: DataFrame,
    occupancy: WeeklyOccupancy,
    rooms: DataFrame,
    days: DataFrame,
) -> DataFrame:
    """Return each zone's free runs in the requested terms, banded by the highest requested thresholds a room meets."""
    # Drop thresholds that no room meets, so the size of the collected sets is bounded by the maximum flex and capacity.
    thresholds = (
        requests.withColumn(
            "most",
            rooms.selectExpr(
                "struct(max(flex) AS flex, max(capacity) AS capacity)"
            ).scalar(),
        )
        .filter("min_flex <= most.flex AND min_capacity <= most.capacity")
        .selectExpr(
            "struct(collect_set(min_flex) AS flex, collect_set(min_capacity) AS capacity)"
        )
    )
    bands = {
        f"{name}_band": F.expr(
            f"array_max(filter(steps.{name}, step -> step <= {name}))"
        )
        for name in ("flex", "capacity")
    }
    requested_zones = (
        requests.select("semester", "room_pattern")
        .distinct()
        .join(room_grid.observed_terms(occupancy.terms), "semester", "left_semi")
        .join(zones.of_patterns, "room_pattern")
        .select("semester", "zone")
        .distinct()
    )
    room_terms = (
        join_summary(zones.of_rooms, requested_zones, "zone")
        .withColumn("steps", thresholds.scalar())
        .withColumns(bands)
    )
    weeks = materialise(
        room_terms.drop("steps").join(occupancy.rooms, ["semester", "room"], "left")
    )
    runs = room_grid.free_runs(room_grid.expand_bookable_days(weeks, days))
    return runs.withColumnsRenamed({"i": "run_first", "j": "run_last"}).select(
        *RUN_GROUP_KEY, "room", "flex", "capacity"
    )


def _match_run_groups(requests: DataFrame, zones: Zones, runs: DataFrame) -> DataFrame:
    """Join each scope to its matching run groups, with each group's room count in `rooms`."""
    scopes = (
        requests.select(*SCOPE_KEY)
        .distinct()
        .withColumn("campus_regex", wildcard_to_regex("campus_pattern"))
        .join(zones.of_patterns, "room_pattern")
    )
    return (
        tiled_join(
            *materialise_all(
                scopes, runs.groupBy(*RUN_GROUP_KEY).agg(F.count("*").alias("rooms"))
            ),
            ["semester", "zone"],
        )
        .filter(
            "flex_band >= min_flex AND capacity_band >= min_capacity AND rlike(lower(campus), campus_regex)"
        )
        .drop("campus_regex")
    )


def _expand_requested_days(requests: DataFrame, course_weeks: DataFrame) -> DataFrame:
    """Expand requests by allowed weekday, with a `starts` bitmask that respects time bounds and avoided courses."""
    avoided_weeks = (
        requests.select(
            "request_id", "semester", F.explode("avoid_codes").alias("code")
        )
        .transform(join_summary, course_weeks, ["semester", "code"])
        .groupBy("request_id")
        .agg(merge_week_masks())
    )
    allowed_mask = slots.contained_slots_mask(
        "after_minute", "before_minute"
    ).bitwiseAND(F.col("free"))
    return (
        by_weekday(requests.join(avoided_weeks, "request_id", "left"))
        .filter(
            is_null_or_empty("weekdays") | F.contains(F.upper("weekdays"), "weekday")
        )
        .withColumn("starts", allowed_mask)
        .withColumn("starts", slots.window_starts("starts", F.col("slots")))
        .filter("starts != 0")
        .select("request_id", *SCOPE_KEY, "weekday", "slots", "starts")
    )


def _match_free_runs(request_days: DataFrame, scope_runs: DataFrame) -> DataFrame:
    """Join each request to the runs that contain a matching window, with a bitmask of window `starts`."""
    valid_starts_mask = slots.slot_range_mask(
        "run_first", F.expr("run_last - slots + 1")
    )
    return (
        request_days.join(scope_runs, [*SCOPE_KEY, "weekday"])
        .withColumn("starts", valid_starts_mask.bitwiseAND(F.col("starts")))
        .filter("starts != 0")
    )


class RequestMatches(NamedTuple):
    """Requests matched to aggregated free runs, before the join to individual rooms.

    Attributes:
        parsed: The parsed, deduplicated requests.
        fitting: One row per valid request and matching run, with the window `starts` and the room count in `rooms`.
        kinds: The run groups that match each scope.
        runs: The room-level runs in each run group.
    """

    parsed: DataFrame
    fitting: DataFrame
    kinds: DataFrame
    runs: DataFrame


def match_requests(
    requests: DataFrame,
    schedule: DataFrame,
    rooms: DataFrame | None = None,
    days: DataFrame | None = None,
) -> RequestMatches:
    """Match requests to free runs. Pass the stored `rooms` and `days` lookups to read only the requested terms."""
    rooms = room_grid.room_profile(schedule) if rooms is None else rooms
    days = room_grid.observed_days(schedule) if days is None else days
    occupancy = WeeklyOccupancy(
        room_grid.room_weeks(schedule), room_grid.course_weeks(schedule), schedule
    )
    return match_weeks(requests, occupancy, rooms, days)


def match_weeks(
    requests: DataFrame, occupancy: WeeklyOccupancy, rooms: DataFrame, days: DataFrame
) -> RequestMatches:
    """Match requests using weekly occupancy instead of the timetable. Only the requested terms are read."""
    patterns = {
        f"{name}_pattern": F.expr(f"'%' || lower(coalesce({name}, '')) || '%'")
        for name in ("room", "campus")
    }
    parsed = parse_requests(requests).withColumns(patterns).drop("room", "campus")
    parsed, rooms, days = materialise_all(parsed, rooms, days)
    valid_requests = parsed.filter("status = 'ok'")
    is_requested = requested_terms_filter(valid_requests)
    occupancy = WeeklyOccupancy(*(table.filter(is_requested) for table in occupancy))

    def build_scope_runs() -> tuple[DataFrame, DataFrame, DataFrame]:
        zones = room_zones(valid_requests.select("room_pattern").distinct(), rooms)
        runs = _zone_runs(zones, valid_requests, occupancy, rooms, days)
        run_groups = _match_run_groups(valid_requests, zones, runs)
        return (
            materialise(
                run_groups.groupBy(*SCOPE_KEY, *RUN_COLUMNS).agg(
                    F.sum("rooms").alias("rooms")
                )
            ),
            run_groups,
            runs,
        )

    build_request_days = partial(
        materialise, _expand_requested_days(valid_requests, occupancy.courses)
    )
    request_days, (scope_runs, run_groups, runs) = run_concurrently(
        requests.sparkSession, build_request_days, build_scope_runs
    )
    return RequestMatches(
        parsed, _match_free_runs(request_days, scope_runs), run_groups, runs
    )


class RequestResults(NamedTuple):
    """The results for a batch of requests.

    Attributes:
        replies: One row per distinct request with its `status` and, if it is valid, its exact window count in `total`.
        offers: The matching rooms and days for requests with status "ok", with a bitmask of window `starts`.
    """

    replies: DataFrame
    offers: DataFrame


def answer_requests(
    requests: DataFrame,
    schedule: DataFrame,
    rooms: DataFrame | None = None,
    days: DataFrame | None = None,
    max_windows: int = MAX_REPLY_WINDOWS,
) -> RequestResults:
    """Return replies and offers for all requests. See `match_requests` for the `rooms` and `days` lookups."""
    return answer_matched(match_requests(requests, schedule, rooms, days), max_windows)


def answer_matched(
    matches: RequestMatches, max_windows: int = MAX_REPLY_WINDOWS
) -> RequestResults:
    """Build replies and offers. A request that exceeds `max_windows` gets only its total and the status "too_many"."""
    window_counts = matches.fitting.groupBy("request_id").agg(
        F.expr("sum(rooms * bit_count(starts)) AS total")
    )
    replies = materialise(
        matches.parsed.join(window_counts, "request_id", "left").selectExpr(
            "request_id",
            "semester",
            f"if(total > {max_windows}, 'too_many', status) AS status",
            "if(status = 'ok', coalesce(total, 0), NULL) AS total",
        )
    )
    ok_matches = matches.fitting.join(
        replies.filter("status = 'ok'"), "request_id", "left_semi"
    ).drop("rooms")
    return RequestResults(
        replies,
        ok_matches.join(matches.kinds, [*SCOPE_KEY, *RUN_COLUMNS]).join(
            matches.runs, RUN_GROUP_KEY
        ),
    )


def _explode_windows(results: RequestResults) -> DataFrame:
    return label_windows(expand_slots(results.offers, "starts"), F.col("slots"))


def request_windows(results: RequestResults) -> DataFrame:
    """Return one row per window of each "ok" request, ranked in `place` by weekday, start, room and campus."""
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy(*window_order())
    )
    return _explode_windows(results).select(
        "request_id", row_number.alias("place"), *WINDOW_COLUMNS
    )


def replies_with_windows(results: RequestResults) -> DataFrame:
    """Return the replies with a sorted `windows` array, which is null unless the status is "ok"."""
    entry = F.struct(F.col("place"), F.struct(*WINDOW_COLUMNS).alias("window"))
    window_arrays = (
        request_windows(results)
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return results.replies.join(window_arrays, "request_id", "left").selectExpr(
        *results.replies.columns,
        "if(status = 'ok', coalesce(entries.window, array()), NULL) AS windows",
    )


def replies_with_first_window(results: RequestResults) -> DataFrame:
    """Return each reply with its earliest window. The window columns are null if the request has no offers."""
    earliest_offers = (
        results.offers.withColumn("i", slots.first_slot("starts"))
        .groupBy("request_id")
        .agg(F.min(F.struct(*window_order(), "weekday")).alias("offer"))
    )
    start_time = slots.slot_start_label("offer.i").alias("start_time")
    joined = results.replies.join(earliest_offers, "request_id", "left")
    return joined.select(
        "request_id",
        "status",
        "total",
        "offer.weekday",
        start_time,
        "offer.room",
        "offer.campus",
    )
