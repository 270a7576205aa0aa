"""Bookable rooms and their occupancy and availability.

The grain is the room-day: one row per term, room and weekday, with a slot bitmask (see `functions.slots`).
Rows are only exploded to individual slots after the last shuffle.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.functions.clock import WEEKDAY_CODES, WORKING_DAYS, parse_listing_date
from termgrid.functions.labels import is_physical_room, shorten_room_name
from termgrid.functions.terms import MAX_TERMS
from termgrid.functions.text import matches
from termgrid.operators.skew import repartition_by_keys
from termgrid.operators.weeks import busy_weeks, by_weekday, expand_slots

MAIN_CAMPUS = "north"


class RoomChoice(NamedTuple):
    """Filter for bookable rooms: the campus label contains `campus` and the name matches no pattern in `exclude`."""

    campus: str = MAIN_CAMPUS
    exclude: Sequence[str] = ()


def slot_table(spark: SparkSession) -> DataFrame:
    """Return one row per slot of the day, with its index `i` and its start and end times."""
    start = f"({slots.OPENING_MINUTE} + {slots.SLOT_MINUTES} * id)"
    end = f"({start} + {slots.SLOT_MINUTES})"
    return spark.range(slots.SLOTS_PER_DAY, numPartitions=1).selectExpr(
        "int(id) AS i",
        f"int({start} div 60) AS starthour",
        f"int({start} % 60) AS startmin",
        f"int({end} div 60) AS endhour",
        f"int({end} % 60) AS endmin",
    )


def physical_rooms(
    schedule: DataFrame, campus: str = MAIN_CAMPUS, exclude: Iterable[str] = ()
) -> DataFrame:
    """Filter to physical rooms whose campus label contains `campus` and whose name matches no `exclude` pattern."""
    filtered = schedule.filter(is_physical_room() & matches("campus", f"%{campus}%"))
    for pattern in exclude:
        filtered = filtered.filter(~matches("room", pattern))
    return filtered


def room_profile(
    schedule: DataFrame, campus: str = MAIN_CAMPUS, exclude: Iterable[str] = ()
) -> DataFrame:
    """Return one row per bookable room and campus label, with attributes inferred from usage across all terms.

    Listings have no room metadata. `capacity` is the largest section ever held in the room. `flex` counts the distinct
    four-character code prefixes that used it, which distinguishes general classrooms from single-department labs.
    """
    return (
        physical_rooms(schedule, campus, exclude)
        .groupBy("room", "campus")
        .agg(
            F.countDistinct(F.substring("code", 1, 4)).alias("flex"),
            F.max("capacity").alias("capacity"),
        )
        .withColumn("room_short", shorten_room_name())
    )


def room_use(schedule: DataFrame) -> DataFrame:
    """Build a small per-term summary that preserves the timetable's `room_profile`, `observed_days` and `observed_terms`.

    The result can be unioned with more timetable rows and re-aggregated.
    """
    usage_keys = ["semester", "room", "campus", "code"]
    day_keys = ["semester", "weekday"]
    with_prefixes = schedule.withColumn("code", F.substring("code", 1, 4))
    return with_prefixes.groupingSets(
        [usage_keys, day_keys], *usage_keys, "weekday"
    ).agg(F.max("capacity").alias("capacity"))


def observed_terms(schedule: DataFrame) -> DataFrame:
    return schedule.select("semester").distinct()


def observed_days(schedule: DataFrame) -> DataFrame:
    """Return the bookable days: those from Monday to Friday with a class in any term."""
    return (
        schedule.select("weekday")
        .filter(F.col("weekday").isin(*WORKING_DAYS))
        .distinct()
    )


def day_list(days: DataFrame) -> Column:
    """Collect `observed_days` (at most five) into an array, as a scalar subquery evaluated once per query."""
    return days.agg(F.collect_set("weekday")).scalar()


def cross_join_terms(rooms: DataFrame, terms: DataFrame) -> DataFrame:
    """Cross join rooms with the distinct `terms`. The query fails if they exceed the calendar limit, `MAX_TERMS`."""
    term_list = F.collect_list("semester")
    validated_terms = F.when(F.size(term_list) <= MAX_TERMS, term_list).otherwise(
        F.raise_error("Too many terms to be YYYYMM values")
    )
    with_terms = rooms.withColumn(
        "semester", terms.limit(MAX_TERMS + 1).agg(validated_terms).scalar()
    )
    return with_terms.withColumn("semester", F.explode("semester"))


def room_weeks(schedule: DataFrame) -> DataFrame:
    """Return `week` occupancy masks per term and physical room used. A booking blocks that room name on every campus."""
    return busy_weeks(schedule.filter(is_physical_room()), ["semester", "room"])


def course_weeks(schedule: DataFrame) -> DataFrame:
    """Return `week` occupancy masks per term and course, combined across all sections."""
    return busy_weeks(schedule, ["semester", "code"])


def with_weeks(room_terms: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left join the `week` occupancy masks to room-term rows."""
    return room_terms.join(room_weeks(schedule), ["semester", "room"], "left")


def expand_bookable_days(room_weeks: DataFrame, days: DataFrame) -> DataFrame:
    return by_weekday(room_weeks).filter(
        F.array_contains(day_list(days), F.col("weekday"))
    )


def free_days(room_terms: DataFrame, schedule: DataFrame, days: DataFrame) -> DataFrame:
    """Expand room-term rows to room-days."""
    return expand_bookable_days(with_weeks(room_terms, schedule), days)


def room_days(
    schedule: DataFrame,
    semester: str | None = None,
    rooms: DataFrame | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return every room-day for one term or all terms, with the room's profile and its `free` slot bitmask.

    Rooms and days come from all terms. Pass the stored `rooms` and `days` lookups to read only the requested term.
    """
    rooms = room_profile(schedule) if rooms is None else rooms
    days = observed_days(schedule) if days is None else days
    term_schedule = (
        schedule if semester is None else schedule.filter(F.col("semester") == semester)
    )
    return free_days(
        cross_join_terms(
            repartition_by_keys(rooms, "room"), observed_terms(term_schedule)
        ),
        term_schedule,
        days,
    )


def occupancy_masks(schedule: DataFrame) -> DataFrame:
    """Return `occupancy` as bitmasks, before it is exploded to one row per slot."""
    return schedule.select(
        "code",
        "room",
        "weekday",
        slots.occupied_slots_mask().alias("slots"),
        "semester",
    )


def occupancy(schedule: DataFrame) -> DataFrame:
    """Return one row per timetable row and occupied slot, for all rooms and weekdays. Duplicates are preserved."""
    return expand_slots(occupancy_masks(schedule))


def busy_masks(schedule: DataFrame, rooms: DataFrame, days: DataFrame) -> DataFrame:
    """Return the occupancy mask of each timetable row in a bookable room on a bookable day, once per campus label."""
    bookable = schedule.filter(
        is_physical_room() & F.array_contains(day_list(days), F.col("weekday"))
    )
    return occupancy_masks(bookable).join(rooms.select("room", "campus"), "room")


def free_masks(room_days_df: DataFrame) -> DataFrame:
    """Return the free slots of each room-day with the same columns as `busy_masks` and a null `code`."""
    return room_days_df.selectExpr(
        "semester", "room", "campus", "weekday", "free AS slots", "string(NULL) AS code"
    )


def availability_masks(
    schedule: DataFrame,
    rooms: DataFrame,
    days: DataFrame,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return `availability` as slot bitmasks for `terms`, which defaults to the terms in the timetable."""
    room_terms = cross_join_terms(
        repartition_by_keys(rooms, "room"),
        observed_terms(schedule) if terms is None else terms,
    )
    return free_masks(free_days(room_terms, schedule, days)).unionByName(
        busy_masks(schedule, rooms, days)
    )


def availability(schedule: DataFrame) -> DataFrame:
    """Return every term, room, day and slot: one row per booking with its `code`, or one with a null `code` if free."""
    return expand_slots(
        availability_masks(schedule, room_profile(schedule), observed_days(schedule))
    )


def free_slots(room_days_df: DataFrame) -> DataFrame:
    """Return one row per free slot `i` of each room-day."""
    return expand_slots(room_days_df, "free")


def free_runs(room_days_df: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive free slots in each room-day, from `i` to `j` inclusive."""
    run_starts = expand_slots(
        room_days_df.withColumn("slots", slots.run_starts("free"))
    )
    return run_starts.withColumn(
        "j", F.col("i") + slots.run_length("free", "i") - 1
    ).drop("free")


def utilisation(schedule: DataFrame) -> DataFrame:
    """Return the weekly `busy_slots` count and the fraction of bookable slots occupied, per term and room."""
    room_terms = cross_join_terms(
        room_profile(schedule).select("room", "campus"), observed_terms(schedule)
    )
    busy_slots = " + ".join(
        f"bit_count(week[{day}])" for day in range(len(WORKING_DAYS))
    )
    bookable_slots = F.size(day_list(observed_days(schedule))) * slots.SLOTS_PER_DAY
    return (
        with_weeks(room_terms, schedule)
        .selectExpr(
            "semester", "room", "campus", f"coalesce({busy_slots}, 0L) AS busy_slots"
        )
        .withColumn("utilisation", F.try_divide("busy_slots", bookable_slots))
    )


def free_slots_by_date(
    schedule: DataFrame, semester: str, start_date: date, end_date: date
) -> DataFrame:
    """Return the `free_slots` of each room on each `class_date` from `start_date` to `end_date` inclusive.

    In the weekly grid, a one-off booking blocks its slot all term; here a booking only applies within its date range.
    If either of its dates cannot be parsed, it applies throughout, so an occupied room is never reported as free.
    """
    if end_date < start_date:
        raise ValueError("The last date is before the first")
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "class_date"
    )
    booking_start = parse_listing_date("datestart")
    booking_end = parse_listing_date("dateend")
    daily_occupancy = (
        schedule.filter((F.col("semester") == semester) & is_physical_room())
        .select(
            "room",
            "weekday",
            slots.occupied_slots_mask().alias("taken"),
            booking_start.alias("starts"),
            booking_end.alias("ends"),
        )
        .select("*", dates)
        .filter(
            F.get(F.lit(list(WEEKDAY_CODES)), F.weekday("class_date"))
            == F.col("weekday")
        )
        .filter("starts IS NULL OR ends IS NULL OR class_date BETWEEN starts AND ends")
        .groupBy("room", "class_date")
        .agg(F.bit_or("taken").alias("taken"))
    )
    return (
        room_profile(schedule)
        .select("room", "campus", dates)
        .join(daily_occupancy, ["room", "class_date"], "left")
        .select(
            "room",
            "campus",
            "class_date",
            slots.mask_to_slots(F.expr("~coalesce(taken, 0)")).alias("free_slots"),
        )
    )
