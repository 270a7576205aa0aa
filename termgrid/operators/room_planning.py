"""Capacity planning for physical rooms at minute granularity: peak usage and larger rooms for full sections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.labels import extract_building, is_full, is_named_physical_room
from termgrid.operators.intervals import (
    INTERVAL_COLUMNS,
    compute_concurrency,
    anti_join_overlaps,
    filter_valid_times,
)
from termgrid.operators.skew import tiled_join
from termgrid.sources.scratch import materialise

ROOM_DAY = ["semester", "weekday", "room"]


def room_sizes(schedule: DataFrame) -> DataFrame:
    """Infer each physical room's `size` as the maximum capacity of any section held there, across all campuses."""
    return (
        schedule.filter(is_named_physical_room())
        .groupBy("room")
        .agg(F.max("capacity").alias("size"))
    )


def room_bookings(schedule: DataFrame) -> DataFrame:
    """Return the distinct booked intervals of each physical room."""
    return (
        filter_valid_times(schedule.filter(is_named_physical_room()))
        .select(*ROOM_DAY, *INTERVAL_COLUMNS)
        .distinct()
    )


def peak_room_demand(schedule: DataFrame) -> DataFrame:
    """Return peak concurrent room usage per term, campus and weekday, with its first start and total minutes."""
    campus_day_keys = ["semester", "campus", "weekday"]
    meetings = filter_valid_times(
        schedule.filter(is_named_physical_room() & F.isnotnull("campus"))
    )
    return (
        compute_concurrency(meetings, campus_day_keys, "room")
        .withColumn("peak_rooms", F.max("n").over(Window.partitionBy(*campus_day_keys)))
        .filter("n = peak_rooms")
        .groupBy(*campus_day_keys, "peak_rooms")
        .agg(
            F.min("start_minute").alias("first_peak_minute"),
            F.expr("int(sum(end_minute - start_minute)) AS peak_minutes"),
        )
    )


def larger_room_options(schedule: DataFrame) -> DataFrame:
    """For each meeting of a full section, find the smallest larger room in the same building that is free at that time.

    Free rooms are looked up once per building and distinct time, not per meeting, and deduplicated to one room per size.
    """
    meeting_keys = ["semester", "crn", "room", "weekday", *INTERVAL_COLUMNS]
    building_time_keys = ["building", "semester", "weekday", *INTERVAL_COLUMNS]
    rooms = materialise(room_sizes(schedule).withColumn("building", extract_building()))
    full_meetings = materialise(
        filter_valid_times(schedule.filter(is_full()))
        .select(*meeting_keys)
        .distinct()
        .join(rooms, "room")
    )

    building_times = full_meetings.groupBy(*building_time_keys).agg(
        F.min("size").alias("smallest")
    )
    larger_rooms = tiled_join(building_times, rooms, ["building"]).filter(
        "size > smallest"
    )
    options = (
        anti_join_overlaps(larger_rooms, room_bookings(schedule), ROOM_DAY)
        .groupBy(*building_time_keys, "size")
        .agg(F.min("room").alias("room"))
        .groupBy(*building_time_keys)
        .agg(F.collect_list(F.struct("size", "room")).alias("options"))
    )
    return (
        full_meetings.join(options, building_time_keys, "left")
        .withColumn(
            "best", F.expr("array_min(filter(options, option -> option.size > size))")
        )
        .selectExpr(*meeting_keys, "best.room AS new_room", "best.size AS new_size")
    )


def inventory_audit(schedule: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile the timetable with the room inventory, marking each room as "used", "unused" or "unlisted".

    `inferred_seats` is the size that the room finder would assume. Of a room's `n_sections`, `oversold` counts those
    whose capacity exceeds `seats` and `overcrowded` those whose enrolment does. `seat_fill` is the mean seat utilisation.
    """
    section_counts = (
        schedule.filter(is_named_physical_room())
        .groupBy("room", "semester", "crn")
        .agg(F.max("capacity").alias("capacity"), F.max("actual").alias("actual"))
        .groupBy("room", "capacity", "actual")
        .agg(F.count("*").alias("n"))
    )

    def count_exceeding_seats(column: str) -> Column:
        return F.expr(f"if(seats IS NULL, NULL, sum(if({column} > seats, n, 0)))")

    status_sql = "CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'unused' ELSE 'used' END AS status"
    return (
        inventory.selectExpr("room", "seats", "true AS is_listed")
        .join(section_counts, "room", "full")
        .groupBy("room", F.expr(status_sql), "seats")
        .agg(
            F.max("capacity").alias("inferred_seats"),
            F.expr("coalesce(sum(n), 0) AS n_sections"),
            count_exceeding_seats("capacity").alias("oversold"),
            count_exceeding_seats("actual").alias("overcrowded"),
            F.expr(
                "if(seats > 0, sum(n * actual) / (seats * sum(n)), NULL) AS seat_fill"
            ),
        )
    )
