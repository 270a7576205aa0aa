"""Queries for room availability, utilisation and user requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termgrid.functions.slots import SLOT_MINUTES
from termgrid.jobs import ingest, replies
from termgrid.operators import room_finder, room_planning, room_requests, rooms
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule

# A 90-minute seminar during office hours, in a general classroom with at least 40 seats, avoiding clashes with two courses.
SEMINAR = room_finder.RoomSearch(
    semester="201609",
    hours=1.5,
    avoid=("CSCI 3030U", "CHEM 1010U"),
    min_flex=3,
    min_capacity=40,
    after="9:00",
    before="18:00",
)


def free_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all available rooms and time windows that match the `SEMINAR` search."""
    return room_finder.free_rooms(load_schedule(spark, data_dir), SEMINAR)


def room_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookable room with its subject count and largest section size."""
    return rooms.room_profile(load_schedule(spark, data_dir))


def slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each timetable row into the half-hour slots that it overlaps."""
    return rooms.occupancy(load_schedule(spark, data_dir))


def room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of term, room, day and slot, with its occupant or marked as free."""
    return rooms.availability(load_schedule(spark, data_dir))


def free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free slots in every term, with each room's `flex` and `capacity`."""
    return rooms.free_slots(rooms.room_days(load_schedule(spark, data_dir))).select(
        "semester", "room", "campus", "flex", "capacity", "weekday", "i"
    )


def earliest_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 earliest free slots of autumn 2016."""
    return room_finder.earliest_free_slots(
        load_schedule(spark, data_dir), "201609", limit=5000
    )


def free_room_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal runs of consecutive free slots per room, day and term."""
    runs = rooms.free_runs(rooms.room_days(load_schedule(spark, data_dir)))
    duration_expr = f"(j - i + 1) * {SLOT_MINUTES} AS minutes"
    return runs.selectExpr(
        "semester", "room", "campus", "weekday", "i", "j", duration_expr
    )


def free_rooms_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's free slots for one week of October 2021. One-off bookings block only their own dates."""
    return rooms.free_slots_by_date(
        load_schedule(spark, data_dir), "202109", date(2021, 10, 18), date(2021, 10, 22)
    )


def room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilisation of the bookable week per room and term."""
    return rooms.utilisation(load_schedule(spark, data_dir))


def peak_room_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peak concurrent room usage, and when it occurs, per campus, weekday and term."""
    return room_planning.peak_room_demand(load_schedule(spark, data_dir))


def larger_room_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each meeting of a full section, find the smallest free room with more capacity in the same building."""
    return room_planning.larger_room_options(load_schedule(spark, data_dir))


def parse_room_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user request into its status, slot counts, constraints and course codes."""
    constraint_cols = ("min_flex", "min_capacity", "after_minute", "before_minute")
    parsed = room_requests.parse_requests(load(spark, data_dir, "room_requests"))
    return parsed.select(
        "request_id", "status", "slots", "slots_down", *constraint_cols, "avoid_codes"
    )


def room_request_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON response to each free-room request, and return its status and number of matching time windows."""
    requests = load(spark, data_dir, "room_requests")
    schedule = load_schedule(spark, data_dir)
    responses = replies.reply_to_room_requests(
        requests, schedule, new_folder(spark, "replies")
    )
    return responses.select("request_id", "status", "total")


def room_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching time windows for each request, in order."""
    requests = load(spark, data_dir, "room_requests")
    schedule = load_schedule(spark, data_dir)
    return room_requests.request_windows(
        room_requests.answer_requests(requests, schedule)
    )


def book_room_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rooms for competing requests on a first-come, first-served basis, without double-booking."""
    requests = load(spark, data_dir, "room_requests")
    schedule = load_schedule(spark, data_dir)
    return replies.write_bookings(requests, schedule, new_folder(spark, "bookings"))


def room_inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the timetable against the room inventory for unlisted or unused rooms, capacity mismatches and overcrowding."""
    return room_planning.inventory_audit(
        load_schedule(spark, data_dir), load(spark, data_dir, "room_inventory")
    )


def serve_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a timetable snapshot for all campuses, excluding rooms matching `61%`, then serve all requests from it."""
    store_dir = new_folder(spark, "store")
    ingest.publish_timetable(
        load_schedule(spark, data_dir),
        store_dir,
        rooms.RoomChoice("Campus", exclude=["61%"]),
    )
    requests = (
        load(spark, data_dir, name) for name in ("room_requests", "search_requests")
    )
    return replies.reply_from_snapshot(
        store_dir, *requests, new_folder(spark, "replies")
    )
