"""Find rooms that are free for a given duration, at times that do not clash with given courses."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.functions.clock import INPUT_TIME_PATTERN, weekday_ordinal
from termgrid.functions.codes import parse_course_codes
from termgrid.functions.text import matches
from termgrid.operators.rooms import free_slots, room_days
from termgrid.operators.weeks import busy_weeks, expand_slots

WINDOW_COLUMNS = (
    "weekday",
    "room",
    "campus",
    "flex",
    "capacity",
    "i",
    "j",
    "start_time",
    "end_time",
)


@dataclass(frozen=True)
class RoomSearch:
    """Room search criteria. Filters that are None or empty are ignored.

    Attributes:
        semester: The term to search.
        hours: The required duration. It is rounded up to whole slots, or down with `truncate`.
        avoid: Courses to avoid clashing with: exact codes, or raw comma-separated input (`csci3030, phy1010`).
        room: A case-insensitive substring of the room name. Supports the SQL LIKE wildcards `%` and `_`.
        campus: A substring of the campus label, matched in the same way as `room`.
        weekdays: The allowed days as letters, such as `MWF`.
        min_flex: The minimum number of subjects that have used the room.
        min_capacity: The minimum number of seats.
        after: The earliest start, as `H:M`.
        before: The latest end, as `H:M`.
    """

    semester: str
    hours: float = 1.0
    avoid: str | Sequence[str] = ()
    room: str | None = None
    campus: str | None = None
    weekdays: str | None = None
    min_flex: int | None = None
    min_capacity: int | None = None
    after: str | None = None
    before: str | None = None
    truncate: bool = False

    def __post_init__(self) -> None:
        if not self.semester:
            raise ValueError("A term is required")
        if not math.isfinite(self.hours) or self.length < 1:
            raise ValueError(f"A duration of {self.hours} hours covers no slot")
        for bound in (self.after, self.before):
            if bound and not re.fullmatch(INPUT_TIME_PATTERN, bound):
                raise ValueError(f"{bound!r} is not a time like 9:30")

    @property
    def length(self) -> int:
        """The duration in slots."""
        fractional_slots = self.hours * 60 / slots.SLOT_MINUTES
        return (
            math.floor(fractional_slots)
            if self.truncate
            else math.ceil(fractional_slots)
        )


def window_order() -> list[Column | str]:
    """Return the sort keys for windows: weekday (Monday first), start slot, room and campus."""
    return [weekday_ordinal(), "i", "room", "campus"]


def _minute_of_day(time_str: str | None) -> Column:
    if not time_str:
        return F.lit(None).cast("int")
    hour, minute = time_str.split(":")
    return F.lit(60 * int(hour) + int(minute))


def suitable(days: DataFrame, search: RoomSearch) -> DataFrame:
    """Filter room-days by the search's room and weekday criteria."""
    for column, pattern in (("room", search.room), ("campus", search.campus)):
        if pattern:
            days = days.filter(matches(column, f"%{pattern}%"))
    for column, min_value in (
        ("flex", search.min_flex),
        ("capacity", search.min_capacity),
    ):
        if min_value is not None:
            days = days.filter(F.col(column) >= min_value)
    if search.weekdays:
        days = days.filter(F.col("weekday").isin(*search.weekdays.upper()))
    return days


def between(days: DataFrame, after: str | None, before: str | None) -> DataFrame:
    """Clear the slots outside the time bounds from the `free` bitmasks."""
    return days.withColumn(
        "free",
        slots.contained_slots_mask(
            _minute_of_day(after), _minute_of_day(before)
        ).bitwiseAND(F.col("free")),
    )


def avoiding(
    days: DataFrame, term_rows: DataFrame, courses: str | Sequence[str]
) -> DataFrame:
    """Clear the slots in which any section of `courses` meets, in any room, from one term's `free` bitmasks."""
    if not courses:
        return days
    codes = (
        parse_course_codes(F.lit(courses))
        if isinstance(courses, str)
        else F.lit(list(courses))
    )
    busy_masks = busy_weeks(
        term_rows.filter(F.array_contains(codes, F.col("code"))), []
    ).scalar()
    return days.withColumn(
        "free",
        slots.clear_slots(
            "free", F.coalesce(F.get(busy_masks, weekday_ordinal() - 1), F.lit(0))
        ),
    )


def label_windows(starts: DataFrame, length: Column) -> DataFrame:
    """Add the last slot `j`, `start_time` and `end_time` for windows of `length` slots starting at slot `i`."""
    end_exclusive = (F.col("i") + length).cast("int")
    return starts.withColumns(
        {
            "j": end_exclusive - 1,
            "start_time": slots.slot_start_label("i"),
            "end_time": slots.slot_start_label(end_exclusive),
        }
    )


def contiguous_windows(days: DataFrame, length: int) -> DataFrame:
    """Return one row per sliding window of `length` free slots in each room-day. Windows are not merged into runs."""
    slot_count = F.lit(min(length, slots.SLOTS_PER_DAY + 1))
    starts = expand_slots(
        days.withColumn("free", slots.window_starts("free", slot_count)), "free"
    )
    return label_windows(starts, slot_count)


def free_rooms(
    schedule: DataFrame,
    search: RoomSearch,
    rooms: DataFrame | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return all windows matching the search, sorted by weekday, start and room. An empty term yields no windows.

    If the precomputed `rooms` and `days` lookup tables are provided, only the requested term of the timetable is read.
    """
    return (
        room_days(schedule, search.semester, rooms, days)
        .transform(suitable, search)
        .transform(between, search.after, search.before)
        .transform(
            avoiding,
            schedule.filter(F.col("semester") == search.semester),
            search.avoid,
        )
        .transform(contiguous_windows, search.length)
        .select("semester", *WINDOW_COLUMNS)
        .orderBy(*window_order())
    )


def earliest_free_slots(
    schedule: DataFrame, semester: str, limit: int = 5000
) -> DataFrame:
    """Return a term's first `limit` free slots by weekday, time, room and campus, with their rank as `place`."""
    sort_keys = window_order()
    earliest_slots = (
        free_slots(room_days(schedule, semester)).orderBy(*sort_keys).limit(limit)
    )
    rank = F.row_number().over(Window.partitionBy("semester").orderBy(*sort_keys))
    return earliest_slots.select(
        rank.alias("place"),
        "semester",
        "weekday",
        "i",
        "room",
        "campus",
        "flex",
        "capacity",
    )
