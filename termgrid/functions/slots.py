"""Bitmask operations on the bookable day: 24 half-hour slots from 08:00 to 20:00.

A set of slots is an integer bitmask with bit `i` set for slot `i`. Masks are partially aggregated with `bit_or` before
a shuffle, so each room-day reduces to one integer regardless of its meeting count. This also avoids a range join
against a slot table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions import ColumnOrName, as_column
from termgrid.functions.clock import end_minute, start_minute

OPENING_MINUTE = 480
SLOT_MINUTES = 30
SLOTS_PER_DAY = 24
LAST_SLOT = SLOTS_PER_DAY - 1
FULL_DAY_MASK = (1 << SLOTS_PER_DAY) - 1


def all_slots() -> Column:
    return F.sequence(F.lit(0), F.lit(LAST_SLOT))


def _single_slot_mask(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), slot.cast("int"))


def slot_range_mask(start_slot: ColumnOrName, end_slot: ColumnOrName) -> Column:
    """Return the mask for `start_slot` to `end_slot` inclusive, clamped to the bookable day.

    The mask is empty if `start_slot > end_slot`. A null bound is treated as unbounded.
    """
    low = F.greatest(start_slot, F.lit(0))
    high = F.least(end_slot, F.lit(LAST_SLOT))
    return F.when(
        low <= high, _single_slot_mask(high + 1) - _single_slot_mask(low)
    ).otherwise(0)


def _minute_to_slot_position(minute: ColumnOrName) -> Column:
    return (as_column(minute) - OPENING_MINUTE) / SLOT_MINUTES


def overlapping_slots_mask(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the mask of slots that end after minute `start` and start before minute `end`, or 0 if either is null."""
    overlap_mask = slot_range_mask(
        F.floor(_minute_to_slot_position(start)),
        F.ceil(_minute_to_slot_position(end)) - 1,
    )
    return F.when(F.isnotnull(start) & F.isnotnull(end), overlap_mask).otherwise(0)


def occupied_slots_mask() -> Column:
    """Return the mask of slots occupied by a timetable row."""
    return overlapping_slots_mask(start_minute(), end_minute())


def contained_slots_mask(
    after_minute: ColumnOrName, before_minute: ColumnOrName
) -> Column:
    """Return the mask of slots fully contained between two minutes of the day. A null bound is treated as unbounded."""
    return slot_range_mask(
        F.ceil(_minute_to_slot_position(after_minute)),
        F.floor(_minute_to_slot_position(before_minute)) - 1,
    )


def clear_slots(mask: ColumnOrName, bits_to_clear: ColumnOrName) -> Column:
    return as_column(mask).bitwiseAND(F.bitwise_not(bits_to_clear))


def has_slot(mask: ColumnOrName, slot: ColumnOrName) -> Column:
    return F.bit_get(mask, slot) == 1


def mask_to_slots(mask: ColumnOrName) -> Column:
    """Convert a mask to an array of slot indices in ascending order."""
    return F.filter(all_slots(), lambda slot: has_slot(mask, slot))


def first_slot(mask: ColumnOrName) -> Column:
    """Return the earliest slot of a non-empty mask by counting trailing zeros, the bits that subtracting one sets."""
    return F.bit_count(clear_slots(as_column(mask) - 1, mask))


def shift_earlier(mask: ColumnOrName, num_slots: Column) -> Column:
    return F.call_function("shiftright", as_column(mask), num_slots.cast("int"))


def window_starts(mask: ColumnOrName, length: Column) -> Column:
    """Return the mask of slots that start a window of `length` consecutive slots in `mask`."""
    offsets = F.sequence(F.lit(0), F.least(length - 1, F.lit(SLOTS_PER_DAY)))
    return F.aggregate(
        offsets, mask, lambda acc, offset: acc.bitwiseAND(shift_earlier(mask, offset))
    )


def run_starts(mask: ColumnOrName) -> Column:
    """Return the mask of slots that start a run of consecutive slots."""
    return clear_slots(mask, F.shiftleft(mask, 1))


def run_length(mask: ColumnOrName, start_slot: ColumnOrName) -> Column:
    """Count the consecutive slots set in `mask`, starting at `start_slot`.

    These are the trailing ones of the shifted mask, which are exactly the bits cleared by adding one.
    """
    shifted_mask = shift_earlier(mask, as_column(start_slot))
    return F.bit_count(clear_slots(shifted_mask, shifted_mask + 1))


def slot_start_label(slot: ColumnOrName) -> Column:
    """Format a slot's start time as `HH:MM`. Slot 24 maps to closing time, so `slot + 1` gives a slot's end time."""
    minutes = range(
        OPENING_MINUTE, OPENING_MINUTE + SLOT_MINUTES * SLOTS_PER_DAY + 1, SLOT_MINUTES
    )
    labels = ",".join(f"{minute // 60:02}:{minute % 60:02}" for minute in minutes)
    return F.get(F.split(F.lit(labels), ","), as_column(slot))
