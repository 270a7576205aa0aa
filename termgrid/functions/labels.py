"""Column expressions for timetable labels, including placeholder detection and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions import ColumnOrName, as_column
from termgrid.functions.text import extract_group, normalise_whitespace

# Placeholders in listings: `TBA` for a room or instructor, `Virtual...` for a room and `X ...` for an instructor.
TO_BE_ANNOUNCED = "TBA"
VIRTUAL_ROOM_PATTERN = r"(?i)\Avirtual"
PLACEHOLDER_INSTRUCTOR_PATTERN = r"\A[Xx] "


def is_physical_room(room: ColumnOrName = "room") -> Column:
    """Check that a room is neither virtual nor TBA. An empty name is accepted because the room finder lists it."""
    room = as_column(room)
    return (room != TO_BE_ANNOUNCED) & ~room.rlike(VIRTUAL_ROOM_PATTERN)


def is_named_physical_room(room: ColumnOrName = "room") -> Column:
    """Check that a room is physical and has a non-empty name, so its bookings all refer to the same location."""
    return is_physical_room(room) & (as_column(room) != "")


def extract_building(room: ColumnOrName = "room") -> Column:
    """Return the part of the room name before the last space, or the whole name if it has no space."""
    return F.regexp_replace(room, r" [^ ]*\z", "")


def shorten_room_name(room: ColumnOrName = "room") -> Column:
    """Extract the trailing room number (`Hall UA1350` becomes `UA1350`), falling back to the full name."""
    return F.coalesce(extract_group(room, r"(?U)\s(\S+[0-9])\z"), room)


def is_placeholder_instructor(instructor: ColumnOrName = "instructor") -> Column:
    instructor = as_column(instructor)
    return (instructor == TO_BE_ANNOUNCED) | instructor.rlike(
        PLACEHOLDER_INSTRUCTOR_PATTERN
    )


def is_named_instructor(instructor: ColumnOrName = "instructor") -> Column:
    return ~is_placeholder_instructor(instructor) & (as_column(instructor) != "")


def full_name(
    first_name: ColumnOrName = "firstname", last_name: ColumnOrName = "lastname"
) -> Column:
    """Concatenate a roster entry's first and last names in the format used by listings."""
    return F.concat(first_name, F.lit(" "), last_name)


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase a name, remove initials such as `J.` and collapse whitespace. Accents are preserved."""
    return normalise_whitespace(
        F.regexp_replace(F.lower(name), r"(?U)(?<!\S)\S\.(?!\S)", "")
    )


def is_lecture() -> Column:
    """Check whether a row's type is exactly `Lecture`. `Lecture & Lab` and other variants do not match."""
    return F.expr("schtype = 'Lecture'")


def is_full() -> Column:
    """Check whether a section has a positive capacity and no seats remaining."""
    return F.expr("actual >= capacity AND capacity > 0")
