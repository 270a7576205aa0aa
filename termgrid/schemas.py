"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Class schedule: one row per section, meeting pattern, instructor and weekday, with no primary key.
# Seat counts are section-level values repeated on each row, so summing them directly over-counts.
SCHEDULE = _build_schema(
    semester=_TEXT,
    title=_TEXT,
    crn=_TEXT,
    code=_TEXT,
    levels=_TEXT,
    credits=_DOUBLE,
    campus=_TEXT,
    section=_INT,
    capacity=_INT,
    actual=_INT,
    starthour=_INT,
    startmin=_INT,
    endhour=_INT,
    endmin=_INT,
    weekday=_TEXT,
    room=_TEXT,
    datestart=_TEXT,
    dateend=_TEXT,
    schtype=_TEXT,
    instructor=_TEXT,
    prereq=_TEXT,
    coreq=_TEXT,
)

# Raw HTML listings. Pages from one crawl of a term share `fetched_at`; rows with the same `page_id` are duplicates.
PAGES = _build_schema(
    page_id=_LONG, semester=_TEXT, fetched_at=_INSTANT, landed_at=_INSTANT, html=_TEXT
)

# Seat counts polled during registration; rows with the same `poll_id` are duplicates.
POLLS = _build_schema(
    poll_id=_LONG,
    semester=_TEXT,
    crn=_TEXT,
    code=_TEXT,
    polled_at=_INSTANT,
    landed_at=_INSTANT,
    capacity=_INT,
    actual=_INT,
    remaining=_INT,
)

# Room availability requests and keyword searches, stored as raw user input.
ROOM_REQUESTS = _build_schema(
    request_id=_LONG,
    received_at=_INSTANT,
    semester=_TEXT,
    avoid=_TEXT,
    room=_TEXT,
    campus=_TEXT,
    weekdays=_TEXT,
    duration=_TEXT,
    flex=_TEXT,
    cap=_TEXT,
    after_time=_TEXT,
    before_time=_TEXT,
)
SEARCH_REQUESTS = _build_schema(
    request_id=_LONG, received_at=_INSTANT, semester=_TEXT, keywords=_TEXT
)

# Teaching staff roster, keyed by (lastname, firstname), and the raw CSV uploads that update it.
ROSTER = _build_schema(
    lastname=_TEXT, firstname=_TEXT, category=_TEXT, email=_TEXT, faculty=_TEXT
)
ROSTER_UPLOADS = _build_schema(upload_id=_LONG, uploaded_at=_INSTANT, csv_text=_TEXT)

# Manually maintained reference tables that parameterise the reports.
STAFF_PATTERNS = _build_schema(subject=_TEXT, staff_list=_TEXT, name_pattern=_TEXT)
ENTRY_COURSES = _build_schema(subject=_TEXT, code=_TEXT)
ACADEMIC_YEARS = _build_schema(semester=_TEXT, academic_year=_TEXT)

# Room inventory from the estates office, one row per room. `seats` is null if the room has not been surveyed.
ROOM_INVENTORY = _build_schema(
    room=_TEXT, building=_TEXT, seats=_INT, equipment=ArrayType(_TEXT)
)

TABLES = {
    "class_schedule": SCHEDULE,
    "listing_pages": PAGES,
    "seat_polls": POLLS,
    "room_requests": ROOM_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "staff_roster": ROSTER,
    "roster_uploads": ROSTER_UPLOADS,
    "staff_patterns": STAFF_PATTERNS,
    "entry_courses": ENTRY_COURSES,
    "academic_years": ACADEMIC_YEARS,
    "room_inventory": ROOM_INVENTORY,
}
