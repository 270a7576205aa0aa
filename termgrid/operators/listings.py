"""Parse HTML listing pages into timetable rows.

    pages -> page_sections -> parse_sections -> meetings -> build_timetable_rows
                                             -> rejects

Only the first step runs Python. A section may inherit its header or seats from earlier sections on its page, which
needs one window partition per page. A page arrives as a single value, so a partition is never larger than an input row.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from termgrid import schemas
from termgrid.functions.clock import parse_meeting_times
from termgrid.functions.text import (
    extract_group,
    extract_int_group,
    normalise_whitespace,
    strip,
)
from termgrid.operators.skew import broadcast_if_small
from termgrid.session import pickle_by_value
from termgrid.sources.listing_html import NO_LISTING, SECTION_TYPE, split_pages

# Listing text formats: the header `title - crn - code - section`, lines of the detail row, requisite notes and their
# course code replacements, table captions, and role markers such as `(P)` after an instructor.
HEADER_PATTERN = r"(?U)\A([^\n]*) - ([0-9]+) - (\S+ [0-9]+[A-Z]) - ([0-9]+)"
CAMPUS_PREFIX = "UNI - "
CREDITS_PATTERN = r"(?U)\s([0-9]\.[0-9]+)"
LEVELS_PATTERN = r"Levels: ([^\n]*)"
PREREQUISITE_SYNTAX = {
    "marker": "** PRERQ:",
    "course": r"(?U)(\S{4})\s+([0-9]{4})[^()]*",
    "rewritten": '"$1 $2U"',
}
COREQUISITE_SYNTAX = {
    "marker": "** COREQ:",
    "course": r"(?sU)(\S{4})\s+([0-9]{4}).*",
    "rewritten": "$1 $2U",
}
SEATS_CAPTION = "Registration"
MEETINGS_CAPTION = "Scheduled"
SEAT_CELLS = ("capacity", "actual", "remaining")
MEETING_CELLS = ("week", "time", "days", "room", "dates", "schtype", "staff")
ROLE_MARKER_PATTERN = r"(?U)\(\s*\S+\s*\)"
INTEGER_PATTERN = r"\A([+-]?[0-9]+)\z"

PAGE_COLUMNS = ("page_id", "semester", "fetched_at")


def get_latest_crawls(pages: DataFrame) -> DataFrame:
    """Return the pages from the latest crawl of each term."""
    latest_crawls = pages.groupBy("semester").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return pages.join(
        broadcast_if_small(latest_crawls), ["semester", "fetched_at"], "left_semi"
    )


def _split_pages(pages: DataFrame) -> DataFrame:
    """Return one row per section of each page, or a row at position `NO_LISTING` for a page without a listing.

    Pages are parsed without a shuffle. Each task deduplicates its own input; duplicates across tasks remain.
    """
    schema = StructType([pages.schema[name] for name in PAGE_COLUMNS]).add(
        "section", from_arrow_type(SECTION_TYPE)
    )
    sections = pages.select(*PAGE_COLUMNS, "html").mapInArrow(
        pickle_by_value(split_pages), schema
    )
    return sections.select(*PAGE_COLUMNS, "section.*")


def _deduplicate_sections(sections: DataFrame) -> DataFrame:
    """Deduplicate sections by page and position. This shares its shuffle and sort with `carry_forward`."""
    prev_pos = F.lag("pos").over(Window.partitionBy(*PAGE_COLUMNS).orderBy("pos"))
    return (
        sections.withColumn("_is_copy", prev_pos.eqNullSafe(F.col("pos")))
        .where("NOT _is_copy")
        .drop("_is_copy")
    )


def page_sections(pages: DataFrame) -> DataFrame:
    """Split pages into sections with `pos` on the page, `header`, `detail` text, `notes` and `captioned` tables."""
    return _deduplicate_sections(_split_pages(pages).where(F.col("pos") != NO_LISTING))


def with_header(sections: DataFrame) -> DataFrame:
    """Add `course`, a struct of title, crn, code and section number; null if the header cannot be parsed."""
    text_fields = [
        F.regexp_extract("header", HEADER_PATTERN, i).alias(name)
        for i, name in enumerate(("title", "crn", "code"), 1)
    ]
    course = F.struct(
        *text_fields, extract_int_group("header", HEADER_PATTERN, 4).alias("section")
    )
    return sections.withColumn(
        "course", F.when(F.col("header").rlike(HEADER_PATTERN), course)
    )


def with_attributes(
    sections: DataFrame, campus_prefix: str = CAMPUS_PREFIX
) -> DataFrame:
    """Add `campus`, `credits` and `levels` from the detail text. Each is null when absent and is never inherited."""
    return sections.withColumns(
        {
            "campus": F.trim(
                extract_group("detail", rf"(?U){re.escape(campus_prefix)}([\S ]*)")
            ),
            "credits": extract_group("detail", CREDITS_PATTERN).cast("double"),
            "levels": strip(extract_group("detail", LEVELS_PATTERN)),
        }
    )


def with_requisites(sections: DataFrame) -> DataFrame:
    """Add `prereq` and `coreq` from each note's marked line, with course codes normalised. Each is null when absent."""

    def extract_requisites(marker: str, course: str, rewritten: str) -> Column:
        def parse_note(note: Column) -> Column:
            requisite_text = F.regexp_extract(note, rf"{re.escape(marker)}([^\n]*)", 1)
            return F.regexp_replace(requisite_text, course, rewritten)

        marked_notes = F.filter("notes", lambda note: note.contains(marker))
        return F.when(
            F.size(marked_notes) > 0,
            normalise_whitespace(
                F.array_join(F.transform(marked_notes, parse_note), " ")
            ),
        )

    return sections.withColumns(
        {
            "prereq": extract_requisites(**PREREQUISITE_SYNTAX),
            "coreq": extract_requisites(**COREQUISITE_SYNTAX),
        }
    )


def _parse_last_seat_counts(tables: Column) -> Column:
    """Parse the last seats table in `tables` into a struct of counts; null if there is no such table."""
    seat_tables = F.filter(
        tables,
        lambda table: table["caption"].contains(SEATS_CAPTION)
        & (F.size(table["cells"]) >= len(SEAT_CELLS)),
    )

    def parse_counts(table: Column) -> Column:
        cells = table["cells"]
        return F.struct(
            *(
                extract_int_group(cells[i], INTEGER_PATTERN).alias(name)
                for i, name in enumerate(SEAT_CELLS)
            )
        )

    return F.try_element_at(F.transform(seat_tables, parse_counts), F.lit(-1))


def with_seats(sections: DataFrame) -> DataFrame:
    """Add `seats`: the section's own capacity, actual and remaining counts, each null unless a valid integer."""
    return sections.withColumn("seats", _parse_last_seat_counts(F.col("captioned")))


def carry_forward(sections: DataFrame) -> DataFrame:
    """Forward-fill unparseable headers within each page and add `earlier_seats`, the last preceding non-null seats."""
    window = (
        Window.partitionBy(*PAGE_COLUMNS)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    course = F.last("course", ignorenulls=True).over(window)
    earlier_seats = F.last("seats", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_inherited = F.isnull("course") & course.isNotNull()
    filled = sections.withColumns(
        {"course": course, "inherited": is_inherited, "earlier_seats": earlier_seats}
    )
    return filled.select("*", "course.*").drop("course")


def with_meeting_tables(sections: DataFrame) -> DataFrame:
    """Add `meeting_tables`: each meeting table's cells, with the last seat counts that precede it on the page."""

    def with_preceding_seats(table: Column, index: Column) -> Column:
        return table.withField(
            "seats",
            F.coalesce(
                _parse_last_seat_counts(F.slice("captioned", 1, index)), "earlier_seats"
            ),
        )

    tables = F.transform("captioned", with_preceding_seats)
    return sections.withColumn(
        "meeting_tables",
        F.filter(tables, lambda t: t["caption"].contains(MEETINGS_CAPTION)),
    )


def with_reject_reason(sections: DataFrame) -> DataFrame:
    """Add `reason`: the first validation check that a page or section fails, or null if it is valid."""
    row_width = len(MEETING_CELLS)
    populated_tables = F.filter(
        "meeting_tables", lambda table: F.size(table["cells"]) >= row_width
    )
    has_missing_seats = F.exists(
        populated_tables,
        lambda table: table["seats"]["capacity"].isNull()
        | table["seats"]["actual"].isNull(),
    )
    reason = (
        F.when(F.col("pos") == NO_LISTING, "no_table")
        .when(~F.col("has_detail"), "no_detail")
        .when(
            F.exists(
                "meeting_tables", lambda table: F.size(table["cells"]) % row_width != 0
            ),
            "bad_cells",
        )
        .when((F.size(populated_tables) > 0) & F.isnull("section"), "no_header")
        .when(has_missing_seats, "bad_seats")
    )
    return sections.withColumn("reason", reason)


def parse_sections(pages: DataFrame, campus_prefix: str = CAMPUS_PREFIX) -> DataFrame:
    """Parse pages into deduplicated sections, plus one row for each page that has no listing."""
    return (
        _split_pages(pages)
        .transform(with_header)
        .transform(with_attributes, campus_prefix)
        .transform(with_requisites)
        .transform(with_seats)
        .withColumn("has_detail", F.isnotnull("detail"))
        .drop("header", "detail", "notes")
        .transform(_deduplicate_sections)
        .transform(carry_forward)
        .transform(with_meeting_tables)
        .transform(with_reject_reason)
        .drop("captioned", "earlier_seats", "has_detail")
    )


def listed(sections: DataFrame) -> DataFrame:
    """Return the valid and rejected sections from `parse_sections`, dropping rows for pages without a listing."""
    return sections.where(F.col("pos") != NO_LISTING)


def rejects(sections: DataFrame) -> DataFrame:
    """Return the pages and sections from `parse_sections` that failed validation, each with its reason."""
    return sections.where("reason IS NOT NULL").select(
        "page_id", "pos", "semester", "fetched_at", "reason"
    )


def parse_meeting_dates(dates: Column) -> dict[str, Column]:
    """Split `dates` on the first hyphen into `datestart` and `dateend` strings. Both are null if there is no hyphen."""
    parts = F.when(dates.contains("-"), F.split(dates, r"(?U)\s*-\s*", 2))
    return {"datestart": F.get(parts, 0), "dateend": F.get(parts, 1)}


def parse_instructor_names(staff: Column) -> Column:
    """Split a staff cell on commas into trimmed names without role markers. Empty entries are preserved."""
    names = F.regexp_replace(F.replace(staff, F.lit("\n")), ROLE_MARKER_PATTERN, "")
    return F.split(strip(names), r"(?U)\s*,\s*")


def meetings(sections: DataFrame) -> DataFrame:
    """Explode a section's meeting tables into one row per seven cells, indexed by `meeting`, with typed times and seats."""
    row_width = len(MEETING_CELLS)

    def split_table(table: Column) -> Column:
        def build_entry(seats: Column, index: Column) -> Column:
            return F.struct(
                seats.alias("seats"),
                F.slice(table["cells"], index * row_width + 1, row_width).alias(
                    "cells"
                ),
            )

        return F.transform(
            F.array_repeat(
                table["seats"], (F.size(table["cells"]) / row_width).cast("int")
            ),
            build_entry,
        )

    rows = sections.select(
        "*",
        F.posexplode(F.flatten(F.transform("meeting_tables", split_table))).alias(
            "meeting", "entry"
        ),
    )
    cells = {name: F.expr(f"entry.cells[{i}]") for i, name in enumerate(MEETING_CELLS)}
    return rows.withColumns(
        {
            "capacity": F.col("entry.seats.capacity"),
            "actual": F.col("entry.seats.actual"),
            **parse_meeting_times(cells["time"]),
            "days": cells["days"],
            "room": cells["room"],
            **parse_meeting_dates(cells["dates"]),
            "schtype": cells["schtype"],
            "instructors": parse_instructor_names(cells["staff"]),
        }
    ).drop("entry", "meeting_tables")


def build_timetable_rows(sections: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the timetable from valid sections, with one row per meeting, instructor and weekday letter."""
    return (
        meetings(
            sections.withColumn(
                "meeting_tables", F.expr("if(reason IS NULL, meeting_tables, NULL)")
            )
        )
        .withColumn("instructor", F.explode("instructors"))
        .withColumn(
            "weekday", F.explode(F.regexp_extract_all("days", F.lit("(?s)."), 0))
        )
        .selectExpr(*schemas.SCHEDULE.names, *extra_cols)
    )
