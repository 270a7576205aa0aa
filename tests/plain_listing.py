"""Sequential, standard-library reference parser for listing pages, used to verify the Spark job."""

import re
from collections.abc import Iterator
from datetime import datetime
from html.parser import HTMLParser
from itertools import batched, product
from xml.etree.ElementTree import Element, SubElement

from tests.builders import TIME_COLUMNS


class _TableTreeParser(HTMLParser):
    """Parse HTML into a tree of table elements. A new row or cell implicitly closes the open one."""

    PARENT = {"tr": "table", "caption": "table", "td": "tr", "th": "tr"}

    def __init__(self, source: str):
        super().__init__()
        self.path = [Element("page")]
        self.feed(source)
        self.close()

    def _innermost_table(self) -> list[str]:
        tags = [element.tag for element in reversed(self.path)]
        return tags[: tags.index("table") + 1] if "table" in tags else []

    def handle_starttag(self, tag, attrs):
        if self.PARENT.get(tag) in self._innermost_table():
            while self.path[-1].tag != self.PARENT[tag]:
                self.path.pop()
        elif tag != "table":
            return
        self.path.append(SubElement(self.path[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        if tag in self._innermost_table():
            del self.path[-1 - self._innermost_table().index(tag) :]

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def _text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def _find_by_class(parent: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def parse_raw_sections(source: str | None) -> list[dict] | None:
    """Return the raw text fields of each section, or None if the page has no listing table."""
    listings = _find_by_class(
        _TableTreeParser(source or "").path[0], "table", "datadisplaytable"
    )
    if not listings:
        return None
    rows = list(listings[0].iter("tr"))
    header_indices = [
        index for index, row in enumerate(rows) if row.find(".//th") is not None
    ]
    sections = []
    for start, stop in zip(header_indices, [*header_indices[1:], len(rows)]):
        body = rows[start + 1 : stop]
        nested_tables = [
            table
            for row in body[:1]
            for table in _find_by_class(row, "table", "bordertable")
        ]
        sections.append(
            {
                "pos": len(sections),
                "header": _text(rows[start].find(".//th")),
                "detail": _text(body[0]) if body else None,
                "notes": [_text(row) for row in body[1:]],
                "captioned": [
                    {
                        "caption": _text(caption),
                        "cells": list(
                            map(_text, _find_by_class(table, "td", "dbdefault"))
                        ),
                    }
                    for table in nested_tables
                    if (caption := table.find(".//caption")) is not None
                ],
            }
        )
    return sections


def _parse_int(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def _text_after(marker: str, text: str | None) -> str | None:
    return (
        text.partition(marker)[2].partition("\n")[0].strip()
        if text and marker in text
        else None
    )


def _parse_requisites(
    notes: list[str], marker: str, suffix_pattern: str, quote: str
) -> str | None:
    lines = [_text_after(marker, note) for note in notes if marker in note]
    normalized = (
        re.sub(r"(\S{4})\s+([0-9]{4})" + suffix_pattern, rf"{quote}\1 \2U{quote}", line)
        for line in lines
    )
    return " ".join(" ".join(normalized).split()) if lines else None


def _parse_meeting(cells: tuple[str, ...]) -> dict:
    _, time, days, room, dates, schtype, staff = cells
    try:
        start, end = (
            datetime.strptime(part.strip(), "%I:%M %p")
            for part in time.partition("-")[::2]
        )
        time_values = (start.hour, start.minute, end.hour, end.minute)
    except ValueError:
        time_values = (None,) * 4
    start_date, end_date = (
        part.strip() if "-" in dates else None for part in dates.partition("-")[::2]
    )
    names = [
        name.strip()
        for name in re.sub(r"\(\s*\S+\s*\)", "", staff.replace("\n", "")).split(",")
    ]
    fields = {
        "days": days,
        "room": room,
        "datestart": start_date,
        "dateend": end_date,
        "schtype": schtype,
        "instructors": names,
    }
    return dict(zip(TIME_COLUMNS, time_values)) | fields


def parse_page(page: dict) -> Iterator[dict]:
    """Yield each section of the page with its parsed fields, `meetings` and rejection `reason`, if any."""
    page_metadata = {name: page[name] for name in ("page_id", "semester", "fetched_at")}
    sections = parse_raw_sections(page["html"])
    if sections is None:
        yield page_metadata | {"pos": -1, "reason": "no_table", "meetings": []}
    course, seats = dict.fromkeys(["title", "crn", "code", "section"]), {
        "capacity": None,
        "actual": None,
    }
    for section in sections or []:
        match = re.match(
            r"(.*) - ([0-9]+) - (\S+ [0-9]+[A-Z]) - ([0-9]+)", section["header"]
        )
        if match:
            course = dict(zip(course, (*match.groups()[:3], _parse_int(match[4]))))
        meetings, has_partial_row, section_seats = [], False, [None] * 3
        for table in section["captioned"]:
            if "Scheduled" in table["caption"]:
                meetings += [
                    seats | _parse_meeting(cells)
                    for cells in batched(table["cells"], 7)
                    if len(cells) == 7
                ]
                has_partial_row |= len(table["cells"]) % 7 > 0
            if "Registration" in table["caption"] and len(table["cells"]) >= 3:
                section_seats = [_parse_int(cell) for cell in table["cells"][:3]]
                seats = dict(zip(seats, section_seats))
        rejection_flags = {
            "no_detail": section["detail"] is None,
            "bad_cells": has_partial_row,
            "no_header": meetings and course["section"] is None,
            "bad_seats": any(
                None in (meeting["capacity"], meeting["actual"]) for meeting in meetings
            ),
        }
        credits = re.findall(r"(?<=\s)[0-9]\.[0-9]+", section["detail"] or "")
        yield {
            **page_metadata,
            **section,
            **course,
            "inherited": not match and course["crn"] is not None,
            "campus": _text_after(
                "UNI - ", re.sub(r"[^\S ]", "\n", section["detail"] or "")
            ),
            "credits": float(credits[0]) if credits else None,
            "levels": _text_after("Levels: ", section["detail"]),
            "prereq": _parse_requisites(section["notes"], "** PRERQ:", "[^()]*", '"'),
            "coreq": _parse_requisites(section["notes"], "** COREQ:", ".*", ""),
            **dict(zip(("capacity", "actual", "remaining"), section_seats)),
            "meetings": meetings,
            "reason": next(
                (reason for reason, applies in rejection_flags.items() if applies), None
            ),
        }


def parse_pages(pages: list[dict]) -> list[dict]:
    return [
        section
        for page in {page["page_id"]: page for page in pages}.values()
        for section in parse_page(page)
    ]


def timetable_rows(pages: list[dict]) -> list[dict]:
    return [
        section | meeting | {"instructor": instructor, "weekday": weekday}
        for section in parse_pages(pages)
        if not section["reason"]
        for meeting in section["meetings"]
        for instructor, weekday in product(meeting["instructors"], meeting["days"])
    ]


def get_latest_pages(pages: list[dict]) -> list[dict]:
    latest_fetch = {
        page["semester"]: page["fetched_at"]
        for page in sorted(pages, key=lambda page: page["fetched_at"])
    }
    return [
        page for page in pages if page["fetched_at"] == latest_fetch[page["semester"]]
    ]
