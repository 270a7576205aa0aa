"""Builders for small test tables. All people, courses and rooms are fictional."""

import html
import json
import re
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from termgrid import schemas
from termgrid.sources.snapshots import current_snapshot

_DEFAULT_LECTURE = {
    "semester": "201609",
    "title": "Programming",
    "crn": "40001",
    "code": "CSCI 1060U",
    "levels": "Undergraduate",
    "credits": 3.0,
    "campus": "North Campus",
    "section": 1,
    "capacity": 100,
    "actual": 90,
    "weekday": "M",
    "room": "Hall UA1350",
    "datestart": "Sep 08, 2016",
    "dateend": "Dec 05, 2016",
    "schtype": "Lecture",
    "instructor": "Ann Ash",
    "prereq": None,
    "coreq": None,
}
TIME_COLUMNS = ("starthour", "startmin", "endhour", "endmin")


def row(time: str | None = "8:10-9:30", **overrides) -> dict:
    """Build a timetable row from the default lecture and the given overrides."""
    time_parts = map(int, re.split("[:-]", time)) if time else [None] * 4
    return {**_DEFAULT_LECTURE, **dict(zip(TIME_COLUMNS, time_parts)), **overrides}


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after 1 August 2021."""
    return datetime(2021, 8, 1, tzinfo=UTC) + timedelta(days=offset)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), schemas.TABLES[name])


def timetable(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "class_schedule", rows)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables. Any missing from `tables` are written empty."""
    for name in schemas.TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_output_table(spark: SparkSession, folder: Path, name: str) -> DataFrame:
    return current_snapshot(spark, str(folder)).read(name)


def read_output_files(spark: SparkSession, folder: Path, name: str) -> list[list[str]]:
    """Return the lines of each part file in a job's current text output, ordered by filename."""
    paths = sorted(Path(current_snapshot(spark, str(folder)).path(name)).glob("part-*"))
    return [path.read_text().splitlines() for path in paths]


def read_output_json(spark: SparkSession, folder: Path, name: str) -> list[dict]:
    return [
        json.loads(line)
        for lines in read_output_files(spark, folder, name)
        for line in lines
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def row_multiset(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Return rows as a multiset of tuples over `columns`, which default to the timetable columns."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(record[name] for name in columns or schemas.SCHEDULE.names)
        for record in rows
    )


def nested_table(caption: str, *cells: object) -> str:
    body = "".join(
        f'<td class="dbdefault">{html.escape(str(cell))}</td>' for cell in cells
    )
    return f'<table class="bordertable"><caption>{caption}</caption>\n<tr>{body}</tr>\n</table>\n'


def seats_table(capacity: object = 100, actual: object = 90) -> str:
    return nested_table("Registration Availability", capacity, actual, 10)


def meeting_table(
    time: str = "8:10 am - 9:30 am",
    days: str = "M",
    room: str = "Hall UA1350",
    dates: str = "Sep 08, 2016 - Dec 05, 2016",
    schtype: str = "Lecture",
    staff: str = "Ann Ash (P)",
) -> str:
    return nested_table(
        "Scheduled Meeting Times", "\xa0", time, days, room, dates, schtype, staff
    )


def section_html(
    header: str = "Programming - 40001 - CSCI 1060U - 001",
    tables: str = seats_table() + meeting_table(),
    detail: str = "Levels: Undergraduate\n<br>UNI - North Campus\n<br> 3.000 Credits",
    notes: Iterable[str] = (),
) -> str:
    note_rows = "".join(f"<tr><td>{html.escape(note)}</td></tr>\n" for note in notes)
    return f"<tr><th>{html.escape(header)}</th></tr>\n<tr><td>\nTerm\n{detail}\n{tables}</td></tr>\n{note_rows}"


def page(
    page_id: int, *sections: str, semester: str = "201609", crawl: int = 0, **overrides
) -> dict:
    """Build a row for the pages table whose HTML lists the given sections."""
    page_html = f'<html><body><table class="datadisplaytable">\n{"".join(sections)}</table></body></html>'
    timestamps = {"fetched_at": day(crawl), "landed_at": day(crawl + 0.1)}
    return {
        "page_id": page_id,
        "semester": semester,
        **timestamps,
        "html": page_html,
        **overrides,
    }
