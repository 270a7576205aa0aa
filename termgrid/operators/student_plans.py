"""Build clash-free student timetables that maximise the number of courses taken per term and cohort.

Sections with identical meeting times are interchangeable, so they are first deduplicated into weekly patterns. This
bounds each course's search space by its distinct meeting times rather than its section count. Cohorts are then solved
in parallel with an exact search (see `section_choice`).
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid.functions.clock import end_minute, start_minute
from termgrid.functions.codes import extract_cohort
from termgrid.operators.section_choice import best_choice, leanest
from termgrid.operators.skew import repartition_by_keys
from termgrid.session import pickle_by_value

CLASS_TYPES = ("Lecture", "Lecture & Lab", "Laboratory", "Tutorial")

_COHORT_KEY = ["semester", "cohort"]
_PART_KEY = [*_COHORT_KEY, "code", "schtype"]
_PLAN_SCHEMA = pa.schema(
    dict.fromkeys([*_PART_KEY, "crn"], pa.string())
    | dict.fromkeys(["n_courses", "n_taken"], pa.int64())
)
_ROWS_PER_BATCH = 10_000


def weekly_patterns(
    schedule: DataFrame, class_types: tuple[str, ...] = CLASS_TYPES
) -> DataFrame:
    """Deduplicate sections by term, course, class type and weekly `meetings`, keeping the lowest `crn`."""
    meeting = F.struct(
        "weekday", start_minute().alias("start"), end_minute().alias("end")
    )
    return (
        schedule.withColumn("cohort", extract_cohort())
        .where(F.col("schtype").isin(*class_types) & F.isnotnull("cohort"))
        .groupBy(*_PART_KEY, "crn")
        .agg(
            F.sort_array(
                F.collect_set(F.when(start_minute() < end_minute(), meeting))
            ).alias("meetings")
        )
        .groupBy(*_PART_KEY, "meetings")
        .agg(F.min("crn").alias("crn"))
    )


def student_timetables(
    schedule: DataFrame, class_types: tuple[str, ...] = CLASS_TYPES
) -> DataFrame:
    """Return the selected `crn` for each term, course and class type, or null if the course is not selected.

    A cohort is a subject and year of study. Taking a course requires one section of each of its class types.
    `n_courses` is the cohort's course count, and `n_taken` is the maximum that can be taken without overlapping meetings.
    Meetings with a missing time or non-positive duration never clash. Dates, rooms and seats are ignored.
    """
    pickle_by_value(best_choice)
    patterns = repartition_by_keys(weekly_patterns(schedule, class_types), *_COHORT_KEY)
    sorted_patterns = patterns.sortWithinPartitions(
        *map(F.asc_nulls_last, [*_PART_KEY, "crn"])
    )
    return sorted_patterns.mapInArrow(
        pickle_by_value(_plan_cohorts), from_arrow_schema(_PLAN_SCHEMA)
    )


def _plan_cohorts(patterns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan every cohort in a sorted partition. Most are so small that per-cohort transfer would cost more than the search."""
    rows = chain.from_iterable(batch.to_pylist() for batch in patterns)
    plan_rows = chain.from_iterable(
        _plan_cohort(list(cohort_rows))
        for _, cohort_rows in groupby(rows, itemgetter(*_COHORT_KEY))
    )
    for plan_batch in batched(plan_rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(plan_batch, _PLAN_SCHEMA)


def _plan_cohort(rows: list[dict]) -> list[dict]:
    meetings = [meeting for row in rows for meeting in row["meetings"]]
    endpoints = {
        (meeting["weekday"], meeting[field])
        for meeting in meetings
        for field in ("start", "end")
    }
    to_mask = partial(
        _interval_mask,
        {endpoint: 1 << bit for bit, endpoint in enumerate(sorted(endpoints))},
    )
    sections = defaultdict(lambda: defaultdict(dict))
    for row in rows:
        sections[row["code"]][row["schtype"]].setdefault(
            to_mask(row["meetings"]), row["crn"]
        )
    selected_masks = best_choice(
        {
            code: tuple(map(leanest, sections_by_type.values()))
            for code, sections_by_type in sections.items()
        }
    )
    cohort_fields = {name: rows[0][name] for name in _COHORT_KEY} | {
        "n_courses": len(sections),
        "n_taken": len(selected_masks),
    }
    return [
        cohort_fields
        | {
            "code": code,
            "schtype": schtype,
            "crn": (
                crn_by_mask[selected_masks[code][type_index]]
                if code in selected_masks
                else None
            ),
        }
        for code, sections_by_type in sections.items()
        for type_index, (schtype, crn_by_mask) in enumerate(sections_by_type.items())
    ]


def _interval_mask(bits: dict[tuple[str, int], int], meetings: list[dict]) -> int:
    """Encode meetings as a bitmask, with one bit per interval between the cohort's consecutive meeting endpoints."""
    mask = 0
    for meeting in meetings:
        mask |= (
            bits[meeting["weekday"], meeting["end"]]
            - bits[meeting["weekday"], meeting["start"]]
        )
    return mask
