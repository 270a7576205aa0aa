"""Timetable repair: resolve clashes and reassign oversized rooms while moving few classes.

A *class* is one weekly meeting in a physical room. Sections that share a time, room and instructor form one class and
move together. Its *participants* (the `party` column) are its instructors, its sections and, for a lecture, its cohort.

1. For each instructor and section, keep the largest set of non-overlapping classes per day. Reschedule the rest to a
   time when all participants are free, so a moved lecture never overlaps a lecture of another course in its cohort.
2. For each room, keep the largest set of non-overlapping classes per day. Reassign the rest to the smallest free room
   on the same campus.
3. Move classes in oversized rooms to the smallest free room, if it is within `PREFERRED_OVERSIZE_FACTOR`.

Classes clash only if their date ranges overlap. A moved class gets a time and room that are free in every week of the
term. The algorithm is a heuristic because the exact problem is NP-hard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.codes import extract_cohort
from termgrid.functions.labels import (
    is_lecture,
    is_named_instructor,
    is_named_physical_room,
)
from termgrid.functions.terms import Terms, in_terms
from termgrid.operators.intervals import (
    date_range,
    select_disjoint_intervals,
    anti_join_overlaps,
    filter_valid_times,
)
from termgrid.operators.room_assignment import UNBOUNDED_SIZE, allocate_rooms
from termgrid.operators.room_planning import ROOM_DAY
from termgrid.operators.skew import repartition_by_keys
from termgrid.operators.time_assignment import (
    TIME_COLUMNS,
    allocate_times,
    unique_team_or_null,
)
from termgrid.sources.scratch import materialise, materialise_all

# To justify a move for size alone, the size-to-seats ratio must be at least MAX before it and at most PREFERRED after.
MAX_OVERSIZE_FACTOR = 4
PREFERRED_OVERSIZE_FACTOR = 2

_MEETING_KEYS = ["semester", "code", "crn", *TIME_COLUMNS, "room"]
_CLASS_KEYS = ["semester", *TIME_COLUMNS, "room", "lead"]


def _build_room_catalog(schedule: DataFrame) -> DataFrame:
    """Return each physical room with its `size` and its most frequently listed campus as `pool`."""
    by_room_campus = schedule.filter(is_named_physical_room()).groupBy("room", "campus")
    return (
        by_room_campus.agg(
            F.max("capacity").alias("size"), F.count("campus").alias("listed")
        )
        .groupBy("room")
        .agg(
            F.max("size").alias("size"),
            F.expr("coalesce(max(struct(listed, campus)).campus, '') AS pool"),
        )
    )


def _distinct_meetings(schedule: DataFrame) -> DataFrame:
    """Deduplicate section meetings. Meetings with the same time, room and `lead` belong to one class."""
    lead = F.coalesce(
        F.min(F.when(is_named_instructor(), F.col("instructor"))),
        F.concat(F.lit("section "), "crn"),
    )
    dates = F.collect_set(date_range()).alias("dates")
    return schedule.groupBy(*_MEETING_KEYS).agg(
        F.max("capacity").alias("seats"), lead.alias("lead"), dates
    )


def _build_classes(meetings: DataFrame) -> DataFrame:
    """Group meetings into classes with `seats`, `dates` and a `class_id` that is deterministic for a given partitioning."""
    dates = F.expr("sort_array(array_distinct(flatten(collect_set(dates)))) AS dates")
    classes = meetings.groupBy(*_CLASS_KEYS).agg(F.max("seats").alias("seats"), dates)
    sorted_classes = repartition_by_keys(
        classes, F.xxhash64(*_CLASS_KEYS)
    ).sortWithinPartitions(*_CLASS_KEYS)
    return sorted_classes.withColumn("class_id", F.monotonically_increasing_id())


def _build_participants(schedule: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return at least one row per class and participant (`party`), with its time and applicable `clash` type.

    Meetings outside physical rooms have a null `class_id`. They are never rescheduled but still block their time.
    """
    unpivot_sql = """stack(3, 'staff ' || instructor, 'instructor_clash', '', 'section ' || crn, 'section_clash', '',
                          'cohort ' || cohort, NULL, code) AS (party, clash, team)"""
    return (
        schedule.withColumn(
            "instructor", F.when(is_named_instructor(), F.col("instructor"))
        )
        .select(
            *_MEETING_KEYS,
            "instructor",
            F.when(is_lecture(), extract_cohort()).alias("cohort"),
        )
        .distinct()
        .join(meetings, _MEETING_KEYS, "left")
        .selectExpr("class_id", "semester", *TIME_COLUMNS, "dates", unpivot_sql)
        .filter("party IS NOT NULL")
    )


def _select_non_overlapping_claims(claims: DataFrame, resource_col: str) -> DataFrame:
    """Return (`class_id`, `resource_col`) for a non-overlapping subset of claims per day and participant or room."""
    return select_disjoint_intervals(
        claims, ["semester", resource_col, "weekday"], "class_id", dated=True
    ).select("class_id", resource_col)


def _find_clashing_classes(participants: DataFrame) -> DataFrame:
    """Return the classes that must be rescheduled, with their `clash` type."""
    claims = participants.filter("class_id IS NOT NULL AND clash IS NOT NULL")
    rejected_claims = claims.join(
        _select_non_overlapping_claims(claims, "party"),
        ["class_id", "party"],
        "left_anti",
    )
    return rejected_claims.groupBy("class_id").agg(F.min("clash").alias("clash"))


def _resolve_time_clashes(
    classes: DataFrame, participants: DataFrame, clashes: DataFrame
) -> DataFrame:
    """Reschedule classes so that no instructor or section is double-booked, and add a `keeps_room` flag.

    Unmoved classes have priority for their room, which prevents cascading moves.
    """
    participants = participants.drop("dates", "clash")
    to_reschedule, fixed = (
        participants.join(clashes, "class_id", how)
        for how in ("left_semi", "left_anti")
    )
    to_reschedule = to_reschedule.groupBy(
        "class_id", "semester", *TIME_COLUMNS, "party"
    ).agg(unique_team_or_null())
    moved = materialise(
        classes.drop(*TIME_COLUMNS).join(
            allocate_times(to_reschedule, fixed), "class_id"
        )
    )

    def with_keeps_room(df: DataFrame, candidates: DataFrame) -> DataFrame:
        accepted = _select_non_overlapping_claims(candidates, "room").selectExpr(
            "class_id", "true AS keeps_room"
        )
        return materialise(
            df.join(accepted, "class_id", "left").fillna({"keeps_room": False})
        )

    unmoved = classes.join(clashes, "class_id", "left_anti")
    unmoved = with_keeps_room(unmoved, unmoved)
    return unmoved.unionByName(
        with_keeps_room(
            moved, anti_join_overlaps(moved, unmoved.filter("keeps_room"), ROOM_DAY)
        )
    )


def _reassign_rooms(
    classes: DataFrame, rooms: DataFrame, oversize_factor: float
) -> DataFrame:
    """Return each class's new time and room. `new_room` is null if the class was displaced and no room is free."""
    is_oversized = f"seats > 0 AND size >= {oversize_factor}D * seats"
    max_size_sql = f"if(keeps_room, {PREFERRED_OVERSIZE_FACTOR}L * seats, {UNBOUNDED_SIZE}) AS max_size"
    to_reassign = classes.join(rooms, "room").filter(
        f"NOT keeps_room OR {is_oversized}"
    )
    requests = to_reassign.selectExpr(
        "class_id", "semester", *TIME_COLUMNS, "pool", "seats", max_size_sql
    )
    assignments = allocate_rooms(requests, rooms, classes.filter("keeps_room")).select(
        "class_id", "new_room"
    )
    return (
        classes.join(assignments, "class_id", "left")
        .withColumn(
            "new_room", F.expr("coalesce(new_room, if(keeps_room, room, NULL))")
        )
        .selectExpr(
            "class_id",
            "keeps_room",
            *(f"{name} AS new_{name}" for name in TIME_COLUMNS),
            "new_room",
        )
    )


def repair_timetable(
    schedule: DataFrame,
    terms: Terms = None,
    oversize_factor: float = MAX_OVERSIZE_FACTOR,
) -> DataFrame:
    """Return one row per timed meeting in a physical room, with its time and room before and after the repair.

    `action` is "kept", "new_time", "new_room", "new_time_and_room", or "unplaced" if no time in the week or no room on
    the campus is available; the new columns are then null. `reason` is "instructor_clash", "section_clash",
    "room_clash" or "wasted_seats". Placed classes never double-book an instructor, section or room. Room sizes are
    inferred from all terms.
    """
    timed_rows = filter_valid_times(schedule.filter(in_terms(terms)))
    rooms, meetings = materialise_all(
        _build_room_catalog(schedule),
        _distinct_meetings(timed_rows.filter(is_named_physical_room())),
    )
    classes = materialise(_build_classes(meetings))
    meetings = materialise(
        meetings.drop("dates").join(classes.drop("seats"), _CLASS_KEYS)
    )
    participants = materialise(_build_participants(timed_rows, meetings))
    clashes = materialise(_find_clashing_classes(participants))
    rescheduled = _resolve_time_clashes(classes, participants, clashes)

    is_same_time = "new_weekday = weekday AND new_start_minute = start_minute"
    action_sql = f"""CASE WHEN new_room IS NULL THEN 'unplaced'
                      WHEN {is_same_time} THEN if(new_room = room, 'kept', 'new_room')
                      ELSE if(new_room = room, 'new_time', 'new_time_and_room') END AS action"""
    reason_sql = f"""CASE WHEN ({is_same_time}) IS NOT TRUE THEN clash
                      WHEN NOT keeps_room THEN 'room_clash'
                      WHEN new_room != room THEN 'wasted_seats' END AS reason"""
    new_time_exprs = (
        f"if(new_room IS NULL, NULL, new_{name}) AS new_{name}" for name in TIME_COLUMNS
    )
    return (
        meetings.join(
            _reassign_rooms(rescheduled, rooms, oversize_factor), "class_id", "left"
        )
        .join(clashes, "class_id", "left")
        .join(rooms.select("room", "size"), "room")
        .join(
            rooms.selectExpr("room AS new_room", "size AS new_size"), "new_room", "left"
        )
        .selectExpr(
            *_MEETING_KEYS,
            "class_id",
            "seats",
            "size",
            *new_time_exprs,
            "new_room",
            "new_size",
            action_sql,
            reason_sql,
        )
    )
