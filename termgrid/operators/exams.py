"""Assign each term's lecture courses to exam periods.

Courses conflict if they share a clique (the `circle` column): a cohort such as `CSCI 2`, or one instructor's courses.
The result is a greedy colouring of that conflict graph, computed in a few passes without building an edge list.

Each pass partitions the pending courses into blocks of bounded size, keyed by each course's largest clique of pending
courses. Each clique is reserved for the lowest block ID among its courses, and a course is assigned once all its cliques
are reserved for its block. No clique is used by two blocks in the same pass, so blocks can run in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.codes import extract_cohort
from termgrid.functions.labels import is_lecture, is_named_instructor
from termgrid.operators.first_fit import RESULT_SCHEMA, WORD_BITS, first_fit
from termgrid.operators.skew import join_summary, set_fingerprint, tiled_join
from termgrid.session import pickle_by_value
from termgrid.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_count,
)

COURSES_PER_BLOCK = 200_000

_COURSE_KEYS = ["semester", "code"]
_CLIQUE_KEYS = ["semester", "circle"]


def _build_clique_memberships(lectures: DataFrame) -> DataFrame:
    """Return one row per course and clique, excluding single-course cliques. `home` is the course's largest clique."""
    cliques = F.array(
        F.concat(F.lit("cohort "), extract_cohort()),
        F.when(is_named_instructor(), F.concat(F.lit("staff "), "instructor")),
    )
    memberships = (
        lectures.select(*_COURSE_KEYS, F.explode(cliques).alias("circle"))
        .where("circle IS NOT NULL")
        .distinct()
    )
    return materialise(
        _with_largest_clique(
            materialise(_with_clique_sizes(memberships).where("size > 1"))
        )
    )


def _with_clique_sizes(members: DataFrame) -> DataFrame:
    return join_summary(
        members,
        members.groupBy(*_CLIQUE_KEYS).agg(F.count("*").alias("size")),
        _CLIQUE_KEYS,
    )


def _with_largest_clique(members_with_sizes: DataFrame) -> DataFrame:
    largest_cliques = (
        members_with_sizes.groupBy(*_COURSE_KEYS)
        .agg(
            F.max(F.struct("size", "circle")).alias("home"),
            set_fingerprint("circle").alias("profile"),
        )
        .selectExpr(
            *_COURSE_KEYS, "profile", "home.circle AS home", "home.size AS home_size"
        )
    )
    return join_summary(members_with_sizes.drop("size"), largest_cliques, _COURSE_KEYS)


def _count_conflicts(members: DataFrame) -> DataFrame:
    """Count each course's conflicts: the rest of its largest clique, plus distinct courses only in its other cliques.

    The second count is computed once per `profile`, a fingerprint shared by courses with the same set of cliques.
    """
    profiles = (
        members.where("circle != home")
        .select(*_CLIQUE_KEYS, "profile", "home")
        .distinct()
    )
    other_conflicts = (
        tiled_join(profiles, members.select(*_CLIQUE_KEYS, "code"), _CLIQUE_KEYS)
        .join(
            members.selectExpr(*_COURSE_KEYS, "circle AS home"),
            [*_COURSE_KEYS, "home"],
            "left_anti",
        )
        .groupBy("semester", "profile")
        .agg(F.countDistinct("code").alias("elsewhere"))
    )
    conflict_counts = join_summary(
        members.where("circle = home"), other_conflicts, ["semester", "profile"], "left"
    )
    return conflict_counts.selectExpr(
        *_COURSE_KEYS, "home_size - 1 + coalesce(elsewhere, 0) AS conflicts"
    )


def _place_ready_courses(
    waiting: DataFrame, used: DataFrame, block_courses: int
) -> DataFrame:
    """Run one pass, assigning a `period` to the memberships of each course whose block has reserved all its cliques."""
    block_sql = f"xxhash64(home, pmod(xxhash64(code), ceil(home_size / {block_courses}))) AS block"
    waiting = waiting.selectExpr(*_COURSE_KEYS, "circle", block_sql)
    reservations = waiting.groupBy(*_CLIQUE_KEYS).agg(F.min("block").alias("turn"))
    deferred = (
        join_summary(waiting, reservations, _CLIQUE_KEYS)
        .where("block != turn")
        .select(*_COURSE_KEYS)
    )
    ready = waiting.join(deferred, _COURSE_KEYS, "left_anti").selectExpr(
        "*", "0L AS word", "0L AS bits"
    )
    used_periods = used.join(
        reservations.withColumnRenamed("turn", "block"), _CLIQUE_KEYS
    )
    blocks = ready.unionByName(used_periods, allowMissingColumns=True).repartition(
        "semester", "block"
    )
    sorted_blocks = blocks.sortWithinPartitions("semester", "block", "code", "word")
    return sorted_blocks.mapInPandas(pickle_by_value(first_fit), RESULT_SCHEMA)


def _period_bitmasks(assigned: DataFrame) -> DataFrame:
    word_sql, bit_sql = (
        f"(period - 1) {operator} {WORD_BITS}" for operator in ("div", "%")
    )
    return assigned.selectExpr(
        *_CLIQUE_KEYS, f"{word_sql} AS word", f"shiftleft(1L, {bit_sql}) AS bits"
    )


def assign_exam_periods(
    schedule: DataFrame, block_courses: int = COURSES_PER_BLOCK
) -> DataFrame:
    """Return each lecture course's number of `conflicts` and its 1-based exam `period`.

    No course can move to an earlier period without causing a conflict.
    """
    lectures = schedule.where(is_lecture())
    waiting = members = _build_clique_memberships(lectures)
    periods = members.selectExpr(*_COURSE_KEYS, "circle", "0 AS period").limit(0)
    used_masks = _period_bitmasks(periods)
    while True:
        assigned = materialise(_place_ready_courses(waiting, used_masks, block_courses))
        periods = periods.union(assigned)
        unassigned = waiting.select(*_COURSE_KEYS, "circle").join(
            assigned, [*_COURSE_KEYS, "circle"], "left_anti"
        )
        remaining, remaining_count = materialise_with_count(
            _with_clique_sizes(unassigned)
        )
        if not remaining_count:
            break
        active_masks = join_summary(
            used_masks.union(_period_bitmasks(assigned)),
            remaining.select(*_CLIQUE_KEYS).distinct(),
            _CLIQUE_KEYS,
        )
        merged_masks = active_masks.groupBy(*_CLIQUE_KEYS, "word").agg(
            F.bit_or("bits").alias("bits")
        )
        waiting, used_masks = materialise_all(
            _with_largest_clique(remaining), merged_masks
        )
    return (
        lectures.select(*_COURSE_KEYS)
        .distinct()
        .join(_count_conflicts(members), _COURSE_KEYS, "left")
        .join(
            periods.groupBy(*_COURSE_KEYS).agg(F.max("period").alias("period")),
            _COURSE_KEYS,
            "left",
        )
        .fillna({"conflicts": 0, "period": 1})
    )
