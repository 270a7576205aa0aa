"""Reschedule classes without double-booking any resource (`party`) that they need.

In each iteration, every pending class proposes one free time. When proposals conflict on a party's slot, the lowest
`class_id` wins and the others retry. Every iteration fills some of the week's 120 slots, so few iterations are needed.

Classes with the same non-empty `team` may share a party, as a cohort's students attend only one section of each course.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.functions.clock import WORKING_DAYS
from termgrid.operators.intervals import INTERVAL_COLUMNS
from termgrid.operators.skew import join_summary, repartition_by_keys
from termgrid.operators.weeks import (
    by_weekday,
    merge_week_masks,
    expand_slots,
    aggregate_week_masks,
)
from termgrid.sources.scratch import materialise, materialise_with_count

TIME_COLUMNS = ["weekday", *INTERVAL_COLUMNS]
_PARTY_KEY = ["semester", "party"]
_CELL_KEY = [*_PARTY_KEY, "weekday", "i"]
_MINUTES_PER_DAY = 24 * 60


def unique_team_or_null() -> Column:
    """Aggregate `team` to the group's only distinct value, or to an empty string if there is not exactly one."""
    return F.expr("if(min(team) = max(team), min(team), '') AS team")


def _explode_commitment_slots(commitments: DataFrame) -> DataFrame:
    return expand_slots(
        commitments.withColumn("slots", slots.overlapping_slots_mask(*INTERVAL_COLUMNS))
    )


def _with_busy_weeks(pending: DataFrame, busy_slots: DataFrame) -> DataFrame:
    """Add `week`, the bitmasks of the party's busy slots, excluding slots held by the class's own team."""
    slot_masks = busy_slots.withColumn("taken", F.expr("shiftleft(1, i)"))
    team_masks = (
        slot_masks.filter("team != ''")
        .groupBy(*_PARTY_KEY, "team")
        .agg(aggregate_week_masks().alias("own"))
    )
    return (
        join_summary(
            pending,
            slot_masks.groupBy(*_PARTY_KEY).agg(aggregate_week_masks()),
            _PARTY_KEY,
            "left",
        )
        .transform(join_summary, team_masks, [*_PARTY_KEY, "team"], "left")
        .withColumn(
            "week",
            F.expr("transform(week, (mask, day) -> mask & ~coalesce(own[day], 0))"),
        )
    )


def _propose_times(
    pending: DataFrame, busy_slots: DataFrame, attempt: int
) -> DataFrame:
    """Propose a time for each pending class at which all its parties are free, omitting classes with no such time.

    Duration and offset from the half hour are preserved. The first attempt picks the nearest time, preferring the same
    day. Retries pick by hash to spread competing classes across different times.
    """
    class_busy_weeks = (
        _with_busy_weeks(pending, busy_slots)
        .groupBy("class_id", F.col("weekday").alias("old_weekday"), *INTERVAL_COLUMNS)
        .agg(merge_week_masks())
        .selectExpr(
            "*",
            f"pmod(start_minute, {slots.SLOT_MINUTES}) AS offset",
            "end_minute - start_minute AS minutes",
        )
    )
    slot_count = f"int(least(ceil((offset + minutes) / {slots.SLOT_MINUTES}), {slots.SLOTS_PER_DAY + 1}))"
    daily_availability = by_weekday(
        repartition_by_keys(class_busy_weeks, "class_id").withColumn(
            "needed", F.expr(f"shiftleft(1, {slot_count}) - 1")
        )
    )
    new_start = f"{slots.OPENING_MINUTE} + {slots.SLOT_MINUTES} * i + offset"
    distance = (
        f"if(weekday = old_weekday, 0, {2**32}) + abs({new_start} - start_minute)"
    )
    preference = distance if attempt == 0 else f"hash({attempt}, class_id, weekday, i)"
    # Pack preference, day code and start time into one integer, so that min() finds the best candidate without a sort.
    day_codes = "".join(sorted(WORKING_DAYS))
    sort_key = f"(bigint({preference}) * 8 + instr('{day_codes}', weekday)) * {_MINUTES_PER_DAY} + {new_start}"
    return (
        daily_availability.withColumn("i", F.explode(slots.all_slots()))
        .filter("shiftright(free, i) & needed = needed")
        .groupBy("class_id", "minutes")
        .agg(F.expr(f"min({sort_key}) AS best"))
        .selectExpr(
            "class_id",
            f"substring('{day_codes}', int(pmod(best, {8 * _MINUTES_PER_DAY}) div {_MINUTES_PER_DAY}), 1) AS weekday",
            f"int(pmod(best, {_MINUTES_PER_DAY})) AS start_minute",
            f"int(pmod(best, {_MINUTES_PER_DAY})) + minutes AS end_minute",
        )
    )


def allocate_times(classes_to_move: DataFrame, fixed_classes: DataFrame) -> DataFrame:
    """Assign new times within the bookable week to `classes_to_move`, omitting classes with no available time.

    Both inputs have `class_id`, `semester`, `party`, `team` and the current `TIME_COLUMNS`. `classes_to_move` has one
    row per class and party, while `fixed_classes` may have several.
    """
    pending, pending_count = materialise_with_count(classes_to_move)
    busy_slots = _explode_commitment_slots(
        fixed_classes.join(pending.select(*_PARTY_KEY), _PARTY_KEY, "left_semi")
    ).select(*_CELL_KEY, "team")
    new_times = pending.select("class_id", *TIME_COLUMNS).limit(0)
    attempt = 0
    while pending_count:
        busy_slots = materialise(
            busy_slots.groupBy(*_CELL_KEY).agg(unique_team_or_null())
        )
        proposed = materialise(
            _propose_times(pending, busy_slots, attempt).join(
                pending.drop(*TIME_COLUMNS), "class_id"
            )
        )
        proposed_slots = _explode_commitment_slots(proposed)
        winners = proposed_slots.groupBy(*_CELL_KEY).agg(
            F.min(F.struct("class_id", "team")).alias("winner")
        )
        is_rejected = (
            "class_id != winner.class_id AND (team = '' OR team != winner.team)"
        )
        rejected_ids = (
            join_summary(proposed_slots, winners, _CELL_KEY)
            .filter(is_rejected)
            .select("class_id")
        )
        pending, pending_count = materialise_with_count(
            pending.join(rejected_ids, "class_id", "left_semi")
        )
        accepted = proposed.join(pending, "class_id", "left_anti")
        busy_slots = busy_slots.union(
            _explode_commitment_slots(accepted).select(*_CELL_KEY, "team")
        ).join(pending.select(*_PARTY_KEY), _PARTY_KEY, "left_semi")
        new_times = new_times.union(accepted.select("class_id", *TIME_COLUMNS))
        attempt = attempt + 1
    return new_times.distinct()
