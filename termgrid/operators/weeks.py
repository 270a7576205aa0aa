"""Weekly occupancy of a room, course or person. A `week` holds five slot bitmasks, Monday to Friday (see `functions.slots`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions import slots
from termgrid.functions.clock import WORKING_DAYS


def aggregate_week_masks() -> Column:
    """Aggregate a group's `taken` masks into a `week` array, using bitwise OR for each day from Monday to Friday."""
    return F.array(
        *(F.expr(f"bit_or(if(weekday = '{day}', taken, 0))") for day in WORKING_DAYS)
    ).alias("week")


def merge_week_masks() -> Column:
    """Merge a group's `week` arrays with an element-wise bitwise OR."""
    return F.array(
        *(F.expr(f"bit_or(week[{day}])") for day in range(len(WORKING_DAYS)))
    ).alias("week")


def busy_weeks(schedule: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group timetable rows by `keys` and aggregate their occupied slots into a `week` array."""
    return (
        schedule.withColumn("taken", slots.occupied_slots_mask())
        .groupBy(*keys)
        .agg(aggregate_week_masks())
    )


def by_weekday(weeks: DataFrame) -> DataFrame:
    """Explode `week` into five rows, each with a `weekday` and a `free` slot mask. A null week is entirely free."""
    days = weeks.select(
        "*", F.posexplode(F.lit(list(WORKING_DAYS))).alias("_day", "weekday")
    )
    return days.withColumn(
        "free", F.expr(f"{slots.FULL_DAY_MASK} & ~coalesce(week[_day], 0)")
    ).drop("week", "_day")


def expand_slots(df: DataFrame, mask_col: str = "slots") -> DataFrame:
    """Explode a bitmask column into one row per set bit, replacing it with the slot index `i`."""
    exploded = df.withColumn("i", F.explode(slots.all_slots())).filter(
        slots.has_slot(mask_col, "i")
    )
    return exploded.selectExpr(
        *("i" if name == mask_col else name for name in df.columns)
    )
