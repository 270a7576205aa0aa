"""Merging, concurrency counts and overlap detection for half-open intervals `[start_minute, end_minute)`.

Every window here runs over distinct times within one day, so its size is bounded regardless of data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import end_minute, parse_listing_date, start_minute
from termgrid.operators.skew import tiled_join

INTERVAL_COLUMNS = ("start_minute", "end_minute")
OVERLAP_BUCKET_MINUTES = 240


def with_minutes(schedule: DataFrame) -> DataFrame:
    """Add `start_minute` and `end_minute`, as minutes of the day."""
    return schedule.withColumns(
        {"start_minute": start_minute(), "end_minute": end_minute()}
    )


def filter_valid_times(schedule: DataFrame) -> DataFrame:
    """Add `start_minute` and `end_minute`, keeping rows where both are non-null and the start precedes the end."""
    return with_minutes(schedule).filter("start_minute < end_minute")


def trim_overlaps(
    df: DataFrame,
    keys: Sequence[str],
    interval_cols: tuple[str, str] = INTERVAL_COLUMNS,
) -> DataFrame:
    """Trim each group's intervals to remove overlaps while preserving their total coverage."""
    start, end = interval_cols
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.select(*keys, start, end)
        .distinct()
        .withColumn(start, F.greatest(start, F.max(end).over(preceding_window)))
        .filter(F.col(start) < F.col(end))
    )


def compute_concurrency(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Split each group's day into intervals, with `n`, the number of distinct `value_col` values active throughout."""
    deltas = F.expr(
        "stack(2, start_minute, 1L, end_minute, -1L) AS (start_minute, change)"
    )
    day_window = Window.partitionBy(*keys).orderBy("start_minute")
    return (
        trim_overlaps(df, [*keys, value_col])
        .select(*keys, deltas)
        .groupBy(*keys, "start_minute")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "end_minute": F.lead("start_minute").over(day_window),
                "n": F.sum("change").over(day_window),
            }
        )
        .filter("n > 0")
        .drop("change")
    )


def find_overlapping_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Self-join on `keys` to find pairs of distinct rows that overlap; non-key columns get the suffixes `_a` and `_b`.

    The row with the lower `id_col` is on the `_a` side. Rows are only compared within a time bucket, and each pair is
    kept only in the bucket where its overlap begins.
    """
    first_bucket, last_bucket = (
        f"floor({minute} / {OVERLAP_BUCKET_MINUTES})"
        for minute in ("start_minute", "(end_minute - 1)")
    )
    bucketed = df.withColumn(
        "_bucket", F.expr(f"explode(sequence({first_bucket}, {last_bucket}))")
    )
    left, right = (
        bucketed.withColumnsRenamed(
            {name: f"{name}{suffix}" for name in df.columns if name not in keys}
        )
        for suffix in ("_a", "_b")
    )
    return (
        tiled_join(left, right, [*keys, "_bucket"])
        .filter(
            f"{id_col}_a < {id_col}_b AND start_minute_a < end_minute_b AND start_minute_b < end_minute_a"
        )
        .filter(
            f"_bucket = floor(greatest(start_minute_a, start_minute_b) / {OVERLAP_BUCKET_MINUTES})"
        )
        .drop("_bucket")
    )


def anti_join_overlaps(
    candidates: DataFrame, bookings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `candidates` that overlap none of the distinct `bookings` with the same `keys`."""
    busy = bookings.selectExpr(
        *(f"{name} AS _busy_{name}" for name in (*keys, *INTERVAL_COLUMNS))
    )
    key_condition = " AND ".join(f"{name} = _busy_{name}" for name in keys)
    overlap_condition = (
        "start_minute < _busy_end_minute AND _busy_start_minute < end_minute"
    )
    return candidates.join(
        busy, F.expr(f"{key_condition} AND {overlap_condition}"), "left_anti"
    )


def date_range() -> Column:
    """Return a row's dates as an ordered (`first`, `last`) struct. The range is unbounded if either fails to parse."""
    dates = parse_listing_date("datestart"), parse_listing_date("dateend")
    is_valid = dates[0].isNotNull() & dates[1].isNotNull()
    first = F.when(is_valid, F.unix_date(F.least(*dates))).otherwise(-(2**31))
    last = F.when(is_valid, F.unix_date(F.greatest(*dates))).otherwise(2**31 - 1)
    return F.struct(first.alias("first"), last.alias("last"))


def select_disjoint_intervals(
    df: DataFrame, keys: Sequence[str], id_col: str, dated: bool = False
) -> DataFrame:
    """Select non-overlapping intervals in each group using greedy earliest-finish-first scheduling.

    If `dated`, rows have a `dates` array of `date_range`s and conflict only if those overlap too. The selection is only
    guaranteed to be the largest possible without dates. Rows with identical times and dates are deduplicated, keeping
    the minimum `id_col`.
    """
    sort_cols = ["end_minute", "start_minute", *["dates"] * dated]
    date_overlap_sql = "exists(claim.dates, a -> exists(other.dates, b -> a.first <= b.last AND b.first <= a.last))"
    overlap_sql = f"exists(kept, other -> claim.start_minute < other.end_minute AND {date_overlap_sql if dated else 'true'})"
    append_if_disjoint_sql = (
        f"(kept, claim) -> if({overlap_sql}, kept, kept || array(claim))"
    )
    return (
        df.groupBy(*keys, *sort_cols)
        .agg(F.min(id_col).alias(id_col))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols, id_col))).alias("claims"))
        .selectExpr(
            *keys,
            f"inline(aggregate(claims, slice(claims, 1, 0), {append_if_disjoint_sql}))",
        )
    )
