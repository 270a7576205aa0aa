"""Current seat counts, seat history and capacity alerts for sections, derived from seat polls.

Polls can arrive late, duplicated or out of order, so they are ordered only by `polled_at`, then `poll_id`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from termgrid.functions.codes import extract_subject
from termgrid.functions.labels import is_full
from termgrid.functions.terms import term_start_date
from termgrid.operators.skew import join_summary

SECTION_KEY = ["semester", "crn"]
SUBJECT_DAY_KEY = ["poll_date", "semester", "subject"]
CHECKPOINT_DAYS = (-42, -28, -14, 0, 14)
LATE_AFTER_HOURS = 24

# Windows are first partitioned by section and hour, so a heavily polled section does not overload a single task.
_POLL_HOUR_SQL = "floor(unix_seconds(polled_at) / 3600)"


def filter_valid_polls(polls: DataFrame) -> DataFrame:
    """Keep the polls where both `capacity` and `actual` are non-null."""
    return polls.filter("capacity IS NOT NULL AND actual IS NOT NULL")


def latest_seats(polls: DataFrame) -> DataFrame:
    """Return each section's latest valid poll and its `open_seats`. The result can be re-aggregated with new polls."""
    latest = F.max(
        F.struct("polled_at", "poll_id", "code", "capacity", "actual")
    ).alias("latest")
    return (
        filter_valid_polls(polls)
        .groupBy(*SECTION_KEY)
        .agg(latest)
        .select(
            *SECTION_KEY,
            "latest.code",
            "latest.poll_id",
            "latest.polled_at",
            "latest.capacity",
            "latest.actual",
        )
        .withColumn("open_seats", F.expr("greatest(capacity - actual, 0)"))
    )


def apply_polls(schedule: DataFrame, polls: DataFrame) -> DataFrame:
    """Update timetable rows with the seat counts, `polled_at` and `poll_id` of their section's latest poll.

    Rows that already reflect a later poll are unchanged, so the update is idempotent and order-independent.
    """
    if "polled_at" not in schedule.columns:
        schedule = schedule.selectExpr(
            "*", "timestamp(NULL) AS polled_at", "bigint(NULL) AS poll_id"
        )
    update_columns = ("polled_at", "poll_id", "capacity", "actual")
    latest = latest_seats(polls).select(
        *SECTION_KEY, F.struct(*update_columns).alias("poll")
    )
    is_newer = F.struct("poll.polled_at", "poll.poll_id") > F.struct(
        "polled_at", "poll_id"
    )
    return (
        join_summary(schedule, latest, SECTION_KEY, "left")
        .withColumn("poll", F.when(is_newer, F.col("poll")))
        .withColumns(
            {name: F.coalesce(f"poll.{name}", name) for name in update_columns}
        )
        .selectExpr(*schedule.columns)
    )


def _merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Within `keys`, merge adjacent periods with equal seat counts and close each open period where the next begins."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    seats = F.struct("capacity", "actual")
    continues_previous = (
        F.lag(F.when(F.isnull("valid_to"), seats)).over(window).eqNullSafe(seats)
    )
    return (
        periods.withColumn("opens", ~continues_previous)
        .withColumn("period", F.count_if("opens").over(window))
        .groupBy(*keys, "period", "capacity", "actual")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("n_polls").alias("n_polls"),
        )
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(window))
        )
    )


def seat_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each section's seat counts. `valid_to` is null for the current period."""
    readings = (
        filter_valid_polls(polls)
        .groupBy(*SECTION_KEY, "polled_at")
        .agg(
            F.max_by("capacity", "poll_id").alias("capacity"),
            F.max_by("actual", "poll_id").alias("actual"),
        )
        .selectExpr(
            "*",
            "polled_at AS valid_from",
            "timestamp(NULL) AS valid_to",
            "1L AS n_polls",
            f"{_POLL_HOUR_SQL} AS hour",
        )
    )
    # Only an hour's first and last periods can merge across hours; the rest are final and keep their hourly partition.
    hourly = _merge_adjacent_periods(readings, [*SECTION_KEY, "hour"]).withColumn(
        "hour", F.expr("if(period = 1 OR valid_to IS NULL, NULL, hour)")
    )
    history = _merge_adjacent_periods(hourly, [*SECTION_KEY, "hour"])
    return history.select(
        *SECTION_KEY, "valid_from", "valid_to", "capacity", "actual", "n_polls"
    )


def seat_alerts(polls: DataFrame) -> DataFrame:
    """Return the polls at which a section "filled" or "reopened". A section counts as open before its first poll."""
    window = Window.partitionBy(*SECTION_KEY, "hour").orderBy("polled_at", "poll_id")
    states = (
        filter_valid_polls(polls)
        .select("poll_id", *SECTION_KEY, "code", "polled_at", is_full().alias("full"))
        .distinct()
    )
    # An hour's first poll follows the last poll of an earlier hour, so only these boundary polls change partition.
    return (
        states.withColumn("hour", F.expr(_POLL_HOUR_SQL))
        .withColumns(
            {
                "was_full": F.lag("full").over(window),
                "next": F.lead("full").over(window),
            }
        )
        .withColumn("hour", F.expr("if(was_full IS NULL OR next IS NULL, NULL, hour)"))
        .withColumn(
            "was_full", F.coalesce("was_full", F.lag("full").over(window), F.lit(False))
        )
        .filter("full != was_full")
        .selectExpr(
            "poll_id",
            *SECTION_KEY,
            "code",
            "polled_at",
            "if(full, 'filled', 'reopened') AS alert",
        )
    )


def registration_pace(
    polls: DataFrame, day_offsets: Sequence[int] = CHECKPOINT_DAYS
) -> DataFrame:
    """Sum seats offered and taken per course as of each day offset from 00:00 UTC on the first of the term's month."""
    snapshots = [
        F.max(
            F.when(
                F.col("since_start") <= offset * MICROS_PER_DAY,
                F.struct(
                    "polled_at",
                    "poll_id",
                    "capacity",
                    "actual",
                    F.lit(offset).alias("day_offset"),
                ),
            )
        )
        for offset in day_offsets
    ]
    term_start_micros = F.unix_date(term_start_date()).cast("bigint") * MICROS_PER_DAY
    return (
        filter_valid_polls(polls)
        .withColumn("since_start", F.unix_micros("polled_at") - term_start_micros)
        .groupBy(*SECTION_KEY, "code")
        .agg(F.array_compact(F.array(*snapshots)).alias("states"))
        .select("semester", "code", F.inline("states"))
        .groupBy("semester", "code", "day_offset")
        .agg(
            F.count("*").alias("sections"),
            F.sum("capacity").alias("seats"),
            F.sum("actual").alias("taken"),
        )
    )


def daily_registration(polls: DataFrame) -> DataFrame:
    """Count polls (total, failed and late) and sections (polled and full) per UTC day, term and subject.

    Each metric counts distinct ids. They are deduplicated in a single step, so this also works on a stream.
    """
    is_late = (
        F.unix_micros("landed_at") - F.unix_micros("polled_at")
        > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    poll_id = F.col("poll_id").cast("string")
    section_id = F.col("crn")
    metrics = {
        "polls": poll_id,
        "failed_polls": F.when(F.expr("capacity IS NULL OR actual IS NULL"), poll_id),
        "late_polls": F.when(is_late, poll_id),
        "sections": section_id,
        "full_sections": F.when(is_full(), section_id),
    }
    return (
        polls.withColumns(
            {"poll_date": utc_date("polled_at"), "subject": extract_subject()}
        )
        .select(
            *SUBJECT_DAY_KEY,
            F.posexplode(F.array(*metrics.values())).alias("figure", "id"),
        )
        .filter("id IS NOT NULL")
        .distinct()
        .groupBy(*SUBJECT_DAY_KEY)
        .agg(
            *(
                F.expr(f"count_if(figure = {index}) AS {name}")
                for index, name in enumerate(metrics)
            )
        )
    )
