"""Live tables built from seat polls. `keep` starts a table's streaming query, and `read` returns its current rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid import schemas
from termgrid.functions.clock import utc_date
from termgrid.functions.labels import is_full
from termgrid.operators import seats
from termgrid.streaming.batches import LiveTable

_SECTION_DAY_KEY = [*seats.SECTION_KEY, "poll_date"]


def _daily_transitions(polls: DataFrame) -> DataFrame:
    """Collect transitions (`turns`) per section and day: the first poll, plus each poll where it filled or reopened.

    A late poll can add or retract a transition, so the state holds all of the day's distinct polls. State per key is
    bounded to one day, regardless of how long a section is polled.
    """
    poll_struct = F.struct(
        "polled_at", "poll_id", "code", "capacity", "actual", is_full().alias("full")
    )
    return (
        seats.filter_valid_polls(polls)
        .withColumn("poll_date", utc_date("polled_at"))
        .groupBy(*_SECTION_DAY_KEY)
        .agg(F.sort_array(F.collect_set(poll_struct)).alias("polls"))
        .selectExpr(
            *_SECTION_DAY_KEY,
            "filter(polls, (poll, at) -> NOT poll.full <=> get(polls, at - 1).full) AS turns"
        )
    )


def _build_alerts(days: DataFrame) -> DataFrame:
    """Emit an alert per transition, skipping a day's first poll if the status is unchanged from the previous day."""
    return seats.seat_alerts(days.select(*seats.SECTION_KEY, F.inline("turns")))


# One row per section.
LATEST_SEATS = LiveTable(
    "latest_seats", schemas.POLLS, seats.SECTION_KEY, seats.latest_seats
)

# One row each time a section fills up or reopens.
SEAT_ALERTS = LiveTable(
    "seat_alerts", schemas.POLLS, _SECTION_DAY_KEY, _daily_transitions, _build_alerts
)

# One row per day, term and subject. A late poll updates the aggregates for its event date.
DAILY_REGISTRATION = LiveTable(
    "daily_registration", schemas.POLLS, seats.SUBJECT_DAY_KEY, seats.daily_registration
)
