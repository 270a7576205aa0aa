"""Reply to a stream of room availability requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termgrid.jobs.replies import error_message
from termgrid.operators.room_requests import (
    WeeklyOccupancy,
    answer_matched,
    replies_with_first_window,
    match_weeks,
)
from termgrid.operators.rooms import (
    RoomChoice,
    course_weeks,
    observed_days,
    observed_terms,
    room_profile,
    room_weeks,
)
from termgrid.sources.scratch import materialise, materialise_all
from termgrid.streaming.batches import append_to_log, read_log, start

REPLY_SCHEMA = (
    "request_id bigint, status string, total bigint, "
    "weekday string, start_time string, room string, campus string, error string"
)


def read_replies(spark: SparkSession, root: str) -> DataFrame:
    """Read all committed replies, one per request."""
    return read_log(spark, root, "replies", StructType.fromDDL(REPLY_SCHEMA)).drop(
        "batch_id"
    )


def keep_replying(
    requests: DataFrame,
    schedule: DataFrame,
    root: str,
    interval: str | None = None,
    rooms: RoomChoice = RoomChoice(),
) -> StreamingQuery:
    """Deduplicate requests and reply to each with its free window count and earliest window, or an error.

    Replies do not reserve rooms, so requests are independent. The timetable is read once at startup, and each batch
    reads the precomputed weekly occupancy per room and term.
    """
    summaries = (
        summarise(schedule)
        for summarise in (observed_days, room_weeks, course_weeks, observed_terms)
    )
    profile_df, days_df, *occupancy_dfs = materialise_all(
        room_profile(schedule, *rooms), *summaries
    )

    def write_replies(batch_df: DataFrame, batch_id: int) -> None:
        replies_df = replies_with_first_window(
            answer_matched(
                match_weeks(
                    materialise(batch_df),
                    WeeklyOccupancy(*occupancy_dfs),
                    profile_df,
                    days_df,
                )
            )
        )
        append_to_log(
            root,
            "replies",
            replies_df.select("*", error_message(F.col("total"))),
            batch_id,
        )

    return start(requests.dropDuplicates(["request_id"]), root, write_replies, interval)
