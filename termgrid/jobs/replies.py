"""Process batches of requests and write the replies as JSON."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.jobs.lookups import is_indexed
from termgrid.operators import search
from termgrid.operators.room_booking import book_rooms
from termgrid.operators.room_requests import (
    RequestResults,
    WeeklyOccupancy,
    answer_matched,
    answer_requests,
    match_weeks,
    replies_with_windows,
)
from termgrid.operators.rooms import RoomChoice, course_weeks, room_profile, room_weeks
from termgrid.session import run_concurrently
from termgrid.sources.scratch import materialise
from termgrid.sources.snapshots import Draft, current_snapshot, publication
from termgrid.sources.text_files import write_json

ERROR_MESSAGES = {
    "missing_semester": "No term was given.",
    "missing_keywords": "No keywords were given.",
    "invalid": "A duration, count or time could not be read.",
    "too_many": "%d windows match; narrow the request.",
}


def error_message(total: Column | None = None) -> Column:
    """Return the error message for a reply's `status`, or null if the status is "ok"."""
    message = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(ERROR_MESSAGES)), F.lit(list(ERROR_MESSAGES.values()))
        ),
        "status",
    )
    return (message if total is None else F.printf(message, total)).alias("error")


def _write_room_replies(
    draft: Draft, results: RequestResults, *extra_cols: Column
) -> DataFrame:
    output_rows = replies_with_windows(results).select(
        "*", error_message(F.col("total")), *extra_cols
    )
    write_json(draft.new_path("room_replies"), output_rows, keep_nulls=False)
    return results.replies


def _write_search_replies(
    draft: Draft,
    requests: DataFrame,
    matches: DataFrame,
    schedule: DataFrame,
    *extra_cols: Column,
) -> DataFrame:
    courses = materialise(matches.select("semester", "code").distinct())
    meetings = materialise(search.bulk_course_meetings(schedule, courses))
    replies = materialise(search.request_replies(requests, matches, meetings))
    output_rows = replies.select("*", error_message(), *extra_cols)
    run_concurrently(
        draft.spark,
        partial(
            write_json, draft.new_path("search_replies"), output_rows, keep_nulls=False
        ),
        partial(
            write_json,
            draft.new_path("course_meetings"),
            meetings.select("*", *extra_cols),
        ),
    )
    return replies


def reply_to_room_requests(
    requests: DataFrame,
    schedule: DataFrame,
    output_dir: str,
    room_choice: RoomChoice = RoomChoice(),
) -> DataFrame:
    """Write `room_replies`: one JSON reply per request, with either its total and sorted windows or an error."""
    with publication(requests.sparkSession, output_dir) as draft:
        return _write_room_replies(
            draft,
            answer_requests(requests, schedule, room_profile(schedule, *room_choice)),
        )


def reply_to_searches(
    requests: DataFrame,
    schedule: DataFrame,
    output_dir: str,
    strict: bool = False,
    max_courses: int | None = search.MAX_COURSES,
) -> DataFrame:
    """Write `search_replies`: one JSON reply per search, with either its course codes or an error.

    Many searches match the same courses, so their meetings are written once per term to `course_meetings`.
    """
    matches = search.find_courses(
        requests, search.search_text(schedule), strict, max_courses
    )
    with publication(requests.sparkSession, output_dir) as draft:
        return _write_search_replies(draft, requests, matches, schedule)


def reply_from_snapshot(
    root: str,
    room_requests: DataFrame,
    search_requests: DataFrame,
    output_dir: str,
    max_courses: int | None = search.MAX_COURSES,
) -> DataFrame:
    """Write room and search replies using only the current snapshot at `root`, tagging each with its `version`.

    The snapshot is opened once, so replies stay consistent even if a newer one is published during the run. Returns
    one row per `kind` and request, where `total` is the number of matching windows or meetings.

    An indexed snapshot provides precomputed weekly occupancy per room and term, and postings for the query tokens.
    Without indexes, these are derived from the snapshot's tables on every run; see `index_snapshot`.
    """
    spark = room_requests.sparkSession
    snapshot = current_snapshot(spark, root)
    version = F.lit(snapshot.version).alias("version")
    schedule = snapshot.read("schedule")
    if is_indexed(snapshot):
        corpus = search.TokenIndex(
            *map(snapshot.read, ("search_tokens", "search_postings", "search_text"))
        )
        occupancy = WeeklyOccupancy(
            snapshot.read("room_weeks"),
            courses := snapshot.read("course_weeks"),
            terms=courses,
        )
    else:
        corpus, occupancy = snapshot.read("search_text"), WeeklyOccupancy(
            room_weeks(schedule), course_weeks(schedule), schedule
        )

    def process_room_requests(draft: Draft) -> DataFrame:
        results = answer_matched(
            match_weeks(
                room_requests, occupancy, snapshot.read("rooms"), snapshot.read("days")
            )
        )
        replies = _write_room_replies(draft, results, version)
        return replies.selectExpr("'room' AS kind", "request_id", "status", "total")

    def process_searches(draft: Draft) -> DataFrame:
        matches = search.find_courses(search_requests, corpus, max_courses=max_courses)
        replies = _write_search_replies(
            draft, search_requests, matches, schedule, version
        )
        return replies.selectExpr("'search'", "request_id", "status", "n_meetings")

    with publication(spark, output_dir) as output:
        room_replies, search_replies = run_concurrently(
            spark,
            partial(process_room_requests, output),
            partial(process_searches, output),
        )
    return room_replies.union(search_replies).select("*", version)


def write_bookings(
    requests: DataFrame,
    schedule: DataFrame,
    output_dir: str,
    room_choice: RoomChoice = RoomChoice(),
) -> DataFrame:
    """Book a room for each request that can be satisfied, write `bookings`, and return the stored table."""
    with publication(requests.sparkSession, output_dir) as draft:
        return draft.write(
            "bookings",
            book_rooms(requests, schedule, room_profile(schedule, *room_choice)),
        )


def write_search_results(
    schedule: DataFrame,
    semester: str,
    keywords: str,
    output_dir: str,
    strict: bool = False,
    max_courses: int | None = search.MAX_COURSES,
) -> DataFrame:
    """Run one search, write the matching meetings to `search_results` in weekly order, and return them."""
    matches = search.find_meetings(schedule, semester, keywords, strict, max_courses)
    meetings = search.sort_meetings(materialise(matches))
    with publication(schedule.sparkSession, output_dir) as draft:
        write_json(draft.new_path("search_results"), meetings)
    return meetings
