"""Test that streams match batch results regardless of arrival order, batch boundaries, failures and replays."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termgrid import schemas
from termgrid.jobs import ingest, lookups
from termgrid.operators import rooms, search
from termgrid.operators.weeks import merge_week_masks
from termgrid.plans import plain_sql, streams
from termgrid.sources import files, snapshots
from termgrid.sources.tables import load_schedule, stream_table
from termgrid.streaming import intake, refresh, room_replies, seats
from tests import plain_listing
from tests.builders import (
    arrow_table,
    row_multiset,
    day,
    make_df,
    meeting_table,
    page,
    read_rows,
    row,
    seats_table,
    section_html,
    timetable,
    write_tables,
)
from tests.comparison import assert_matches_sql


class LandingFolder:
    """A landing folder that a test fills one file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "landing"
        self.table = table
        self.root = str(folder / "store")
        self.folder.mkdir()

    def land(self, rows):
        """Add a Parquet file atomically, since a running stream may list the folder at any time."""
        pq.write_table(arrow_table(self.table, rows), self.folder / "_landing")
        (self.folder / "_landing").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def run(self, job, *inputs):
        stream = stream_table(
            self.spark, str(self.folder), schemas.TABLES[self.table], files_per_batch=1
        )
        job(stream, *inputs, self.root).awaitTermination()

    def read(self, name):
        return snapshots.current_snapshot(self.spark, self.root).read(name)


def deliver_with_failures(landing, rows, monkeypatch, commit_target, job, *inputs):
    """Deliver shuffled rows in three batches, failing the second just before and just after its output is committed."""
    rows = random.Random(1).sample(rows, len(rows))
    original_commit = getattr(*commit_target)

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_commit(*args)
        raise InterruptedError

    landing.land(rows[0::3])
    landing.run(job, *inputs)
    landing.land(rows[1::3])
    for failing_commit in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(*commit_target, failing_commit)
            landing.run(job, *inputs)
    landing.land(rows[2::3])
    landing.run(job, *inputs)


@pytest.mark.parametrize(
    ("live", "table"),
    [
        (seats.LATEST_SEATS, "seat_polls"),
        (seats.SEAT_ALERTS, "seat_polls"),
        (seats.DAILY_REGISTRATION, "seat_polls"),
        (intake.PAGE_INTAKE, "listing_pages"),
    ],
)
def test_live_tables_match_reference_sql_after_failures(
    spark, messy_dir, tmp_path, monkeypatch, live, table
):
    landing = LandingFolder(spark, tmp_path, table)
    assert live.read(spark, landing.root).collect() == []
    deliver_with_failures(
        landing,
        read_rows(messy_dir, table),
        monkeypatch,
        (files, "move_if_absent"),
        live.keep,
    )
    assert_matches_sql(live.read(spark, landing.root), messy_dir, plain_sql(live.name))
    assert files.list_names(spark, f"{landing.root}/{live.name}") == [
        f"batch_id={n}" for n in range(3)
    ]


def test_seat_alert_state_is_keyed_by_day_and_late_polls_update_alerts(spark, tmp_path):
    def make_poll(poll_id, day_offset, actual):
        times = {"polled_at": day(day_offset), "landed_at": day(40)}
        return {
            "poll_id": poll_id,
            "semester": "1",
            "crn": "1",
            "code": "A",
            **times,
            "capacity": 9,
            "actual": actual,
        }

    landing = LandingFolder(spark, tmp_path, "seat_polls")
    landing.land([make_poll(n, n / 100, 9 * (1000 <= n < 2050)) for n in range(3000)])
    landing.land([make_poll(-1, 9.995, 9), make_poll(-2, 25.005, 9)])
    landing.run(seats.SEAT_ALERTS.keep)
    alerts = (
        seats.SEAT_ALERTS.read(spark, landing.root)
        .orderBy("polled_at")
        .select("poll_id", "alert")
        .collect()
    )
    assert alerts == [
        (-1, "filled"),
        (2050, "reopened"),
        (-2, "filled"),
        (2501, "reopened"),
    ]
    assert (
        spark.read.format("statestore").load(f"{landing.root}/checkpoint").count() == 30
    )
    assert spark.read.parquet(f"{landing.root}/seat_alerts/batch_id=1").count() == 2


def test_room_requests_are_answered_exactly_once(
    spark, messy_dir, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "room_requests")
    requests = read_rows(messy_dir, "room_requests")
    schedule = load_schedule(spark, messy_dir)
    deliver_with_failures(
        landing,
        requests,
        monkeypatch,
        (room_replies, "append_to_log"),
        room_replies.keep_replying,
        schedule,
    )
    replies = room_replies.read_replies(spark, landing.root)
    assert_matches_sql(replies.drop("error"), messy_dir, plain_sql("first_room_offers"))
    assert all(
        (reply.error is None) == (reply.status == "ok") for reply in replies.collect()
    )


def expected_refreshed_rows(data_dir):
    pages = read_rows(data_dir, "listing_pages")
    crawled_terms = {record["semester"] for record in pages}
    unchanged = [
        record
        for record in read_rows(data_dir, "class_schedule")
        if record["semester"] not in crawled_terms
    ]
    return unchanged + plain_listing.timetable_rows(
        plain_listing.get_latest_pages(pages)
    )


def test_refresh_in_one_batch(spark, sample_dir):
    assert row_multiset(streams.stream_refresh(spark, sample_dir)) == row_multiset(
        expected_refreshed_rows(sample_dir)
    )


def test_refresh_keeps_timetable_lookups_and_rejects_consistent(
    spark, messy_dir, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "listing_pages")
    pages = read_rows(messy_dir, "listing_pages")
    initial_df = load_schedule(spark, messy_dir)
    deliver_with_failures(
        landing,
        pages,
        monkeypatch,
        (snapshots.Draft, "publish"),
        refresh.keep_timetable_current,
        initial_df,
    )
    assert row_multiset(landing.read("schedule")) == row_multiset(
        expected_refreshed_rows(messy_dir)
    )
    assert_lookups_match_schedule(landing)
    rejected = [
        s
        for s in plain_listing.parse_pages(plain_listing.get_latest_pages(pages))
        if s["reason"]
    ]
    assert row_multiset(
        landing.read("rejects"), "page_id", "pos", "reason"
    ) == row_multiset(rejected, "page_id", "pos", "reason")


def test_lookups_update_when_rooms_are_added_removed_or_change_campus(spark, tmp_path):
    def make_page(page_id, room, crawl, campus="North Campus"):
        tables = seats_table() + meeting_table(room=room)
        return page(
            page_id, section_html(tables=tables, detail=f"UNI - {campus}"), crawl=crawl
        )

    landing = LandingFolder(spark, tmp_path, "listing_pages")
    landing.land([page(1, html=None)])
    landing.land(
        [make_page(2, "Shed", 0), make_page(3, "Annex", 0), make_page(4, "Hall", 0)]
    )
    landing.land([make_page(5, "Hall", 1), make_page(6, "Barn", 1, "Farm")])
    landing.land(
        [
            make_page(7, "Annex", 1),
            make_page(8, "Hall", 1),
            make_page(9, "Barn", 1),
            make_page(10, "Hall UA1350", 1),
        ]
    )
    initial_rows = [
        row(semester="201509"),
        *(
            row(semester="201509", room=name, campus="Farm")
            for name in ("Shed", "Barn")
        ),
    ]
    landing.run(refresh.keep_timetable_current, timetable(spark, *initial_rows))
    assert landing.read("schedule").count() == 9
    assert_lookups_match_schedule(landing)


def assert_lookups_match_schedule(landing):
    schedule = landing.read("schedule")
    lookup_builders = {
        "rooms": rooms.room_profile,
        "days": rooms.observed_days,
        "occupancy": rooms.occupancy,
        "availability": rooms.availability,
        "search_text": search.search_text,
    }
    for name, build_lookup in lookup_builders.items():
        expected = build_lookup(schedule)
        assert row_multiset(landing.read(name), *expected.columns) == row_multiset(
            expected, *expected.columns
        ), name


def test_published_room_availability_reflects_latest_crawls(
    spark, sample_dir, tmp_path
):
    refreshed_dir = write_tables(
        tmp_path, {"class_schedule": expected_refreshed_rows(sample_dir)}
    )
    availability = streams.stream_room_availability(spark, sample_dir)
    assert_matches_sql(availability, refreshed_dir, plain_sql("room_availability"))


def test_refresh_maintains_indexes_for_new_terms_days_and_pages(spark, tmp_path):
    def make_page(page_id, days, semester="201609"):
        return page(
            page_id,
            section_html(tables=seats_table() + meeting_table(days=days)),
            semester=semester,
        )

    landing = LandingFolder(spark, tmp_path, "listing_pages")
    ingest.publish_snapshot(
        make_df(
            spark, "listing_pages", [make_page(1, "M"), make_page(2, "W", "201509")]
        ),
        landing.root,
    )
    published_df = lookups.index_snapshot(spark, landing.root).read("schedule")
    for batch in (
        [make_page(3, "W")],
        [make_page(4, "F")],
        [make_page(5, "W"), make_page(6, "F", "201701")],
    ):
        landing.land(batch)
    landing.run(refresh.keep_timetable_current, published_df)
    assert_lookups_match_schedule(landing)
    schedule = landing.read("schedule")
    assert sorted(landing.read("room_weeks").collect()) == sorted(
        rooms.room_weeks(schedule).collect()
    )
    courses = (
        landing.read("course_weeks").groupBy("semester", "code").agg(merge_week_masks())
    )
    assert sorted(courses.collect()) == sorted(rooms.course_weeks(schedule).collect())
    postings = search.token_postings(search.search_text(schedule))
    assert set(landing.read("search_postings").collect()) == set(postings.collect())
    assert set(row_multiset(landing.read("search_tokens"), "semester", "token")) == set(
        row_multiset(postings, "semester", "token")
    )


def test_stale_pages_are_ignored_and_empty_crawl_clears_term(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "listing_pages")
    initial_df = timetable(spark, row(crn="stored"), row(semester="201509"))
    latest_page = page(1, section_html(), crawl=5)
    for batch in (
        [latest_page],
        [latest_page, page(2, section_html(), section_html(), crawl=4)],
    ):
        landing.land(batch)
        landing.run(refresh.keep_timetable_current, initial_df)
        assert row_multiset(landing.read("schedule")) == row_multiset(
            [row(), row(semester="201509")]
        )
    assert len(snapshots.versions(spark, landing.root)) == 1
    landing.land([page(3, html=None, crawl=6)])
    landing.run(refresh.keep_timetable_current, initial_df)
    assert row_multiset(landing.read("schedule")) == row_multiset(
        [row(semester="201509")]
    )
    assert set(row_multiset(landing.read("availability"), "semester")) == {("201509",)}


def test_refresh_of_existing_store_adds_new_room_to_every_term(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "listing_pages")
    initial_pages = [page(1, section_html(), semester="201509")]
    published_df = ingest.publish_snapshot(
        make_df(spark, "listing_pages", initial_pages), landing.root
    ).read("schedule")
    landing.land(
        [page(2, section_html(tables=seats_table() + meeting_table(room="Annex 1")))]
    )
    landing.run(refresh.keep_timetable_current, published_df)
    expected_counts = {
        (term, room): 24
        for term in ("201509", "201609")
        for room in ("Hall UA1350", "Annex 1")
    }
    assert (
        row_multiset(landing.read("availability"), "semester", "room")
        == expected_counts
    )


def test_stream_with_trigger_interval_stays_active(spark, messy_dir, tmp_path):
    landing = LandingFolder(spark, tmp_path, "seat_polls")
    polls = read_rows(messy_dir, "seat_polls")
    query = seats.LATEST_SEATS.keep(
        stream_table(spark, str(landing.folder), schemas.POLLS),
        landing.root,
        "1 second",
    )
    try:
        for batch in (polls[:100], polls[100:]):
            landing.land(batch)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        seats.LATEST_SEATS.read(spark, landing.root),
        messy_dir,
        plain_sql("latest_seats"),
    )
