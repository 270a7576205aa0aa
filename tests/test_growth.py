"""Test that work scales linearly with table size for batch jobs and with micro-batch size for streams."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from random import Random

import pytest

from termgrid import schemas
from termgrid.plans import rooms, search
from termgrid.sources.tables import stream_table
from termgrid.streaming import intake, refresh, seats
from tests.builders import (
    day,
    meeting_table,
    page,
    row,
    seats_table,
    section_html,
    timetable,
    write_tables,
)
from tests.metering import rows_made, get_query_row_counts
from tests.test_streams import LandingFolder, assert_lookups_match_schedule


def university(scale):
    """Generate rooms, courses and requests in proportion to `scale`.

    Most searches share a common keyword, and many room requests use broad wildcard patterns.
    """
    random = Random(scale)
    buildings = [f"b{n:04}x" for n in range(8 * scale)]
    requests = [
        {"request_id": n, "received_at": day(0), "semester": "201609"}
        for n in range(40 * scale)
    ]
    schedule_rows = [
        row(
            f"{8 + n % 9}:00-{9 + n % 9}:00",
            code=f"ART {n:05}U",
            title=f"topic{n // 5:04}y studies",
            room=f"Main Campus Hall {random.choice(buildings)} {n % 10}",
            weekday=random.choice("MTWRF"),
        )
        for n in range(400 * scale)
    ]

    def make_wildcard_pattern():
        return "".join(random.choice([letter, "_"]) for letter in "main campus hall")

    def make_keywords():
        topic = f"topic{random.randrange(80 * scale):04}y"
        trigrams = (
            word[start : start + 3]
            for word in ("lecture", "studies", "campus")
            for start in [random.randrange(4)]
        )
        return random.choice(
            [f"+lecture {topic}", f"lecture {topic}", " +".join(["", *trigrams])]
        )

    return {
        "class_schedule": schedule_rows,
        "room_requests": [
            req
            | {
                "room": random.choice(
                    [make_wildcard_pattern(), random.choice(buildings)]
                )
            }
            for req in requests
        ],
        "search_requests": [req | {"keywords": make_keywords()} for req in requests],
    }


@pytest.mark.parametrize(
    "query", [rooms.room_request_replies, search.search_request_replies]
)
def test_row_counts_scale_linearly_with_input_size(spark, tmp_path_factory, query):
    def measure_row_counts(data_dir):
        with rows_made(spark) as row_counts:
            query(spark, data_dir).collect()
        return row_counts

    data_dirs = [
        write_tables(tmp_path_factory.mktemp("university"), university(scale))
        for scale in (1, 10)
    ]
    small, large = ThreadPoolExecutor().map(measure_row_counts, data_dirs)
    assert all(
        0 < large[metric] <= 15 * small[metric]
        for metric in ("read", "joined", "wrote")
    ), (small, large)


def polls(batch):
    """Generate seat polls for 50 new sections, plus a late-arriving poll for a section from the previous batch."""
    crns = [*range(50 * batch, 50 * batch + 50), 50 * batch - 1]
    base_poll = {
        "semester": "202109",
        "code": "ART 1U",
        "landed_at": day(batch),
        "capacity": 20,
        "actual": 20,
    }
    return [
        base_poll | {"poll_id": 100 * batch + n, "crn": str(crn), "polled_at": day(-n)}
        for n, crn in enumerate(crns)
    ]


def pages(batch):
    """Generate the next ten listing pages of a single crawl, adding one new room per batch."""

    def build_section(n):
        meeting = meeting_table(room=f"Hall {n % 5}" if n else f"Annex {batch}")
        return section_html(
            f"Art - {100 * batch + n} - ART 1000U - 001", seats_table() + meeting
        )

    return [
        page(10 * batch + n, *map(build_section, range(10 * n, 10 * n + 10)))
        for n in range(10)
    ]


@pytest.fixture(scope="module")
def long_runs(spark, tmp_path_factory):
    def measure_stream(folder, table, make_batch, start_query):
        """Run 20 micro-batches and return the landing folder and row counts for the 3rd, 6th, 12th and 20th."""
        feed = LandingFolder(spark, folder, table)
        batch_metrics = []
        query = start_query(
            stream_table(spark, str(feed.folder), schemas.TABLES[table]),
            root=feed.root,
            interval="0 seconds",
        )
        try:
            for batch in range(20):
                feed.land(make_batch(batch))
                query.processAllAvailable()
                if batch in (2, 5, 11, 19):
                    batch_metrics.append(
                        get_query_row_counts(spark, f"{query.runId}\nbatch = {batch}")
                    )
        finally:
            query.stop()
        return feed, batch_metrics

    initial = timetable(
        spark, *(row(semester="201509", crn=str(n)) for n in range(3000))
    )
    jobs = {
        "refresh": (
            "listing_pages",
            pages,
            partial(refresh.keep_timetable_current, initial=initial),
        ),
        "intake": ("listing_pages", pages, intake.PAGE_INTAKE.keep),
        "seats": ("seat_polls", polls, seats.LATEST_SEATS.keep),
        "alerts": ("seat_polls", polls, seats.SEAT_ALERTS.keep),
        "daily": ("seat_polls", polls, seats.DAILY_REGISTRATION.keep),
    }
    with ThreadPoolExecutor(len(jobs)) as pool:
        return {
            name: pool.submit(measure_stream, tmp_path_factory.mktemp(name), *job)
            for name, job in jobs.items()
        }


@pytest.mark.parametrize("stream", ["refresh", "intake", "seats", "alerts", "daily"])
def test_micro_batch_row_counts_stay_bounded(long_runs, stream):
    _, (baseline, *later_batches) = long_runs[stream].result()
    for counts in later_batches:
        assert all(
            counts[key] <= 1.25 * baseline[key] < 5000 for key in ("read", "wrote")
        ), (baseline, later_batches)
        assert counts["wrote"] > 0 and (counts["read"] > 0) == (stream == "refresh")


@pytest.mark.parametrize(
    "name", ["schedule", "availability", "occupancy", "search_text"]
)
def test_read_plan_is_single_scan_after_twenty_batches(long_runs, capsys, name):
    feed, _ = long_runs["refresh"].result()
    feed.read(name).explain()
    assert re.findall("Scan|Join|Exchange|Union", capsys.readouterr().out) == ["Scan"]


def test_lookups_match_full_rebuild_after_twenty_batches(long_runs):
    assert_lookups_match_schedule(long_runs["refresh"].result()[0])
