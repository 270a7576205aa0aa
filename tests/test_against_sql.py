"""Check that every query expressible in SQL exactly matches its reference SQL on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termgrid import plans
from tests.comparison import assert_matches_sql

QUERIES = {name.partition(".")[2]: query for name, query in plans.catalog().items()}

# Overrides for SQL statements that are named after their result rather than the job that produces it.
STATEMENT_NAMES = {
    "apply_seat_polls": "polled_schedule",
    "build_lookup_tables": "lookup_table_sizes",
    "bundled_page_scan": "bundled_pages",
    "class_calendar": "section_teaching_time",
    "export_schedule": "export_records",
    "landed_page_scan": "landed_pages",
    "parse_room_requests": "parsed_room_requests",
    "stream_daily_registration": "daily_registration",
    "stream_latest_seats": "latest_seats",
    "stream_page_intake": "page_intake",
    "stream_room_replies": "first_room_offers",
    "stream_seat_alerts": "seat_alerts",
    "workload_reports": "workload_by_person",
}
STATEMENTS = {
    name: name for name in QUERIES if name in plans.sql_files()
} | STATEMENT_NAMES


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, messy_dir, empty_dir):
    """Check the selected queries concurrently and yield their futures by query name.

    On tables this small, running one query at a time would leave most cores idle.
    """

    def check_query(name):
        if name in STATEMENTS:
            for data_dir in (sample_dir, messy_dir, empty_dir):
                assert_matches_sql(
                    QUERIES[name](spark, data_dir),
                    data_dir,
                    plans.plain_sql(STATEMENTS[name]),
                )
        elif name == "publish_snapshot":
            assert sorted(
                row.n_rows for row in QUERIES[name](spark, empty_dir).collect()
            ) == [0, 0, 0, 0, 0, 0, 24]
        else:
            assert QUERIES[name](spark, empty_dir).collect() == []

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(check_query, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_handles_empty_tables(checks, name):
    checks[name].result()
