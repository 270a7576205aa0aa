"""Check physical plan properties that results and timings on small tables would not reveal."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from termgrid import plans
from termgrid.functions.codes import in_subjects
from termgrid.jobs import exports, ingest, lookups
from termgrid.operators import enrolment, listings, rooms, search
from termgrid.operators.room_finder import RoomSearch, free_rooms
from termgrid.operators.skew import join_summary
from termgrid.sources import landing
from termgrid.sources.snapshots import Draft
from termgrid.sources.tables import BY_TERM, load, load_schedule, write_table
from tests.builders import row_multiset, make_df, page, row, section_html, timetable
from tests.metering import plans_run, rows_made


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    yield set_conf
    set_conf(dict(original_conf))


@pytest.mark.parametrize(
    "name",
    [
        "rooms.free_rooms",
        "rooms.room_availability",
        "rooms.room_request_windows",
        "rooms.larger_room_options",
        "search.search_hits_strict",
        "staff.staffing_mix",
        "scheduling.room_double_bookings",
        "graph.instructor_edges",
    ],
)
def test_all_joins_are_equi_joins_when_auto_broadcast_is_disabled(
    spark, tiny_dir, configure, plan_of, monkeypatch, name
):
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        captured_plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    captured_plans.append(plan_of(plans.catalog()[name](spark, tiny_dir)))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapIn", "".join(captured_plans)
    )


def test_single_term_queries_use_partition_pruning(
    spark, week, tmp_path, configure, plan_of
):
    schedule = write_table(str(tmp_path / "timetable"), week, BY_TERM)
    lookup_tables = lookups.build_lookup_tables(schedule, str(tmp_path / "lookups"))
    for result in (
        free_rooms(
            schedule,
            RoomSearch("201609", avoid="csci1060"),
            lookup_tables["rooms"],
            lookup_tables["days"],
        ),
        search.search_courses(schedule, "201609", "lab"),
    ):
        scans = [line for line in plan_of(result).splitlines() if "/timetable]" in line]
        assert scans and all(
            re.search(r"PartitionFilters: \[[^]]*201609", scan) for scan in scans
        )


def test_occupancy_avoids_shuffle_and_prunes_columns(
    spark, tiny_dir, configure, plan_of
):
    plan = plan_of(rooms.occupancy(load_schedule(spark, tiny_dir)))
    assert not re.findall("Exchange|Join|title|instructor", plan)


def test_pages_are_parsed_once_before_any_shuffle(spark, tiny_dir, configure, plan_of):
    latest_pages = listings.get_latest_crawls(load(spark, tiny_dir, "listing_pages"))
    plan = plan_of(listings.build_timetable_rows(listings.parse_sections(latest_pages)))
    assert (plan.count("MapInArrow"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert plan.index("Exchange hashpartitioning") < plan.index("MapInArrow")


def test_join_summary_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "id"
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).distinct()
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_operators_leave_session_conf_unchanged(spark, tiny_dir, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    original_conf = spark.conf.getAll
    plans.catalog()["graph.instructor_components"](spark, tiny_dir).collect()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "rows_of", [enrolment.undergraduate_lectures, enrolment.lower_year_non_lectures]
)
def test_subject_filters_are_pushed_down(spark, tiny_dir, configure, plan_of, rows_of):
    plan = plan_of(rows_of(load_schedule(spark, tiny_dir), subjects="csci,phy"))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "StringStartsWith(code,CSCI )" in pushed_filters
        and "StringStartsWith(code,PHY )" in pushed_filters
    )


def test_in_subjects_matches_whole_first_token_for_any_number_of_subjects(spark):
    schedule = timetable(
        spark,
        *(
            row(code=code)
            for code in ("PHY 1U", "PHY", "PHYS 1U", "phy 1U", " 1U", "A B 1U")
        ),
    )
    subjects = ["phy", "A B", *(f"S{n}" for n in range(1500))]
    assert set(row_multiset(schedule.filter(in_subjects(subjects)), "code")) == {
        ("PHY 1U",),
        ("PHY",),
    }
    assert schedule.filter(in_subjects([])).count() == 0


@pytest.mark.parametrize("open_writers", ["0", "8"])
def test_subject_filter_uses_data_skipping_within_term_partition(
    spark, tmp_path, configure, open_writers
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": open_writers})
    codes = spark.range(300_000).selectExpr(
        "concat('S', pmod(hash(id), 200), ' ', id % 9, 'U') AS code"
    )
    stored_df = exports.extract_subjects(
        codes.selectExpr("*", "'201609' AS semester"), str(tmp_path)
    )
    with rows_made(spark) as row_counts:
        rows = stored_df.filter(in_subjects("s7")).collect()
    assert (
        len(rows) == codes.filter("code LIKE 'S7 %'").count()
        and len(rows) <= row_counts["read"] <= len(rows) + 2000
    )
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in tmp_path.rglob("*.parquet")
        )
        >= 6
    )


def test_partitioned_occupancy_write_avoids_sort(spark, week, tmp_path, configure):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    original_conf = spark.conf.getAll
    slots = rooms.occupancy(week)
    with plans_run(spark) as executed_plans:
        stored_df = write_table(str(tmp_path / "cells"), slots, BY_TERM)
    assert executed_plans and not any(
        name == "Sort" for plan in executed_plans for name, _ in plan
    )
    assert (
        row_multiset(stored_df, *slots.columns) == row_multiset(slots, *slots.columns)
        and spark.conf.getAll == original_conf
    )


def test_indexing_shuffles_texts_not_postings(spark, tmp_path):
    schedule = timetable(spark, *(row(title="word " * n) for n in range(1, 200)))
    index_tokens, _ = lookups._incremental_index_steps(
        Draft(spark, str(tmp_path)), schedule
    )
    with plans_run(spark) as executed_plans:
        index_tokens()
    assert (
        0
        < max(row_count for plan in executed_plans for _, row_count in plan)
        <= schedule.count()
    )


def test_publish_does_not_sort_lookup_tables_by_term(spark, tmp_path, configure):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    with plans_run(spark) as executed_plans:
        ingest.publish_snapshot(
            make_df(spark, "listing_pages", [page(1, section_html())]), str(tmp_path)
        )
    plan_nodes = [
        [name for name, _ in plan if name in ("Sort", "Generate", "Exchange")]
        for plan in executed_plans
    ]
    assert ["Generate", "Exchange"] in plan_nodes and not any(
        names[:2] == ["Sort", "Generate"] for names in plan_nodes
    )


def test_page_compaction_does_not_sort_input_splits(spark, tmp_path):
    pages = make_df(
        spark, "listing_pages", [page(n % 3, section_html()) for n in range(6)]
    )
    with plans_run(spark) as executed_plans:
        assert landing.compact_pages(pages, str(tmp_path)) == 3
    assert [name for name, _ in executed_plans[-1] if name in ("Sort", "Exchange")] == [
        "Sort",
        "Exchange",
    ]
