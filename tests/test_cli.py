import re
from pathlib import Path

import pytest

from termgrid.cli import main
from termgrid.sources.snapshots import current_snapshot
from tests.builders import read_output_json, read_output_table, row, timetable


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    """Return a CLI runner that expands `@name` to an input table path and `./name` to a path under `tmp_path`."""

    def expand_arg(arg):
        if arg.startswith("@"):
            return f"{tiny_dir}/{arg[1:]}.parquet"
        return str(tmp_path / arg) if arg.startswith("./") else arg

    def run_command(line):
        main([expand_arg(arg) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_landing_to_query_results(spark, run, tmp_path):
    assert "pages landed" in run("land --pages @listing_pages --out ./landing")
    run("scan --folder ./landing --terms 202109 --out ./crawl")
    version = run("publish --pages ./crawl --store ./store --subjects csci,chem")
    assert run("version --store ./store") == version
    assert "CSCI 1060U" in run(
        "search --schedule ./store --term 202109 --keywords csci1060"
    )

    run("lookups --schedule ./store --out ./lookups")
    run(
        "free-rooms --schedule ./store --lookup-tables ./lookups --term 202109 --hours 2 --weekdays f --out ./found"
    )
    windows = read_output_json(spark, tmp_path / "found", "free-rooms")
    assert {(window["weekday"], window["j"] - window["i"]) for window in windows} == {
        ("F", 3)
    }


def test_room_filters_and_disabled_course_limit(spark, run, tmp_path):
    rows = [
        row(code=f"ART {n}U", room=f"{60 + n % 2} King St", campus="Downtown")
        for n in range(120)
    ]
    timetable(spark, *rows).write.parquet(str(tmp_path / "t"))
    output = run(
        "free-rooms --schedule ./t --term 201609 --campus downtown --exclude-room 61%"
    )
    assert "60 King St" in output and "61 King St" not in output
    run(
        "publish-timetable --schedule ./t --store ./store --room-campus town --exclude-room 60%"
    )
    assert [
        room.room
        for room in read_output_table(spark, tmp_path / "store", "rooms").collect()
    ] == ["61 King St"]
    run(
        "search --schedule ./store --lookup-tables ./store --term 201609 --keywords art --max-courses 0 --out ./found"
    )
    assert len(read_output_json(spark, tmp_path / "found", "search")) == 120


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("ingest --pages @listing_pages --terms all --out ./x", "schedule"),
        ("export --schedule @class_schedule --out ./x", "export"),
        ("extract --schedule @class_schedule --subjects phy --out ./x", "extract"),
        (
            "upsert-sections --schedule @class_schedule --pages @listing_pages --store ./x",
            "versions",
        ),
        (
            "apply-polls --schedule @class_schedule --polls @seat_polls --store ./x",
            "versions",
        ),
        (
            "room-replies --room-requests @room_requests --schedule @class_schedule --out ./x",
            "room_replies",
        ),
        (
            "search-replies --search-requests @search_requests --schedule @class_schedule --out ./x",
            "search_replies",
        ),
        ("load-roster --uploads @roster_uploads --out ./x", "roster"),
        (
            "workload --schedule @class_schedule --roster @staff_roster --academic-years @academic_years --out ./x",
            "labs",
        ),
        (
            "refresh --incoming-pages @listing_pages --schedule @class_schedule --store ./x",
            "versions",
        ),
        (
            "plan-students --schedule @class_schedule --terms 202109 --subjects csci --out ./x",
            "student_timetables",
        ),
        (
            "watch-requests --incoming-room-requests @room_requests --schedule @class_schedule --out ./x",
            "replies",
        ),
    ],
)
def test_command_writes_output(run, tmp_path, line, written):
    run(line)
    assert any((tmp_path / "x" / written).iterdir())


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("timetable --schedule @class_schedule --subject phy", "PHY "),
        (
            "growth --schedule @class_schedule --entry-courses @entry_courses --subjects csci --since 2020",
            "first_year",
        ),
        ("cohorts --schedule @class_schedule --patterns @staff_patterns", "undergrads"),
        ("staffing --schedule @class_schedule --patterns @staff_patterns", "sessional"),
        (
            "staffing --schedule @class_schedule --patterns @staff_patterns --subjects phy",
            "PHY",
        ),
        (
            "audit-rooms --schedule @class_schedule --inventory @room_inventory",
            "unused",
        ),
        ("edges --schedule @class_schedule", "weight"),
    ],
)
def test_command_prints_results(run, line, shown):
    assert shown in run(line)


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("watch-intake --incoming-pages @listing_pages", "page_intake"),
        ("watch-seats --incoming-polls @seat_polls", "latest_seats"),
        ("watch-alerts --incoming-polls @seat_polls", "seat_alerts"),
        ("watch-registration --incoming-polls @seat_polls", "daily_registration"),
    ],
)
def test_show_prints_streaming_output_table(run, line, table):
    run(f"{line} --store ./x")
    assert re.search(r"\|202\d0\d +\|", run(f"show --store ./x --name {table}"))


def test_end_to_end_from_bundled_pages_to_indexed_snapshot(spark, run, tmp_path):
    assert "pages bundled" in run("bundle --pages @listing_pages --out ./archive")
    assert run("publish --pages ./archive --store ./store --terms 202109") < run(
        "index --store ./store"
    )
    assert (
        read_output_table(spark, tmp_path / "store", "search_tokens")
        .filter("token = 'csci1060u'")
        .count()
        == 1
    )


def test_resolves_current_and_superseded_output_paths(run):
    first, second = (
        run("extract --schedule @class_schedule --subjects phy --out ./x")
        for _ in range(2)
    )
    assert (
        run("path --store ./x --name extract") == second
        and Path(second.strip()).is_dir()
    )
    assert run("superseded --store ./x").endswith(first)
    assert "PHY " in run("show --store ./x --name extract")


def test_catalog_queries_run_by_name(run, tiny_dir):
    assert "utilisation" in run(
        f"query --name rooms.room_utilisation --data {tiny_dir}"
    )


def test_upsert_roster_accepts_csv_files(spark, run, tmp_path):
    # Synthetic name and email address.
    (tmp_path / "staff list.csv").write_text(
        "Ash,Ann,Teaching,ann@staff.example,Science\r\n"
    )
    run("upsert-roster --roster @staff_roster --uploads ./*.csv --store ./store")
    assert (
        current_snapshot(spark, str(tmp_path / "store"))
        .read("roster")
        .filter("lastname = 'Ash'")
        .count()
        == 1
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("export --schedule ./missing --out ./x", "no stored table"),
        (
            "free-rooms --schedule @class_schedule --term 201609 --hours 0",
            "covers no slot",
        ),
        ("query --name nothing --data ./x", "rooms.free_rooms"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)
