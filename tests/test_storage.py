import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from termgrid import schemas
from termgrid.jobs import exports, ingest, lookups, merges
from termgrid.sources import files, scratch, snapshots, text_files
from termgrid.sources.snapshots import Draft, PublicationConflict, current_snapshot
from termgrid.sources.tables import BY_TERM, Layout, read_table, write_table
from tests.builders import (
    row_multiset,
    day,
    make_df,
    read_output_files,
    page,
    row,
    section_html,
    timetable,
)


def test_term_partition_values_round_trip_as_strings(spark, tmp_path):
    rows = [
        row(semester=term, levels=None, room="")
        for term in ("201609", "0099", "", "a/b=c %41", "1e3")
    ]
    assert row_multiset(
        write_table(str(tmp_path / "t"), timetable(spark, *rows), BY_TERM)
    ) == row_multiset(rows)


def test_missing_table_or_store_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, str(tmp_path / "nowhere"), schemas.SCHEDULE)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        current_snapshot(spark, str(tmp_path / "nowhere"))


def test_export_writes_header_per_file_and_replaces_previous_export(
    spark, week, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "EXPORT_RECORDS_PER_FILE", 2)
    assert exports.export_schedule(week.coalesce(1), str(tmp_path)).count() == 7
    headers = [lines[0] for lines in read_output_files(spark, tmp_path, "export")]
    assert len(headers) >= 4 and set(headers) == {";".join(schemas.SCHEDULE.names)}

    edge_case = row(
        None,
        semester="#1",
        title=' a;"b"\n',
        crn="",
        levels="back\\slash ",
        credits=0.0001,
        room="\tx",
    )
    (record,) = exports.export_schedule(
        timetable(spark, edge_case), str(tmp_path)
    ).collect()
    assert record.line == (
        '#1;" a;""b""\n";;CSCI 1060U;back\\slash ;0.0001;North Campus;1;100;90;None;None;None;None;M;\tx;'
        "Sep 08, 2016;Dec 05, 2016;Lecture;Ann Ash;None;None"
    )


def test_credits_are_exported_without_scientific_notation(spark, tmp_path):
    expected = [
        "3.0",
        "0.0",
        "0.001",
        "0.00025",
        "-0.0000001",
        "2500000.5",
        "10000000.0",
        "12345678.25",
    ]
    schedule = timetable(spark, *(row(credits=float(text)) for text in expected))
    records = exports.export_schedule(schedule, str(tmp_path)).collect()
    assert sorted(record.line.split(";")[5] for record in records) == sorted(expected)


def test_extract_replaces_previous_extract(week, tmp_path):
    assert exports.extract_subjects(week, str(tmp_path)).count() == 7
    assert (
        exports.extract_subjects(
            week, str(tmp_path), ["ph", "Math"], "201609, 201701"
        ).count()
        == 1
    )
    assert exports.extract_subjects(week, str(tmp_path), terms=["201701"]).count() == 0


def test_interrupted_publish_leaves_previous_snapshot_current(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    root = str(tmp_path)
    first_df, second_df = (
        make_df(spark, "listing_pages", [page(1, *[section_html()] * copies)])
        for copies in (1, 2)
    )
    first = ingest.publish_snapshot(first_df, root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "write_lookups", interrupt)
        ingest.publish_snapshot(second_df, root)
    assert snapshots.latest_version(spark, root) == first.version
    assert current_snapshot(spark, root).read("schedule").count() == 1

    second = ingest.publish_snapshot(second_df, root)
    assert snapshots.versions(spark, root) == [first.version, second.version]
    row_counts = {
        name: current_snapshot(spark, root).read(name).count()
        for name in second.outputs
    }
    lookup_counts = {
        "slots": 24,
        "days": 1,
        "rooms": 1,
        "search_text": 2,
        "occupancy": 6,
        "availability": 27,
    }
    assert row_counts == {"schedule": 2, "rejects": 0, **lookup_counts}
    assert first.read("occupancy").count() == 3


def test_publish_conflicts_when_another_writer_commits_just_before_rename(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    original_move = files.move_if_absent
    stale_draft = Draft(spark, root)
    competing_draft = Draft(spark, root)

    def move_after_competing_publish(*args):
        monkeypatch.setattr(files, "move_if_absent", original_move)
        competing_draft.publish()
        return original_move(*args)

    monkeypatch.setattr(files, "move_if_absent", move_after_competing_publish)
    with pytest.raises(PublicationConflict, match="Another job"):
        stale_draft.publish()
    assert snapshots.versions(spark, root) == [competing_draft.version]


def test_exactly_one_concurrent_writer_commits_and_readers_see_only_its_snapshot(
    spark, tmp_path
):
    root = str(tmp_path)
    barrier = Barrier(6)
    commits = []
    observed = set()

    def try_publish(writer_id):
        draft = Draft(spark, root)
        draft.settings["writer"] = writer_id
        barrier.wait()
        try:
            draft.publish()
            commits.append((draft.number, writer_id))
        except PublicationConflict:
            pass
        current = current_snapshot(spark, root)
        observed.add((current.number, current.settings["writer"]))

    with ThreadPoolExecutor(barrier.parties) as pool:
        for _ in range(40):
            list(pool.map(try_publish, range(barrier.parties)))
    assert commits == [
        (snapshot.number, snapshot.settings["writer"])
        for snapshot in snapshots.history(spark, root)
    ]
    assert (
        len(commits) == 40
        and observed == set(commits)
        and not list(tmp_path.rglob("_pending*"))
    )


def test_draft_cannot_reuse_expired_version_number(spark, tmp_path):
    root = str(tmp_path)
    Draft(spark, root).publish()
    stale_draft = Draft(spark, root)
    for _ in range(2):
        Draft(spark, root).publish()
    for path in snapshots.superseded_paths(spark, root):
        shutil.rmtree(path)
    with pytest.raises(PublicationConflict):
        stale_draft.publish()


def test_list_names_preserves_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, str(tmp_path / "missing"))
        == []
    )
    for name in ("b, c", "a %41#?", "_hidden", ".hidden"):
        (tmp_path / name).touch()
    assert files.list_names(spark, str(tmp_path)) == ["a %41#?", "b, c"]


def test_replace_terms_overwrites_or_clears_only_given_partitions(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    draft.write(
        "t",
        timetable(spark, *(row(semester=term) for term in ("1", "2", "3", ""))),
        BY_TERM,
    )
    draft.publish()
    for terms, rows in (
        (["1", "2"], [row(semester="1", crn="a")]),
        ([""], [row(semester="", crn="b")]),
    ):
        draft = Draft(spark, str(tmp_path))
        draft.replace_terms("t", timetable(spark, *rows), terms)
        draft.publish()
    snapshot = current_snapshot(spark, str(tmp_path))
    assert sorted(row_multiset(snapshot.read("t"), "semester", "crn").elements()) == [
        ("", "b"),
        ("1", "a"),
        ("3", "40001"),
    ]


def test_appends_and_partition_overwrites_are_visible_to_spark_and_pyarrow(
    spark, tmp_path
):
    def publish(rows, replacing=()):
        with snapshots.publication(spark, str(tmp_path)) as draft:
            df = spark.createDataFrame(
                rows, "semester string, bucket string, value int"
            )
            draft.add("t", df, Layout(["semester", "bucket"]), replacing)
        return draft

    special_term = "a/b=c %41"
    first = publish(
        [
            ("1", "x", 1),
            ("1", "y", 2),
            (special_term, "x", 3),
            (special_term, "y", 4),
            ("", "x", 5),
        ]
    )
    publish([("1", "x", 6)])
    last = publish(
        [("1", "y", 7), ("", "y", 8)],
        replacing=[("1", "y"), (special_term, "x"), ("",)],
    )
    assert sorted(last.read("t").collect()) == [
        ("", 8),
        ("1", 1),
        ("1", 6),
        ("1", 7),
        (special_term, 4),
    ]
    arrow_tables = [
        pq.ParquetFile(file).read()
        for path in last.paths("t")
        for file in Path(path).glob("*.parquet")
    ]
    assert sorted(
        value for table in arrow_tables for value in table["value"].to_pylist()
    ) == [1, 4, 6, 7, 8]
    superseded = snapshots.superseded_paths(spark, str(tmp_path))[2:]
    assert len(superseded) == 3 and all(
        path.startswith(first.path("t")) and Path(path).is_dir() for path in superseded
    )
    assert not set(superseded) & set(last.paths("t"))


def test_default_extract_logs_excluded_terms(spark, tmp_path, caplog):
    assert (
        exports.extract_subjects(
            timetable(spark, row(), row(semester="202105")), str(tmp_path)
        ).count()
        == 1
    )
    assert "202105" in caplog.text


def test_superseded_files_are_listed_but_never_removed(spark, week, tmp_path):
    root = str(tmp_path)
    exports.extract_subjects(week, root)
    exports.export_schedule(week, root)
    previous_snapshot = current_snapshot(spark, root)
    previous_files = set(tmp_path.rglob("*"))
    exports.export_schedule(week, root)
    version_dirs = [str(path) for path in sorted((tmp_path / "versions").iterdir())[:2]]
    assert snapshots.superseded_paths(spark, root) == [
        *version_dirs,
        previous_snapshot.path("export"),
    ]
    assert previous_files < set(tmp_path.rglob("*"))


def test_ingest_drops_stale_lookups_but_keeps_other_outputs(spark, week, tmp_path):
    root = str(tmp_path)
    pages = make_df(spark, "listing_pages", [page(1, section_html())])
    exports.export_schedule(week, root)
    lookups.build_lookup_tables(week, root)
    ingest.ingest_schedule(pages, root)
    assert set(current_snapshot(spark, root).outputs) == {
        "export",
        "schedule",
        "rejects",
    }


def test_seat_poll_merge_is_order_independent_and_updates_lookups(spark, tmp_path):
    root = str(tmp_path)
    pages = make_df(
        spark,
        "listing_pages",
        [page(1, section_html()), page(2, section_html(), semester="201509")],
    )
    published_df = ingest.publish_snapshot(pages, root).read("schedule")
    base_poll = {
        "semester": "201609",
        "crn": "40001",
        "code": "CSCI 1060U",
        "polled_at": day(0),
        "landed_at": day(0),
    }
    for poll_id in (2, 1, 2):
        polls = make_df(
            spark,
            "seat_polls",
            [base_poll | {"poll_id": poll_id, "capacity": 100 + poll_id, "actual": 7}],
        )
        updated_df = merges.apply_seat_polls(published_df, polls, root)
        assert row_multiset(updated_df, "semester", "capacity", "poll_id") == {
            ("201609", 102, 2): 1,
            ("201509", 100, None): 1,
        }
    *_, previous_snapshot, snapshot = snapshots.history(spark, root)
    assert snapshot.read("rooms").first().capacity == 102
    for name in ("schedule", "availability", "occupancy", "search_text"):
        rewritten = set(snapshot.outputs[name]["folders"]) - set(
            previous_snapshot.outputs[name]["folders"]
        )
        assert {folder.split("/")[1] for folder in rewritten} == {"semester=201609"}
    assert row_multiset(snapshot.read("availability"), "semester") == {
        ("201509",): 24,
        ("201609",): 24,
    }


def test_stale_draft_cannot_be_published(spark, tmp_path):
    stale_draft = Draft(spark, str(tmp_path))
    Draft(spark, str(tmp_path)).publish()
    with pytest.raises(RuntimeError):
        stale_draft.publish()


def test_versions_increase_despite_clock_skew(spark, tmp_path):
    (tmp_path / "versions" / "0000000001").mkdir(parents=True)
    (tmp_path / "versions" / "0000000001" / "snapshot.json").write_text(
        '{"version": "29990101T000000.000000Z"}'
    )
    Draft(spark, str(tmp_path)).publish()
    assert snapshots.latest_version(spark, str(tmp_path)) == "29990101T000000.000001Z"


def test_scratch_tables_are_written_to_checkpoint_dir(spark, week):
    paths = scratch.materialise(week).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_temporary_tables_removes_only_tables_created_in_context(spark, week):
    existing_df = scratch.materialise(week)
    with scratch.temporary_tables(spark):
        paths = [
            path
            for df in scratch.materialise_all(week, existing_df)
            for path in df.inputFiles()
        ]
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert existing_df.count() == 7


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(yarn_session)
