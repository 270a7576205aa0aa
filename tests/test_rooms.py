from dataclasses import replace
from datetime import date

import pytest

from termgrid.jobs import lookups, replies
from termgrid.operators import room_requests, rooms
from termgrid.operators.room_finder import RoomSearch, earliest_free_slots, free_rooms
from tests.builders import (
    row_multiset,
    day,
    make_df,
    read_output_json,
    read_output_table,
    row,
    timetable,
)

ONE_HOUR_SEARCH = RoomSearch("201609")


def test_room_profile_and_slot_counts_for_sample_week(week):
    profile = row_multiset(rooms.room_profile(week), "room_short", "flex", "capacity")
    assert sorted(profile) == [("UA1350", 2, 120), ("UB2000", 1, 20)]
    assert rooms.occupancy(week).count() == 17
    assert rooms.availability(week).count() == 102
    assert rooms.free_slots(rooms.room_days(week)).count() == 85


def test_slot_table(spark):
    slots = [tuple(slot) for slot in rooms.slot_table(spark).collect()]
    assert (len(slots), slots[0], slots[1], slots[-1]) == (
        24,
        (0, 8, 0, 8, 30),
        (1, 8, 30, 9, 0),
        (23, 19, 30, 20, 0),
    )


def test_slot_masks_match_interval_overlap_at_boundaries(spark):
    minutes = [
        0,
        420,
        479,
        480,
        481,
        509,
        510,
        511,
        700,
        1169,
        1170,
        1199,
        1200,
        1201,
        1439,
    ]
    intervals = [(start, end) for start in minutes for end in minutes]
    rows = [
        row(f"{s // 60}:{s % 60}-{e // 60}:{e % 60}", code=f"{s}-{e}")
        for s, e in intervals
    ]
    expected = [
        (f"{s}-{e}", i)
        for s, e in intervals
        for i in range(24)
        if 510 + 30 * i > s and 480 + 30 * i < e
    ]
    assert sorted(
        row_multiset(rooms.occupancy(timetable(spark, *rows)), "code", "i").elements()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("changes", "windows"),
    [
        ({}, 80),
        ({"avoid": ["CSCI 1060U"]}, 71),
        ({"avoid": "3030, csci1060"}, 71),
        ({"avoid": "none9999"}, 80),
        ({"room": "ub_0%"}, 43),
        ({"campus": "south"}, 0),
        ({"weekdays": "w,f"}, 43),
        ({"min_flex": 2}, 37),
        ({"min_capacity": 121}, 0),
        ({"after": "18:45"}, 3),
        ({"before": "9:15"}, 2),
        ({"before": "0:00"}, 0),
        ({"hours": 1.25}, 75),
        ({"hours": 1.25, "truncate": True}, 80),
        ({"hours": 12}, 1),
        ({"hours": 40}, 0),
        ({"semester": "199909"}, 0),
    ],
    ids=str,
)
def test_free_rooms_applies_each_search_parameter(week, changes, windows):
    assert free_rooms(week, replace(ONE_HOUR_SEARCH, **changes)).count() == windows


@pytest.mark.parametrize(
    "changes",
    [
        {"semester": ""},
        {"hours": 0},
        {"hours": 0.4, "truncate": True},
        {"after": "noon"},
    ],
)
def test_room_search_rejects_invalid_parameters(changes):
    with pytest.raises(ValueError):
        replace(ONE_HOUR_SEARCH, **changes)


def test_windows_are_sorted_by_weekday_time_and_room(spark):
    schedule = timetable(
        spark,
        *(
            row(weekday=weekday, room=room)
            for weekday in "FRWTM"
            for room in ("b", "B", "a")
        ),
    )
    keys = [
        ("MTWRF".index(w.weekday), w.start_time, w.room)
        for w in free_rooms(schedule, ONE_HOUR_SEARCH).collect()
    ]
    assert len(keys) == 300 and keys == sorted(keys)
    earliest = earliest_free_slots(schedule, "201609", limit=4)
    assert sorted(row_multiset(earliest, "place", "i", "room")) == [
        (1, 3, "B"),
        (2, 3, "a"),
        (3, 3, "b"),
        (4, 4, "B"),
    ]


def test_room_profile_applies_campus_and_exclusion_filters(spark):
    schedule = timetable(
        spark,
        row(room="61 Mill St"),
        row(room="Quay 1", campus="Harbour"),
        row(campus=None),
    )
    assert list(row_multiset(rooms.room_profile(schedule), "room")) == [("61 Mill St",)]
    assert rooms.room_profile(schedule, exclude=["61%"]).count() == 0
    assert list(row_multiset(rooms.room_profile(schedule, campus="HARB"), "room")) == [
        ("Quay 1",)
    ]


def test_stored_lookups_are_overwritten_on_rerun_and_return_same_windows(
    spark, week, tmp_path
):
    lookups.build_lookup_tables(
        timetable(spark, row(semester="200709", room="Old", weekday="F")), str(tmp_path)
    )
    tables = lookups.build_lookup_tables(week, str(tmp_path))
    expected_counts = {
        "slots": 24,
        "days": 2,
        "rooms": 2,
        "search_text": 7,
        "occupancy": 17,
        "availability": 102,
    }
    assert {name: table.count() for name, table in tables.items()} == expected_counts
    stored_lookups = [
        read_output_table(spark, tmp_path, name) for name in ("rooms", "days")
    ]
    assert (
        free_rooms(week, ONE_HOUR_SEARCH, *stored_lookups).collect()
        == free_rooms(week, ONE_HOUR_SEARCH).collect()
    )


def test_single_day_booking_blocks_only_its_date(spark):
    schedule = timetable(
        spark, row("8:00-19:30", datestart="Oct 17, 2016", dateend="Oct 17, 2016")
    )
    free_slots = rooms.free_slots_by_date(
        schedule, "201609", date(2016, 10, 17), date(2016, 10, 24)
    )
    slot_counts = {
        record.class_date.day: len(record.free_slots) for record in free_slots.collect()
    }
    assert slot_counts == {17: 1} | dict.fromkeys(range(18, 25), 24)


def make_requests_df(spark, *requests):
    rows = (
        {"request_id": n, "received_at": day(0), "semester": "201609"} | params
        for n, params in enumerate(requests)
    )
    return make_df(spark, "room_requests", rows)


def test_long_duration_strings_are_parsed_without_precision_loss(spark):
    durations = ["1." + "0" * 400 + "1", "0" * 400 + "1.5", "9" * 18, "9" * 400]
    parsed = room_requests.parse_requests(
        make_requests_df(spark, *({"duration": text} for text in durations))
    )
    large_slot_count = 2 * int(durations[2])
    assert sorted(
        row_multiset(parsed, "request_id", "status", "slots", "slots_down")
    ) == [
        (0, "ok", 3, 2),
        (1, "ok", 3, 3),
        (2, "ok", large_slot_count, large_slot_count),
        (3, "invalid", None, None),
    ]


@pytest.mark.parametrize(("limit", "status"), [(80, "ok"), (79, "too_many")])
def test_max_windows_does_not_affect_total(spark, week, limit, status):
    answers = room_requests.answer_requests(
        make_requests_df(spark, {}), week, max_windows=limit
    )
    (reply,) = room_requests.replies_with_windows(answers).collect()
    assert (reply.status, reply.total, reply.windows is None) == (
        status,
        80,
        status != "ok",
    )


def test_writes_one_json_reply_per_request(spark, tmp_path):
    schedule = timetable(
        spark, *(row(room=f"Hall {n}", weekday="MTWRF"[n % 5]) for n in range(10))
    )
    requests = [
        {"room": "hall 0", "duration": "11"},
        {},
        {"semester": None},
        {"cap": "lots"},
        {"duration": "9" * 18},
    ]
    replies.reply_to_room_requests(
        make_requests_df(spark, *requests), schedule, str(tmp_path)
    )
    written_replies = read_output_json(spark, tmp_path, "room_replies")
    ok, too_many, no_term, invalid, too_long = sorted(
        written_replies, key=lambda reply: reply["request_id"]
    )
    starts = [(window["weekday"], window["start_time"]) for window in ok["windows"]]
    assert starts == [
        (weekday, time) for weekday in "TWRF" for time in ("08:00", "08:30", "09:00")
    ]
    assert ok["total"] == 12 and "error" not in ok
    assert (
        too_many["total"] == 1120
        and "1120" in too_many["error"]
        and "windows" not in too_many
    )
    assert no_term["error"] and invalid["error"] and "total" not in invalid
    assert (too_long["status"], too_long["total"], too_long["windows"]) == ("ok", 0, [])
