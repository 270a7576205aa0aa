"""Room assignment, exam scheduling and timetable repair have many valid solutions, so these tests check constraints."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import combinations, permutations, product
from random import Random

import pytest

from termgrid.operators import exams, repair, room_assignment
from termgrid.plans import plain_sql
from termgrid.sources.tables import load_schedule
from tests.builders import row_multiset, collect_dicts, row, timetable, write_tables
from tests.comparison import connect

MEETING_COLUMNS = ("semester", "code", "crn", "weekday", "start_minute", "end_minute")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a schedule skewed towards one subject, cohort and instructor, with more classes than rooms."""
    rng = Random(5)
    times = ["8:00-9:00", "8:30-10:00", "9:00-10:00", "10:00-11:00"]
    rows = [
        row(
            rng.choice(times),
            crn=str(n),
            code=f"{rng.choice(['CSCI', 'CSCI', 'CSCI', 'PHY'])} {rng.choice('1112')}{n:03}U",
            room=rng.choice(["TBA", f"Hall {rng.randrange(70)}"]),
            capacity=rng.choice([20, 20, 40, 60]),
            instructor=rng.choice(
                ["Ann Ash", f"Name {rng.randrange(40)}", f"Name {rng.randrange(40)}"]
            ),
        )
        for n in range(400)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {"class_schedule": rows})


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def described_rows(data_dir):
    return (
        connect(data_dir).sql(plain_sql("described_rows")).to_arrow_table().to_pylist()
    )


def overlap(a, b):
    return a["start_minute"] < b["end_minute"] and b["start_minute"] < a["end_minute"]


def max_capacity_by_key(rows, *key_columns):
    return {
        tuple(r[name] for name in key_columns): r["capacity"]
        for r in sorted(rows, key=lambda r: r["capacity"])
    }


def assert_valid_room_assignments(result, rows):
    rows_with_rooms = [r for r in rows if r["in_real_room"]]
    capacities = max_capacity_by_key(rows_with_rooms, "room")
    rooms_by_subject = defaultdict(set)
    bookings = defaultdict(list)
    assignments = defaultdict(list)
    for r in rows_with_rooms:
        rooms_by_subject[r["subject"]].add(r["room"])
        bookings[r["semester"], r["weekday"], r["room"]] += [r] if r["is_timed"] else []
    required_seats = max_capacity_by_key(
        [r for r in rows if r["room"] == "TBA" and r["is_timed"]], *MEETING_COLUMNS
    )
    assert row_multiset(result, *MEETING_COLUMNS, "seats") == {
        (*key, seats): 1 for key, seats in required_seats.items()
    }

    for meeting in result:
        assignments[
            meeting["semester"], meeting["weekday"], meeting["new_room"]
        ].append(meeting)
    for meeting in result:
        day = meeting["semester"], meeting["weekday"]
        available_rooms = {
            room
            for room in rooms_by_subject[meeting["code"].split(" ")[0]]
            if capacities[(room,)] >= meeting["seats"]
            and not any(
                other is not meeting and overlap(meeting, other)
                for other in bookings[*day, room] + assignments[*day, room]
            )
        }
        assert (
            meeting["new_room"] in available_rooms
            if meeting["new_room"]
            else not available_rooms
        )


def test_missing_rooms_are_assigned_wherever_possible(spark, any_dir):
    result = room_assignment.assign_missing_rooms(load_schedule(spark, any_dir))
    assert_valid_room_assignments(collect_dicts(result), described_rows(any_dir))


def test_low_initial_probe_count_misses_no_assignments(spark, crowded_dir):
    result = room_assignment.assign_missing_rooms(
        load_schedule(spark, crowded_dir), first_probes=1
    )
    assert_valid_room_assignments(collect_dicts(result), described_rows(crowded_dir))


def assert_valid_exam_schedule(result, rows):
    conflict_groups, conflicts = defaultdict(set), {}
    for r in (r for r in rows if r["schtype"] == "Lecture"):
        conflicts[r["semester"], r["code"]] = set()
        for group_key in (
            ("cohort", r["cohort"]),
            ("staff", r["is_named"] and r["instructor"]),
        ):
            if group_key[1]:
                conflict_groups[r["semester"], group_key].add(
                    (r["semester"], r["code"])
                )
    for members in conflict_groups.values():
        for course in members:
            conflicts[course] |= members - {course}
    assert row_multiset(result, "semester", "code", "conflicts") == {
        (*course, len(r)): 1 for course, r in conflicts.items()
    }
    periods = {(exam["semester"], exam["code"]): exam["period"] for exam in result}
    for course, neighbours in conflicts.items():
        assert periods[course] == min(
            set(range(1, len(neighbours) + 2))
            - {periods[other] for other in neighbours}
        )


def test_exams_are_assigned_earliest_conflict_free_period(spark, any_dir):
    assert_valid_exam_schedule(
        collect_dicts(exams.assign_exam_periods(load_schedule(spark, any_dir))),
        described_rows(any_dir),
    )


def test_exam_schedule_is_valid_when_cohort_exceeds_block_size(spark, crowded_dir):
    result = exams.assign_exam_periods(
        load_schedule(spark, crowded_dir), block_courses=70
    )
    assert_valid_exam_schedule(collect_dicts(result), described_rows(crowded_dir))


def test_cohorts_sharing_an_instructor_are_scheduled_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    rows = [
        row(code=f"S{cohort} 1{n:03}U", instructor="TBA" if n else "Ann Ash")
        for cohort, n in product(range(100), range(101))
    ]
    data_dir = write_tables(tmp_path, {"class_schedule": rows})
    original_place = exams._place_ready_courses
    calls = []
    monkeypatch.setattr(
        exams,
        "_place_ready_courses",
        lambda *args: calls.append(1) or original_place(*args),
    )
    assert_valid_exam_schedule(
        collect_dicts(exams.assign_exam_periods(load_schedule(spark, data_dir))),
        described_rows(data_dir),
    )
    assert len(calls) <= 5


@pytest.fixture(scope="module")
def repairs(spark, sample_dir, messy_dir, crowded_dir):
    def run_repair(data_dir):
        return collect_dicts(repair.repair_timetable(load_schedule(spark, data_dir)))

    with ThreadPoolExecutor() as pool:
        return {
            data_dir: pool.submit(run_repair, data_dir)
            for data_dir in (sample_dir, messy_dir, crowded_dir)
        }


def meeting_key(meeting):
    return *(meeting[name] for name in MEETING_COLUMNS), meeting["room"]


def get_placement(meeting, prefix):
    return {
        name: meeting[prefix + name] for name in ("room", *MEETING_COLUMNS[-3:])
    } | {"id": meeting["class_id"]}


def test_repaired_timetable_has_no_conflicts(repairs, any_dir):
    instructors = defaultdict(set)
    date_ranges = defaultdict(set)
    result = repairs[any_dir].result()
    class_ids = {meeting_key(m): m["class_id"] for m in result}
    for r in (
        r for r in described_rows(any_dir) if r["in_real_room"] and r["is_timed"]
    ):
        instructors[meeting_key(r)] |= {r["instructor"]} if r["is_named"] else set()
        bounds = r["first_date"], r["last_date"]
        date_ranges[class_ids[meeting_key(r)]].add(
            (min(bounds), max(bounds)) if all(bounds) else (date.min, date.max)
        )
    assert row_multiset(result, *MEETING_COLUMNS, "room") == dict.fromkeys(
        instructors, 1
    )

    def has_conflict(a, b):
        dates_overlap = any(
            x[0] <= y[1] and y[0] <= x[1]
            for x, y in product(date_ranges[a["id"]], date_ranges[b["id"]])
        )
        return a["id"] != b["id"] and overlap(a, b) and dates_overlap

    def find_conflicting_classes(prefix):
        bookings = defaultdict(list)
        for m in (m for m in result if m[f"{prefix}room"]):
            for resource in [
                ("room", m[f"{prefix}room"]),
                ("section", m["crn"]),
                *instructors[meeting_key(m)],
            ]:
                bookings[m["semester"], m[f"{prefix}weekday"], resource].append(
                    get_placement(m, prefix)
                )
        return {
            booking["id"]
            for group in bookings.values()
            for pair in combinations(group, 2)
            if has_conflict(*pair)
            for booking in pair
        }

    original_conflicts = find_conflicting_classes("")
    assert original_conflicts and not find_conflicting_classes("new_")
    assert {
        m["class_id"] for m in result if m["reason"] not in (None, "wasted_seats")
    } < original_conflicts
    for m in (m for m in result if m["action"] != "unplaced"):
        assert (
            m["new_end_minute"] - m["new_start_minute"]
            == m["end_minute"] - m["start_minute"]
        )
        assert m["new_size"] >= m["seats"]
        assert (m["action"] == "kept") == (m["reason"] is None)


def test_rescheduled_lectures_do_not_overlap_other_cohort_courses(repairs, any_dir):
    new_placements = {
        meeting_key(m): get_placement(m, "new_") for m in repairs[any_dir].result()
    }
    lectures_by_cohort_day = defaultdict(list)
    for r in (
        r
        for r in described_rows(any_dir)
        if r["is_timed"] and r["cohort"] and r["schtype"] == "Lecture"
    ):
        placement = new_placements.get(meeting_key(r), r | {"id": None})
        was_moved = (placement["weekday"], placement["start_minute"]) != (
            r["weekday"],
            r["start_minute"],
        )
        if placement["weekday"] is not None:
            lectures_by_cohort_day[
                r["semester"], r["cohort"], placement["weekday"]
            ].append(placement | {"code": r["code"], "moved": was_moved})
    for a, b in (
        pair
        for lectures in lectures_by_cohort_day.values()
        for pair in permutations(lectures, 2)
    ):
        assert not (
            a["moved"]
            and a["code"] != b["code"]
            and a["id"] != b["id"]
            and overlap(a, b)
        )


def test_repair_respects_dates_and_sections_and_picks_smallest_suitable_room(spark):
    spare_rooms = [
        row(
            "19:00-20:00",
            crn=f"s{n}",
            instructor="TBA",
            room=f"Spare {n}",
            capacity=100 + n,
        )
        for n in range(300)
    ]
    morning_bookings = [
        r | row("8:00-10:00", crn=r["crn"], instructor="TBA", room=r["room"])
        for r in spare_rooms[:70]
    ]
    schedule = timetable(
        spark,
        *spare_rooms,
        *morning_bookings,
        row(crn="autumn", dateend="Oct 15, 2016"),
        row("8:10-9:00", crn="winter", datestart="Oct 20, 2016"),
        row("8:40-10:00", crn="all term", instructor="Bo Birch"),
        row("12:10-13:00", crn="split", instructor="TBA"),
        row("12:40-14:00", crn="split", instructor="TBA", room="Spare 0"),
        row(
            "13:00-16:00",
            crn="rival",
            code="CSCI 1200U",
            instructor="TBA",
            room="Virtual",
        ),
        row(
            "16:00-17:00",
            crn="handful",
            instructor="TBA",
            room="Spare 100",
            capacity=10,
        ),
        row("17:00-18:00", crn="cosy", instructor="TBA", room="Den", capacity=12),
    )
    moved = [
        m
        for m in collect_dicts(repair.repair_timetable(schedule))
        if m["action"] != "kept"
    ]
    assert sorted(
        row_multiset(moved, "crn", "reason", "new_room", "new_start_minute")
    ) == [
        ("all term", "room_clash", "Spare 70", 8 * 60 + 40),
        ("handful", "wasted_seats", "Den", 16 * 60),
        ("split", "section_clash", "Spare 0", 10 * 60 + 40),
    ]


def test_repair_minimises_moves_in_simple_cases(spark):
    schedule = timetable(
        spark,
        row("9:00-12:00", crn="long", instructor="Al Alder"),
        row("9:00-10:00", crn="early"),
        row("9:00-10:00", crn="cross-listed", code="MATH 1060U"),
        row("10:00-11:00", crn="late", instructor="Bo Birch"),
        row(
            "10:40-11:30",
            crn="double-booked",
            instructor="Bo Birch",
            room="Small",
            capacity=20,
        ),
        row("14:00-15:00", crn="elsewhere", instructor="TBA", room="Spare"),
        row("14:00-15:00", crn="crowd", instructor="TBA", room="Aula", capacity=500),
        row("16:00-17:00", crn="handful", instructor="TBA", room="Aula", capacity=15),
    )
    result = collect_dicts(repair.repair_timetable(schedule, "201609"))
    assert Counter(m["action"] for m in result)["kept"] == 5
    moved = row_multiset(
        [m for m in result if m["action"] != "kept"],
        "crn",
        "action",
        "reason",
        "new_room",
        "new_start_minute",
    )
    assert sorted(moved) == [
        ("double-booked", "new_time", "instructor_clash", "Small", 11 * 60 + 10),
        ("handful", "new_room", "wasted_seats", "Small", 16 * 60),
        ("long", "new_room", "room_clash", "Spare", 9 * 60),
    ]


def test_large_room_pool_is_assigned_without_probing(spark, tmp_path, monkeypatch):
    rng = Random(5)
    times = ["8:10-9:30", "9:00-11:00", "9:30-10:15", "8:00-12:00"]
    bookings = [
        row(rng.choice(times), crn=f"h{n}", room=f"Hall {n}", capacity=10 + n % 40)
        for n in range(600)
    ]
    unassigned = [
        row(rng.choice(times), crn=f"n{n}", room="TBA", capacity=rng.randint(5, 55))
        for n in range(500)
    ]
    tuesday_meeting = row(crn="lone", room="TBA", weekday="T", capacity=33)
    data_dir = write_tables(
        tmp_path, {"class_schedule": [*bookings, *unassigned, tuesday_meeting]}
    )
    monkeypatch.setattr(
        room_assignment, "_proposals", lambda *_: pytest.fail("A large pool was probed")
    )
    result = collect_dicts(
        room_assignment.assign_missing_rooms(load_schedule(spark, data_dir))
    )
    assert_valid_room_assignments(result, described_rows(data_dir))
    capacities = {booking["room"]: booking["capacity"] for booking in bookings}
    assert [
        capacities[meeting["new_room"]]
        for meeting in result
        if meeting["crn"] == "lone"
    ] == [33]
