"""Hand-computed examples that validate both the queries and their reference SQL."""

from datetime import date

from termgrid.operators import (
    calendar,
    clashes,
    enrolment,
    graph,
    instructors,
    room_planning,
    seats,
)
from tests.builders import row_multiset, day, make_df, row, timetable


def rows_of(df):
    return sorted(row_multiset(df, *df.columns).elements())


def test_subject_growth_counts_each_section_once(spark, week):
    entry_courses = make_df(
        spark, "entry_courses", [{"subject": "CSCI", "code": "CSCI 1060U"}]
    )
    assert rows_of(enrolment.subject_growth(week, entry_courses, subjects="csci")) == [
        ("CSCI", "first_year", "201609", 90),
        ("CSCI", "lab_or_tutorial", "2016", 1),
        ("CSCI", "total_in_lectures", "2016", 90),
    ]
    assert rows_of(enrolment.subject_growth(week, entry_courses, since="2017")) == []


def test_instructor_graph_excludes_placeholders(week):
    assert rows_of(graph.instructor_edges(graph.get_teaching_assignments(week))) == [
        ("Ann Ash", "Bo Birch", 1)
    ]


def test_overlapping_and_adjacent_classes(spark):
    schedule = timetable(
        spark,
        row("9:00-11:00", crn="1", room="A"),
        row("10:00-12:00", crn="2", room="B"),
        row("10:30-10:45", crn="3", room="A"),
        row("11:00-11:30", crn="4", room="A"),
    )
    assert rows_of(clashes.room_double_bookings(schedule)) == [
        ("201609", "A", "M", "1", "3", 15)
    ]
    assert rows_of(clashes.find_instructor_clashes(schedule)) == [
        ("201609", "Ann Ash", "M", 600, 690, 2)
    ]
    assert rows_of(room_planning.peak_room_demand(schedule)) == [
        ("201609", "North Campus", "M", 2, 600, 90)
    ]
    assert rows_of(instructors.contact_hours(schedule)) == [
        ("201609", "Ann Ash", 180, 1, 4, 180)
    ]


def test_clash_is_avoidable_if_another_section_fits(spark):
    schedule = timetable(
        spark,
        row(crn="1"),
        row(crn="2", weekday="T"),
        row(code="CSCI 1100U"),
        row("9:00-9:10", code="CSCI 1200U"),
    )
    assert [clash[1:] for clash in rows_of(clashes.find_course_clashes(schedule))] == [
        ("CSCI 1060U", "CSCI 1100U", 1, 2, False),
        ("CSCI 1060U", "CSCI 1200U", 1, 2, False),
        ("CSCI 1100U", "CSCI 1200U", 1, 1, True),
    ]


def test_classes_are_deduplicated_across_overlapping_date_ranges(spark):
    september = row(dateend="Sep 26, 2016")
    into_october = row(
        datestart="Sep 19, 2016", dateend="Oct 09, 2016", instructor="Bo Birch"
    )
    totals = calendar.summarise_teaching_time(
        calendar.explode_class_dates(timetable(spark, september, into_october))
    )
    assert rows_of(totals) == [
        ("201609", "40001", 4, date(2016, 9, 12), date(2016, 10, 3), 320)
    ]


def test_seat_history_and_alerts_span_hour_boundaries(spark):
    enrolled_by_minute = {
        0: 19,
        10: 20,
        20: 19,
        30: 20,
        50: 20,
        70: 20,
        80: 19,
        130: 19,
    }
    section = {
        "semester": "202109",
        "crn": "1",
        "code": "CSCI 1060U",
        "capacity": 20,
        "landed_at": day(1),
    }
    readings = [
        {"poll_id": minute, "polled_at": day(minute / 1440), "actual": n}
        for minute, n in enrolled_by_minute.items()
    ]
    polls = make_df(spark, "seat_polls", (section | reading for reading in readings))

    periods = [
        (period[3], period[5], period[6])
        for period in rows_of(seats.seat_history(polls))
    ]
    ends = [day(minute / 1440) for minute in (10, 20, 30, 80)]
    assert periods == [
        (ends[0], 19, 1),
        (ends[1], 20, 1),
        (ends[2], 19, 1),
        (ends[3], 20, 3),
        (None, 19, 2),
    ]
    alerts = sorted(row_multiset(seats.seat_alerts(polls), "poll_id", "alert"))
    assert alerts == [
        (10, "filled"),
        (20, "reopened"),
        (30, "filled"),
        (80, "reopened"),
    ]
