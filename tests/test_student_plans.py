from collections import defaultdict
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest

from termgrid.operators import student_plans
from termgrid.operators.section_choice import best_choice, leanest
from termgrid.operators.student_plans import (
    CLASS_TYPES,
    student_timetables,
    weekly_patterns,
)
from termgrid.plans import scheduling
from tests.builders import (
    TIME_COLUMNS,
    row_multiset,
    collect_dicts,
    read_rows,
    row,
    timetable,
)


def brute_force_max_courses(courses, occupied=frozenset()):
    """Return the maximum number of clash-free courses. A course is a list of components, each a set of minute sets."""
    if not courses:
        return 0
    max_courses = 0
    for sections in product(*courses[0]):
        if len(combined := occupied.union(*sections)) == len(occupied) + sum(
            map(len, sections)
        ):
            if (
                max_courses := max(
                    max_courses, 1 + brute_force_max_courses(courses[1:], combined)
                )
            ) == len(courses):
                return max_courses
    return max(max_courses, brute_force_max_courses(courses[1:], occupied))


def group_sections_by_cohort(rows):
    """Return the occupied (weekday, minute) pairs, nested by (term, cohort), course, class type and section."""
    cohorts = defaultdict(
        lambda: defaultdict(lambda: defaultdict(lambda: defaultdict(frozenset)))
    )
    for record in rows:
        subject, _, number = record["code"].partition(" ")
        if record["schtype"] in CLASS_TYPES and number:
            times = [record[name] for name in TIME_COLUMNS]
            minutes = (
                range(60 * times[0] + times[1], 60 * times[2] + times[3])
                if None not in times
                else ()
            )
            sections = cohorts[record["semester"], f"{subject} {number[0]}"][
                record["code"]
            ][record["schtype"]]
            sections[record["crn"]] |= {
                (record["weekday"], minute) for minute in minutes
            }
    return cohorts


@pytest.mark.parametrize("tables", ["tiny_dir", "messy_dir"])
def test_cohort_plans_are_clash_free_and_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plans = defaultdict(list)
    for record in collect_dicts(scheduling.student_timetables(spark, data_dir)):
        plans[record["semester"], record["cohort"]].append(record)
    cohorts = group_sections_by_cohort(read_rows(data_dir, "class_schedule"))
    assert plans.keys() == cohorts.keys()
    for cohort, courses in cohorts.items():
        plan, selected_sections = plans[cohort], [
            record for record in plans[cohort] if record["crn"] is not None
        ]
        assert sorted((r["code"], r["schtype"]) for r in plan) == sorted(
            (c, t) for c in courses for t in courses[c]
        )
        selected_codes = {record["code"] for record in selected_sections}
        assert len(selected_sections) == sum(
            len(courses[code]) for code in selected_codes
        )
        minutes = [
            dict(courses[record["code"]][record["schtype"]])[record["crn"]]
            for record in selected_sections
        ]
        assert not any(first & second for first, second in combinations(minutes, 2))
        options = [
            [set(sections.values()) for sections in components.values()]
            for components in courses.values()
        ]
        max_courses = brute_force_max_courses(
            sorted(options, key=lambda components: sum(map(len, components)))
        )
        assert {(record["n_courses"], record["n_taken"]) for record in plan} == {
            (len(courses), max_courses)
        }
        assert len(selected_codes) == max_courses


def test_plan_maximises_course_count_and_allows_adjacent_or_untimed_sections(spark):
    schedule = timetable(
        spark,
        row("9:00-11:00", code="ART 1001U", crn="long"),
        row("9:00-10:00", code="ART 1002U", crn="early"),
        row("10:00-11:00", code="ART 1003U", crn="late"),
        row("10:59-12:00", code="ART 1003U", crn="clashing lab", schtype="Laboratory"),
        row("11:00-12:00", code="ART 1003U", crn="lab", schtype="Laboratory"),
        row(None, code="ART 1004U", crn="untimed"),
        row("10:30-9:30", code="ART 1005U", crn="backwards"),
        row("9:00-10:00", code="ART 1006U", crn="thesis", schtype="Thesis/Project"),
        row("9:00-10:00", code="ART", crn="no cohort"),
    )
    plan = student_timetables(schedule).orderBy("code", "schtype").collect()
    assert [record.crn for record in plan] == [
        None,
        "early",
        "lab",
        "late",
        "untimed",
        "backwards",
    ]
    assert {(record.cohort, record.n_courses, record.n_taken) for record in plan} == {
        ("ART 1", 5, 4)
    }


def test_weekly_patterns_deduplicates_sections_with_same_times(spark):
    schedule = timetable(
        spark, *(row(f"{8 + n % 5}:00-{9 + n % 5}:00", crn=str(n)) for n in range(5000))
    )
    assert weekly_patterns(schedule).count() == 5


@pytest.mark.parametrize("seed", range(60))
def test_search_matches_brute_force(seed):
    rng = Random(seed)

    def make_component():
        return {
            frozenset(rng.sample(range(12), rng.randint(0, 3)))
            for _ in range(rng.randint(1, 3))
        }

    courses = [
        [make_component() for _ in range(rng.randint(1, 3))]
        for _ in range(rng.randint(1, 8))
    ]
    masks = [
        tuple(
            leanest(sum(1 << m for m in option) for option in component)
            for component in course
        )
        for course in courses
    ]
    selection = best_choice({str(n): components for n, components in enumerate(masks)})
    assert not any(
        first & second for first, second in combinations(sum(selection.values(), ()), 2)
    )
    assert len(selection) == brute_force_max_courses(courses)


def test_large_cohorts_are_solved_without_exhaustive_search():
    hour_masks = tuple(1 << hour for hour in range(30))
    assert len(best_choice({str(n): (hour_masks,) for n in range(60)})) == 30
    assert len(best_choice({str(n): ((3 << n,),) for n in range(101)})) == 51


def test_plan_cohorts_handles_cohorts_sharing_and_spanning_batches():
    lecture = {
        "semester": "201609",
        "schtype": "Lecture",
        "meetings": [{"weekday": "M", "start": 500, "end": 560}],
    }
    patterns = [
        lecture | {"cohort": code[:5], "code": code, "crn": code}
        for code in ("ART 11", "ART 12", "ART 21")
    ]
    (plan,) = student_plans._plan_cohorts(
        map(pa.RecordBatch.from_pylist, (patterns[:1], patterns[1:]))
    )
    assert row_multiset(plan.to_pylist(), "cohort", "n_courses", "n_taken") == {
        ("ART 1", 2, 1): 2,
        ("ART 2", 1, 1): 1,
    }
