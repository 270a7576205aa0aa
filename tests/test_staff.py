"""Tests for the staff roster and staff reports. All names and email addresses are synthetic."""

import csv
import io
from itertools import combinations, product
from random import Random

import pytest

from termgrid import schemas
from termgrid.jobs import reports
from termgrid.jobs import roster as roster_jobs
from termgrid.operators import identity, instructors, roster, workload
from termgrid.plans import staff as queries
from tests.builders import (
    row_multiset,
    day,
    collect_dicts,
    make_df,
    read_output_files,
    read_output_table,
    read_rows,
    row,
    timetable,
)

ROSTER_FIELDS = schemas.ROSTER.names


def parse_valid_records(uploads):
    for upload in sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["upload_id"])
    ):
        records = list(csv.reader(io.StringIO(upload["csv_text"], newline="")))
        if all(len(fields) == 5 for fields in records) and len(
            {tuple(f[:2]) for f in records}
        ) == len(records):
            yield from (
                dict(zip(ROSTER_FIELDS, fields), upload_id=upload["upload_id"])
                for fields in records
            )


def make_uploads_df(spark, *csv_texts, first_id=0):
    rows = (
        {"upload_id": n, "uploaded_at": day(n), "csv_text": text}
        for n, text in enumerate(csv_texts, first_id)
    )
    return make_df(spark, "roster_uploads", rows)


def make_roster_df(spark, *people):
    return make_df(
        spark,
        "staff_roster",
        (dict(zip(("firstname", "lastname", "email"), person)) for person in people),
    )


def test_loaded_roster_matches_stdlib_csv(spark, data_dir):
    expected = parse_valid_records(read_rows(data_dir, "roster_uploads"))
    assert row_multiset(
        queries.load_roster(spark, data_dir), "upload_id", *ROSTER_FIELDS
    ) == row_multiset(expected, "upload_id", *ROSTER_FIELDS)


def test_parse_uploads_matches_stdlib_csv_for_all_short_inputs(spark):
    csv_texts = [
        "".join(tokens)
        for size in range(6)
        for tokens in product(["a", ",", '"', "\n", "\r\n"], repeat=size)
    ]
    expected = [
        dict(
            zip(ROSTER_FIELDS, [*(fields or [""]), *[None] * 5]),
            upload_id=upload_id,
            n_fields=len(fields) or 1,
        )
        for upload_id, text in enumerate(csv_texts)
        for fields in csv.reader(io.StringIO(text, newline=""))
    ]
    columns = ["upload_id", "n_fields", *ROSTER_FIELDS]
    assert row_multiset(
        roster.parse_uploads(make_uploads_df(spark, *csv_texts)), *columns
    ) == row_multiset(expected, *columns)


def test_long_field_is_not_truncated(spark):
    (record,) = roster.parse_uploads(
        make_uploads_df(spark, 'a,b,c,d,"' + 'x"",\n' * 100_000 + '"')
    ).collect()
    assert record.faculty == 'x",\n' * 100_000


def test_rejected_uploads_are_written_with_reason(spark, tmp_path):
    uploads = make_uploads_df(
        spark, "a,b,c,d,e\n\n", "a,b,,,\na,b,x,y,z", "a,b,c,d,e\na,B,c,d,e", ""
    )
    for _ in range(2):
        assert roster_jobs.load_roster(uploads, str(tmp_path)).count() == 2
    rejected = read_output_table(spark, tmp_path, "refused_files")
    assert sorted(row_multiset(rejected, "upload_id", "reason").elements()) == [
        (0, "bad_field_count"),
        (1, "repeated_person"),
    ]


def test_upsert_matches_applying_uploads_sequentially(spark, data_dir):
    initial = {
        (p["lastname"], p["firstname"]): p for p in read_rows(data_dir, "staff_roster")
    }
    expected = {
        key: person | {"upload_id": None, "outcome": "unchanged"}
        for key, person in initial.items()
    }
    for record in parse_valid_records(read_rows(data_dir, "roster_uploads")):
        key, attributes = (record["lastname"], record["firstname"]), {
            name: record[name] or None for name in ROSTER_FIELDS[2:]
        }
        existing = initial.get(key)
        outcome = (
            "inserted"
            if existing is None
            else "unchanged" if existing | attributes == existing else "updated"
        )
        expected[key] = record | attributes | {"outcome": outcome}
    merged = queries.upsert_roster(spark, data_dir)
    assert row_multiset(merged, *merged.columns) == row_multiset(
        expected.values(), *merged.columns
    )


def test_late_arriving_upload_does_not_overwrite_newer_record(spark, tmp_path):
    initial = make_roster_df(spark, ("Ann", "Ash"))
    for upload_id in (2, 1, 2):
        uploads = make_uploads_df(spark, f"Ash,Ann,v{upload_id},,", first_id=upload_id)
        merged = roster_jobs.upsert_roster(initial, uploads, str(tmp_path))
        assert list(
            row_multiset(merged, "category", "email", "upload_id").elements()
        ) == [("v2", None, 2)]


@pytest.mark.parametrize(
    ("per_section", "ash", "birch"), [(False, 180, 290), (True, 90, 200)]
)
def test_workload_counts_weekly_meetings_or_sections(
    spark, week, per_section, ash, birch
):
    staff_roster = make_roster_df(
        spark, ("Ann", "Ash"), ("Bo", "Birch"), ("Never", "Teaches")
    )
    details = workload.workload_details(
        week,
        staff_roster,
        make_df(spark, "academic_years", []),
        per_section=per_section,
    )
    by_person = row_multiset(
        workload.workload_by_person(details), "lastname", "academic_year", "students"
    )
    assert sorted(by_person) == [("Ash", None, ash), ("Birch", None, birch)]


def test_writes_all_workload_reports(spark, tmp_path):
    terms = ["201709", "201509", "201609"]
    schedule = timetable(
        spark,
        *(row(semester=term) for term in terms),
        row(schtype="Lecture & Lab", actual=5),
    )
    years = make_df(
        spark,
        "academic_years",
        ({"semester": term, "academic_year": term[:4]} for term in terms),
    )
    for _ in range(2):
        reports.workload_reports(
            schedule, make_roster_df(spark, ("Ann", "Ash")), years, str(tmp_path)
        )

    def read_data_lines(name):
        files = read_output_files(spark, tmp_path, name)
        assert all(file[0].startswith("academic_year,") for file in files)
        return [line for file in files for line in file[1:]]

    assert (len(read_data_lines("details")), len(read_data_lines("by_person"))) == (
        4,
        4,
    )
    assert read_data_lines("labs") == ["2016,1"]
    assert read_data_lines("courses") == ["2015,1", "2016,1", "2017,1"]
    assert read_data_lines("students") == ["2015,90", "2016,95", "2017,90"]


def test_timetable_order_and_filters(spark):
    schedule = timetable(
        spark,
        row(weekday="S"),
        row("13:00-14:00", semester="201509"),
        row(None),
        row(),
        row(code="CSCIX 1U", instructor="Al Alder"),
        row(instructor="Kim Rotbart"),
    )
    actual = [
        (r.instructor, r.weekday_o, r.start_time)
        for r in instructors.instructor_timetable(schedule).collect()
    ]
    ann_rows = [
        ("Ann Ash", 1, None),
        ("Ann Ash", 1, "08:10"),
        ("Ann Ash", 1, "13:00"),
        ("Ann Ash", 10, "08:10"),
    ]
    assert actual == [("Al Alder", 1, "08:10"), *ann_rows]
    assert instructors.instructor_timetable(schedule, subject="csci").count() == 4
    assert instructors.instructor_timetable(schedule, name="AL%").count() == 1


def test_identity_resolution_requires_matching_name_and_teaching_history(spark):
    names_by_subject = {
        "CSCI": [
            "Ann Ash",
            "ANN  ASH",
            "Ann B. Ash",
            "Ash Ann",
            "A. Ash",
            "Élo D'Oak",
            "Elo DOak",
            "TBA",
            "X Staff",
        ],
        "MATH": [
            "Bo Birch",
            "Bea Birch",
            "B. Birch",
            "Cy Cedar",
            "Cy D. Cedar",
            "Cy E. Cedar",
            "Dee Fir",
            "Eve Yew",
        ],
        "ART": ["Dee K. Fir", "Yew Eve", "Yew Eve (on leave)"],
    }
    schedule = timetable(
        spark,
        *(
            row(code=f"{s} 1U", instructor=n)
            for s, names in names_by_subject.items()
            for n in names
        ),
    )
    staff_roster = make_roster_df(
        spark,
        ("Bo J.", "Birch"),
        ("Gil", "Elm", "g@staff.example"),
        ("Elm", "Gil", "g@staff.example"),
    )
    clusters = {}
    for record in identity.resolve_identities(schedule, staff_roster).collect():
        clusters.setdefault((record.person_id, record.person_name), set()).add(
            record.name
        )
    assert {name: names for (_, name), names in clusters.items() if len(names) > 1} == {
        "Ann B. Ash": {"Ann Ash", "ANN  ASH", "Ann B. Ash", "Ash Ann", "A. Ash"},
        "Elo DOak": {"Élo D'Oak", "Elo DOak"},
        "Bo J. Birch": {"Bo Birch", "Bo J. Birch"},
        "Yew Eve": {"Yew Eve", "Yew Eve (on leave)"},
        "Elm Gil": {"Gil Elm", "Elm Gil"},
    }
    assert len(clusters) == 13


def test_conflicting_emails_prevent_direct_and_transitive_merges(spark):
    schedule = timetable(
        spark,
        *(
            row(instructor=name)
            for name in ("Lee Kim", "KIM LEE", "L. Kim", "Jo Elm", "JO ELM")
        ),
    )
    roster_entries = [
        ("Lee", "Kim", "lee@staff.example"),
        ("Kim", "Lee", "kim@staff.example"),
    ]
    roster_entries += [
        ("Jo A.", "Elm", "a@staff.example"),
        ("Elm", "Jo", "b@staff.example"),
    ]
    clusters = {}
    for record in identity.resolve_identities(
        schedule, make_roster_df(spark, *roster_entries)
    ).collect():
        clusters.setdefault(record.person_id, set()).add(record.name)
    expected = [
        {"Lee Kim"},
        {"Kim Lee", "KIM LEE"},
        {"L. Kim"},
        {"Jo A. Elm"},
        {"Elm Jo"},
        {"Jo Elm", "JO ELM"},
    ]
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))


def test_identity_resolution_precision_and_recall_with_similar_names(spark):
    rng = Random(2)
    name_pool = [
        prefix + suffix
        for prefix in ("Ka", "Lo", "Mi", "Nu", "Pe")
        for suffix in ("ra", "si", "to", "vu")
    ]
    ground_truth, roster_entries, rows = {}, [], []
    for person_id, (first, last) in enumerate(
        rng.sample([(a, b) for a, b in product(name_pool, name_pool) if a != b], 150)
    ):
        roster_entries.append((first, last, f"{person_id}@staff.example"))
        variants = [
            f"{first} {last}".upper(),
            f"{first}  {last}",
            f"{first} Q. {last}",
            f"{first} {last} (on leave)",
        ]
        for name in [f"{first} {last}", *rng.sample(variants, 2)]:
            ground_truth[name] = person_id
            rows.append(row(code=f"S{person_id % 4} 1U", instructor=name))
    records = identity.resolve_identities(
        timetable(spark, *rows), make_roster_df(spark, *roster_entries)
    ).collect()
    true_pairs = {
        (a, b)
        for a, b in combinations(records, 2)
        if ground_truth[a.name] == ground_truth[b.name]
    }
    predicted_pairs = {
        (a, b) for a, b in combinations(records, 2) if a.person_id == b.person_id
    }
    assert predicted_pairs <= true_pairs and len(predicted_pairs) >= 0.85 * len(
        true_pairs
    )


def test_staffing_reports_filter_by_subject_and_term(spark, week, tmp_path):
    list_keys = product(("CSCI", "MATH"), ("core", "cohort"))
    patterns = [
        {"subject": subject, "staff_list": list_name, "name_pattern": "%birch"}
        for subject, list_name in list_keys
    ]
    schedule = week.union(
        timetable(
            spark,
            *(row(semester=term, code="MATH 1010U") for term in ("201601", "201701")),
        )
    )
    reports.staffing_reports(
        schedule,
        make_df(spark, "staff_patterns", patterns),
        str(tmp_path),
        "math",
        first_term="201609",
    )

    def read_data_lines(name):
        return sorted(
            line
            for part in read_output_files(spark, tmp_path, name)
            for line in part[1:]
        )

    assert read_data_lines("offerings") == [
        "MATH,201609,MATH 1010U,Calculus,Bo Birch,core",
        "MATH,201701,MATH 1010U,Programming,Ann Ash,sessional",
    ]
    assert read_data_lines("sessional_reliance") == [
        "MATH,MATH 1010U,Programming,2,2,201609,1,200,0.45"
    ]
    assert read_data_lines("staffing_mix") == [
        "MATH,201609,core,1",
        "MATH,201701,sessional,1",
    ]
    assert read_data_lines("cohort_students") == ["MATH,2016,110"]


def test_identity_resolution_groups_sample_data_by_name_tokens(spark, sample_dir):
    records = collect_dicts(queries.instructor_identity_resolution(spark, sample_dir))
    pairs = {
        (
            r["person_id"],
            frozenset(w for w in r["name"].lower().split() if w[1:] != "."),
        )
        for r in records
    }
    assert (
        len(pairs)
        == len({person_id for person_id, _ in pairs})
        == len({tokens for _, tokens in pairs})
        < len(records)
    )
    roster_entries = [record for record in records if record["source"] == "roster"]
    assert row_multiset(roster_entries, *ROSTER_FIELDS[:2]) == row_multiset(
        read_rows(sample_dir, "staff_roster"), *ROSTER_FIELDS[:2]
    )
