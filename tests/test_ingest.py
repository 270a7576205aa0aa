"""Tests for ingesting listing pages into timetable rows. The malformed sections are synthetic."""

from collections import defaultdict
from itertools import pairwise

import pytest

from termgrid import schemas
from termgrid.jobs import ingest, merges
from termgrid.operators import listings
from termgrid.operators.crawls import TRACKED_COLUMN_GROUPS
from termgrid.plans import listings as queries
from termgrid.sources import landing
from termgrid.sources.snapshots import current_snapshot
from tests import plain_listing
from tests.builders import (
    row_multiset,
    collect_dicts,
    make_df,
    meeting_table,
    nested_table,
    read_output_table,
    page,
    read_rows,
    row,
    seats_table,
    section_html,
    timetable,
)


def make_pages_df(spark, *pages):
    return make_df(spark, "listing_pages", pages)


def read_sections(spark, *sections):
    return listings.parse_sections(make_pages_df(spark, page(1, *sections)))


def assert_rows_equal(result, expected):
    projected = ({name: record[name] for name in result.columns} for record in expected)
    assert sorted(map(repr, collect_dicts(result))) == sorted(map(repr, projected))


@pytest.mark.parametrize(
    "name", ["page_sections", "section_catalog", "section_requisites", "section_seats"]
)
def test_sections_match_reference_parser(spark, data_dir, name):
    sections = plain_listing.parse_pages(read_rows(data_dir, "listing_pages"))
    assert_rows_equal(
        getattr(queries, name)(spark, data_dir),
        [section for section in sections if section["pos"] >= 0],
    )


def test_meetings_and_rejects_match_reference_parser(spark, data_dir):
    sections = plain_listing.parse_pages(read_rows(data_dir, "listing_pages"))
    meetings = [
        s | meeting | {"meeting": n}
        for s in sections
        for n, meeting in enumerate(s["meetings"])
    ]
    assert_rows_equal(queries.section_meetings(spark, data_dir), meetings)
    rejects = queries.ingest_rejects(spark, data_dir)
    assert row_multiset(rejects, *rejects.columns) == row_multiset(
        [s for s in sections if s["reason"]], *rejects.columns
    )


def test_ingest_matches_reference_parser_on_latest_crawls(spark, data_dir):
    latest_pages = plain_listing.get_latest_pages(read_rows(data_dir, "listing_pages"))
    assert row_multiset(queries.ingest_schedule(spark, data_dir)) == row_multiset(
        plain_listing.timetable_rows(latest_pages)
    )


def group_sections_by_crawl(pages):
    crawls = {(p["semester"], p["fetched_at"]): defaultdict(list) for p in pages}
    for record in plain_listing.timetable_rows(pages):
        crawls[record["semester"], record["fetched_at"]][record["crn"]].append(record)
    return dict(sorted(crawls.items()))


def test_upsert_matches_applying_crawls_sequentially(spark, data_dir):
    table = defaultdict(list)
    for record in read_rows(data_dir, "class_schedule"):
        table[record["semester"], record["crn"]].append(record | {"fetched_at": None})
    for (semester, _), sections in group_sections_by_crawl(
        read_rows(data_dir, "listing_pages")
    ).items():
        table.update({(semester, crn): rows for crn, rows in sections.items()})
    columns = [*schemas.SCHEDULE.names, "fetched_at"]
    expected = [record for rows in table.values() for record in rows]
    assert row_multiset(
        queries.upsert_sections(spark, data_dir), *columns
    ) == row_multiset(expected, *columns)


def test_crawl_changes_match_set_based_diff(spark, data_dir):
    expected = []
    for (old_key, old), (new_key, new) in pairwise(
        group_sections_by_crawl(read_rows(data_dir, "listing_pages")).items()
    ):
        for crn in {*old, *new} if old_key[0] == new_key[0] else ():
            if crn not in old or crn not in new:
                expected.append(
                    (
                        *new_key,
                        crn,
                        "added" if crn in new else "removed",
                        None,
                        None,
                        None,
                        None,
                    )
                )
                continue
            flags = [
                set(row_multiset(old[crn], *columns))
                != set(row_multiset(new[crn], *columns))
                for columns in TRACKED_COLUMN_GROUPS.values()
            ]
            if any(flags):
                expected.append((*new_key, crn, "changed", *flags))
    changes = queries.crawl_changes(spark, data_dir)
    assert sorted(row_multiset(changes, *changes.columns).elements()) == sorted(
        expected
    )


def test_timetable_round_trips_through_html(spark, tiny_dir, tmp_path):
    def format_time(hour, minute):
        return f"{(hour - 1) % 12 + 1}:{minute:02} {'am' if hour < 12 else 'pm'}"

    def render(r):
        has_time = r["starthour"] is not None
        time = (
            f"{format_time(r['starthour'], r['startmin'])} - {format_time(r['endhour'], r['endmin'])}"
            if has_time
            else "TBA"
        )
        dates = f"{r['datestart']} - {r['dateend']}" if r["datestart"] else ""
        lines = {
            "Levels: {}": r["levels"],
            "UNI - {}": r["campus"],
            " {:.3f} Credits": r["credits"],
        }
        meeting = meeting_table(
            time, r["weekday"], r["room"], dates, r["schtype"], f"{r['instructor']} (P)"
        )
        return section_html(
            f"{r['title']} - {r['crn']} - {r['code']} - {r['section']:03}",
            seats_table(r["capacity"], r["actual"]) + meeting,
            "\n<br>".join(
                line.format(value) for line, value in lines.items() if value is not None
            ),
        )

    rows = [
        record | {"prereq": None, "coreq": None}
        for record in read_rows(tiny_dir, "class_schedule")
    ]
    terms = sorted({record["semester"] for record in rows})
    pages = [
        page(n, *(render(r) for r in rows if r["semester"] == t), semester=t)
        for n, t in enumerate(terms)
    ]
    assert row_multiset(
        ingest.ingest_schedule(make_pages_df(spark, *pages), str(tmp_path))
    ) == row_multiset(rows)


def test_meeting_explodes_to_one_row_per_instructor_and_day(spark):
    notes = [
        "** PRERQ: (CSCI 1030 min grade D) or (MATH 1010 min grade D)",
        "** COREQ: MATH 1020 and MATH 2050",
    ]
    tables = seats_table() + meeting_table(days="MW", staff="Ann Ash (P), Bo Birch")
    requisites = {"prereq": '("CSCI 1030U") or ("MATH 1010U")', "coreq": "MATH 1020U"}
    expected = [
        row(weekday=day, instructor=name, **requisites)
        for day in "MW"
        for name in ("Ann Ash", "Bo Birch")
    ]
    assert row_multiset(
        listings.build_timetable_rows(
            read_sections(spark, section_html(tables=tables, notes=notes))
        )
    ) == row_multiset(expected)


def test_parses_header_attribute_and_requisite_edge_cases(spark):
    sections = read_sections(
        spark,
        section_html(
            "No header", detail=" 12.000 Credits", notes=["** prerq: CSCI 1030"]
        ),
        section_html(
            "Topics - Data - 9 - CSCI 4000U - 002 (x)",
            detail="UNI - Mill\xa0Yard",
            notes=["** PRERQ:"],
        ),
        section_html(
            "Two\nlines - 8 - CSCI 4000U - 003",
            notes=["** PRERQ: CSCI 1030 or CSCI 1060\nMATH 1010"],
        ),
        section_html(
            "Big - 7 - PHY 1U - 99999999999",
            detail="Levels: \nx",
            notes=["** PRERQ: (PHY 1010)"],
        ),
    )
    assert sorted(
        row_multiset(
            sections,
            "pos",
            "title",
            "section",
            "inherited",
            "campus",
            "credits",
            "levels",
            "prereq",
        )
    ) == [
        (0, None, None, False, None, None, None, None),
        (1, "Topics - Data", 2, False, "Mill", None, None, ""),
        (
            2,
            "Topics - Data",
            2,
            True,
            "North Campus",
            3.0,
            "Undergraduate",
            '"CSCI 1030U"',
        ),
        (3, "Big", None, False, None, None, "", '"(PHY 1010U")'),
    ]


def test_header_and_seats_are_forward_filled_from_rejected_sections(spark):
    sections = read_sections(
        spark,
        section_html("Unreadable"),
        section_html(
            "A - 1 - CSCI 1000U - 001", seats_table("1,000") + meeting_table()
        ),
        "<tr><th>B - 2 - CSCI 2000U - 002</th></tr>",
        section_html(
            "C - 3 - CSCI 3000U - 003",
            seats_table(30, 3) + nested_table("Scheduled", *range(8)),
        ),
        section_html("Unreadable", meeting_table() + seats_table(50, 5)),
    )
    reasons = [(0, "no_header"), (1, "bad_seats"), (2, "no_detail"), (3, "bad_cells")]
    assert sorted(row_multiset(listings.rejects(sections), "pos", "reason")) == reasons
    assert list(
        row_multiset(
            listings.build_timetable_rows(sections), "crn", "capacity", "actual"
        )
    ) == [("3", 30, 3)]


def test_ingest_filters_by_term_and_subject_and_overwrites_previous_output(
    spark, tmp_path
):
    physics = section_html(
        "Physics - 2 - PHY 1010U - 001", detail="Site (main): Harbour"
    )
    pages = make_pages_df(
        spark,
        page(1, section_html(), physics),
        page(2, physics, semester="201605"),
        page(3, html=None),
    )
    (tmp_path / "notes.txt").write_text("kept")
    assert ingest.ingest_schedule(pages, str(tmp_path)).count() == 3
    filtered_df = ingest.ingest_schedule(
        pages, str(tmp_path), "all", "phy,math", campus_prefix="Site (main): "
    )
    assert list(row_multiset(filtered_df, "semester", "code", "campus").elements()) == [
        ("201609", "PHY 1010U", "Harbour")
    ]
    assert [
        reject.reason
        for reject in read_output_table(spark, tmp_path, "rejects").collect()
    ] == ["no_table"]
    assert row_multiset(read_output_table(spark, tmp_path, "schedule")) == row_multiset(
        filtered_df
    )
    assert (tmp_path / "notes.txt").exists()


def test_upsert_is_idempotent_and_order_independent_and_preserves_other_partitions(
    spark, tmp_path
):
    existing_df = timetable(spark, row(), row(crn="5"), row(semester="201509"))
    old_page = page(
        1, section_html(), section_html("Gone - 7 - CSCI 7000U - 001"), crawl=1
    )
    new_page = page(
        2, section_html(tables=seats_table(9, 8) + meeting_table() * 2), crawl=2
    )
    root = str(tmp_path)
    merges.upsert_sections(existing_df, make_pages_df(spark, new_page), root)
    original_partition, _ = current_snapshot(spark, root).outputs["schedule"]["folders"]
    merges.upsert_sections(existing_df, make_pages_df(spark, old_page), root)
    merged_df = merges.upsert_sections(
        existing_df, make_pages_df(spark, new_page, new_page), root
    )
    expected = {
        ("201609", "40001", 8): 2,
        ("201609", "5", 90): 1,
        ("201609", "7", 90): 1,
        ("201509", "40001", 90): 1,
    }
    assert row_multiset(merged_df, "semester", "crn", "actual") == expected
    retained_partition, rewritten_partition = current_snapshot(spark, root).outputs[
        "schedule"
    ]["folders"]
    assert retained_partition == original_partition and rewritten_partition.endswith(
        "semester=201609"
    )


def test_landed_pages_round_trip_losslessly_and_can_be_ingested(spark, tmp_path):
    landing_dir = str(tmp_path / "landing zone")
    html_by_id = {
        1: "\N{ZERO WIDTH NO-BREAK SPACE}é\r\nline\r\n\n",
        2: page(2, section_html())["html"],
    }
    pages = [
        page(page_id, html=text, semester="0123/é")
        for page_id, text in html_by_id.items()
    ]
    for _ in range(2):
        assert (
            landing.land_pages(
                make_pages_df(spark, *pages, *pages, page(3, html="")), landing_dir
            )
            == 2
        )
    scanned_df = landing.scan_pages(spark, landing_dir, ["0123/é", "201609"])
    assert row_multiset(scanned_df, "page_id", "semester", "html") == row_multiset(
        pages, "page_id", "semester", "html"
    )
    assert landing.scan_pages(spark, landing_dir, "all").count() == 0
    assert row_multiset(
        ingest.ingest_schedule(landing.as_crawl(scanned_df), str(tmp_path))
    ) == row_multiset([row(semester="0123/é")])


def test_external_crawler_files_can_share_names_across_terms(spark, tmp_path):
    listings_by_path = {
        "201509/1": section_html(),
        "201609/1": section_html("?"),
        "201609/CSCI": section_html(),
    }
    for name, section in listings_by_path.items():
        path = tmp_path / f"semester={name}.html"
        path.parent.mkdir(exist_ok=True)
        path.write_text(page(0, section, section)["html"])
    sections = listings.parse_sections(
        landing.as_crawl(landing.scan_pages(spark, str(tmp_path)))
    )
    assert row_multiset(sections, "semester", "reason") == {
        ("201509", None): 2,
        ("201609", "no_header"): 2,
        ("201609", None): 2,
    }


def test_compacted_pages_are_lossless_deduplicated_and_can_be_ingested(spark, tmp_path):
    archive_dir = str(tmp_path / "page archive")
    term = "0123/é 50%"
    special_page = page(
        1, html="\N{ZERO WIDTH NO-BREAK SPACE}é\r\n\0line\r\n\n", semester=term
    )
    older, newer = (
        page(n, section_html(f"Art - {n} - ART 1000U - 001"), semester=term, crawl=n)
        for n in (2, 3)
    )
    assert (
        landing.compact_pages(
            make_pages_df(
                spark,
                special_page,
                special_page,
                older,
                page(4, html=""),
                page(5, html=None),
            ),
            archive_dir,
        )
        == 2
    )
    for expected_added in (1, 0):
        assert (
            landing.compact_pages(make_pages_df(spark, older, newer), archive_dir)
            == expected_added
        )
    scanned_df = landing.scan_compacted_pages(spark, archive_dir, [term, "201609"])
    assert row_multiset(scanned_df, *special_page) == row_multiset(
        [special_page, older, newer], *special_page
    )
    assert landing.scan_compacted_pages(spark, archive_dir, "all").count() == 0
    assert row_multiset(
        ingest.ingest_schedule(scanned_df, str(tmp_path)), "semester", "crn"
    ) == {(term, "3"): 1}


def test_compacted_file_count_scales_with_write_tasks_not_pages(spark, tmp_path):
    columns = [
        "id AS page_id",
        "string(201609 + id % 2 * 100) AS semester",
        "repeat(md5(string(id)), 3) AS html",
    ]
    pages = spark.range(50_000).selectExpr(
        *columns, "now() AS fetched_at", "now() AS landed_at"
    )
    assert landing.compact_pages(pages, str(tmp_path)) == 50_000
    scanned_df = landing.scan_compacted_pages(spark, str(tmp_path), "201709")
    assert scanned_df.count() == 25_000
    assert len(scanned_df.inputFiles()) <= 8 and all(
        "semester=201709" in path for path in scanned_df.inputFiles()
    )
