from random import Random

import pytest
from pyspark.sql import functions as F

from termgrid.functions.terms import MAX_TERMS
from termgrid.jobs import replies
from termgrid.operators import search
from termgrid.session import NO_BROADCASTS, configured
from termgrid.sources.snapshots import Draft
from tests.builders import row_multiset, day, make_df, read_output_json, row, timetable
from tests.metering import plans_run, rows_made

ALL_CODES = ["CSCI 1060U", "MATH 1010U", "PHY 1010U"]

# Each case is (keywords, expected codes in default mode, expected codes in strict mode).
CASES = [
    ("ub2000", ALL_CODES[:1], ALL_CODES[:1]),
    ("csci1060", ALL_CODES[:1], ALL_CODES[:1]),
    ("+ash +birch", [], []),
    ("+birch calculus physics", ALL_CODES[1:], ALL_CODES[1:2]),
    ("physics calculus +BIRCH", ALL_CODES[1:2], ALL_CODES[1:2]),
    ("+nowhere physics physics", ALL_CODES[2:], []),
    ("?! +", ALL_CODES, ALL_CODES),
    ("') OR ('", ALL_CODES[:1], ALL_CODES[:1]),
]


def make_requests_df(spark, queries):
    defaults = {"received_at": day(0), "semester": "201609"}
    rows = (
        defaults | {"request_id": n, "keywords": query}
        for n, query in enumerate(queries)
    )
    return make_df(spark, "search_requests", rows)


@pytest.mark.parametrize("strict", [False, True])
def test_single_and_batch_searches_return_same_courses(spark, week, strict):
    hits = search.request_hits(
        make_requests_df(spark, [case[0] for case in CASES]), week, strict
    ).collect()
    for request_id, (keywords, *expected) in enumerate(CASES):
        meetings = search.search_courses(week, "201609", keywords, strict).collect()
        assert (
            sorted({meeting.code for meeting in meetings}) == expected[strict]
        ), keywords
        assert (
            sorted(hit.code for hit in hits if hit.request_id == request_id)
            == expected[strict]
        ), keywords


def test_one_matching_row_returns_all_course_meetings(week):
    assert search.search_courses(week, "201609", "ub2000").count() == 5


def test_substring_match_in_long_text_requires_entire_keyword(spark):
    prefix = "abcdefghijklmnopqrstuvwxyz"
    schedule = timetable(
        spark,
        row(title="filler " * 500 + f"x{prefix}1y"),
        row(code="PHY 1010U", title=f"{prefix}2"),
    )
    hits = search.request_hits(
        make_requests_df(spark, [f"{prefix}1", prefix, f"{prefix}3"]), schedule
    )
    assert sorted(row_multiset(hits, "request_id", "code")) == [
        (0, "CSCI 1060U"),
        (1, "CSCI 1060U"),
        (1, "PHY 1010U"),
    ]


def test_result_limit_keeps_lowest_codes_across_or_clauses(spark):
    schedule = timetable(
        spark,
        *(
            row(code=f"ART {n}U", title="odd" if n % 2 else "even")
            for n in range(100, 250)
        ),
    )
    expected_codes = [f"ART {n}U" for n in range(100, 200)]
    meetings = search.search_courses(schedule, "201609", "odd even").collect()
    assert sorted({meeting.code for meeting in meetings}) == expected_codes
    hits = search.request_hits(make_requests_df(spark, ["odd even"]), schedule)
    assert sorted(row_multiset(hits, "place", "code")) == list(
        enumerate(expected_codes, start=1)
    )


def test_keyword_with_many_cooccurring_words_is_sharded_without_losing_hits(
    spark, monkeypatch
):
    rng = Random(3)
    topics = [f"topic{n:03}" for n in range(300)]
    titles = {
        f"ART {1000 + n}U": rng.sample(topics, 100) + ["rare"] * (n < 12)
        for n in range(150)
    }
    schedule = timetable(
        spark,
        *(row(code=code, title=" ".join(words)) for code, words in titles.items()),
    )
    queries = [["rare", *rng.sample(topics, rng.randint(0, 2))] for _ in range(400)]
    queries += [topics[:1], topics[:2], ["rare", "nowhere"], []]
    max_array_sizes = []
    original_materialise = search.materialise

    def materialise_spy(df):
        materialised = original_materialise(df)
        if "others" in materialised.columns:
            max_array_sizes.extend(materialised.agg(F.max(F.size("others"))).first())
        return materialised

    monkeypatch.setattr(search, "WORDS_PER_SHELF", 32)
    monkeypatch.setattr(search, "materialise", materialise_spy)
    requests = make_requests_df(
        spark, [" ".join(f"+{word}" for word in words) or "?" for words in queries]
    )
    hits = search.request_hits(requests, schedule, max_courses=3)
    expected = (
        [code for code, title in titles.items() if set(words) <= set(title)][:3]
        for words in queries
    )
    assert row_multiset(hits, "request_id", "code") == {
        (n, code): 1 for n, codes in enumerate(expected) for code in codes
    }
    assert max(max_array_sizes) <= 2 * 32


def test_invalid_semesters_do_not_count_towards_max_terms(spark, week):
    semester_expr = "if(id = 0, '201609', 'term ' || id) AS semester"
    requests = spark.range(MAX_TERMS + 1).selectExpr(
        "id AS request_id", semester_expr, "'physics' AS keywords"
    )
    assert row_multiset(search.request_hits(requests, week), "request_id", "code") == {
        (0, "PHY 1010U"): 1
    }


@pytest.mark.parametrize(
    ("semester", "keywords"),
    [("", "lab"), (None, "lab"), ("201609", ""), ("201609", None)],
)
def test_search_rejects_missing_arguments(week, semester, keywords):
    with pytest.raises(ValueError):
        search.search_courses(week, semester, keywords)


def test_written_results_preserve_weekly_order_and_nulls(spark, week, tmp_path):
    result = replies.write_search_results(week, "201609", "lecture", str(tmp_path))
    written_rows = read_output_json(spark, tmp_path, "search_results")
    expected = [
        "M8:10:9:30",
        "M8:10:9:30",
        "M11:0:12:0",
        "M18:40:21:30",
        None,
        "W8:10:9:30",
        "W8:10:9:30",
    ]
    assert (
        [meeting["slot_id"] for meeting in written_rows]
        == [meeting.slot_id for meeting in result.collect()]
        == expected
    )


def test_search_replies_share_deduplicated_meetings(spark, week, tmp_path):
    replies.reply_to_searches(
        make_requests_df(spark, ["physics", "cedar", ""]), week, str(tmp_path)
    )
    first, second, blank = sorted(
        read_output_json(spark, tmp_path, "search_replies"),
        key=lambda reply: reply["request_id"],
    )
    assert first["codes"] == second["codes"] == ["PHY 1010U"]
    assert blank["error"] and "codes" not in blank
    (meeting,) = read_output_json(spark, tmp_path, "course_meetings")
    assert (meeting["semester"], meeting["code"], meeting["start_time"]) == (
        "201609",
        "PHY 1010U",
        None,
    )


def test_short_keywords_join_only_top_n_courses_per_token(spark):
    codes = F.expr("concat('XYZ ', id, 'U')")
    schedule = (
        timetable(spark, row())
        .withColumn("id", F.expr("explode(sequence(1000, 2999))"))
        .withColumn("code", codes)
    )
    requests = make_requests_df(spark, list("aeilnr"))
    texts = search.search_text(schedule)
    with rows_made(spark) as row_counts:
        hits = row_multiset(
            search.find_courses(requests, texts, max_courses=2), "keywords", "code"
        )
    assert hits == {
        (word, code): 1 for word in "aeilnr" for code in ("XYZ 1000U", "XYZ 1001U")
    }
    assert row_counts["joined"] < search.token_postings(texts).count()


def test_replies_shuffle_only_queried_tokens(spark, tmp_path):
    codes = F.expr("concat('XYZ ', id, 'U')")
    schedule = (
        timetable(spark, row())
        .withColumn("id", F.expr("explode(sequence(1000, 1009))"))
        .withColumn("code", codes)
    )
    schedule = schedule.withColumn(
        "title",
        F.expr("explode(transform(sequence(1, 200), n -> repeat('a ', n) || 'b'))"),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), plans_run(
        spark
    ) as plans:
        result = replies.reply_to_searches(
            make_requests_df(spark, ["+xyz1003 +hall"]), schedule, str(tmp_path)
        )
    assert result.first().codes == ["XYZ 1003U"]
    assert 0 < max(n_rows for plan in plans for _, n_rows in plan) <= schedule.count()


def make_numbered_courses_df(spark, n_courses):
    ids = F.expr(f"explode(sequence(1000, {999 + n_courses}))")
    return (
        timetable(spark, row())
        .withColumn("id", ids)
        .withColumn("code", F.expr("concat('XYZ ', id, 'U')"))
    )


def test_search_stops_early_for_common_keywords_and_still_matches_rare_ones(
    spark, monkeypatch
):
    titles = F.expr(
        "concat_ws(' ', 'topic' || id, if(id % 900 = 101, 'sparse', NULL), if(id > 2990, 'late', NULL))"
    )
    texts = search.search_text(
        make_numbered_courses_df(spark, 2000).withColumn("title", titles)
    )
    expected = {
        "sparse": (1001, 1901, 2801),
        "late": (2991, 2992, 2993),
        "xyz2999": (2999,),
        "nowhere": (),
    }
    expected |= dict.fromkeys(("xyz", "topic", "late topic", "?"), (1000, 1001, 1002))
    monkeypatch.setattr(search, "MIN_TEXTS_FOR_OPENING", 1000)
    with rows_made(spark) as row_counts:
        hits = row_multiset(
            search.find_courses(
                make_requests_df(spark, expected), texts, max_courses=3
            ),
            "keywords",
            "code",
        )
    assert hits == {
        (query, f"XYZ {n}U"): 1 for query, numbers in expected.items() for n in numbers
    }
    # Each text and its two tokens containing a query keyword are written once. The bound allows little overhead.
    assert row_counts["wrote"] < 4 * texts.count()


def test_replies_shuffle_only_meetings_of_matched_courses(spark, tmp_path):
    schedule = make_numbered_courses_df(spark, 2000)
    requests = make_requests_df(spark, ["xyz1003"])
    hits = requests.selectExpr("semester", "keywords", "'XYZ 1003U' AS code")
    with configured(spark, NO_BROADCASTS), plans_run(spark) as plans:
        result = replies._write_search_replies(
            Draft(spark, str(tmp_path)), requests, hits, schedule.union(schedule)
        )
    assert [(reply.codes, reply.n_meetings) for reply in result.collect()] == [
        (["XYZ 1003U"], 1)
    ]
    assert 0 < max(n_rows for plan in plans for _, n_rows in plan) < 10
