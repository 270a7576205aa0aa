"""Check that the models outperform their baselines on held-out terms without target leakage."""

from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from termgrid.jobs.reports import write_predictions, write_term_summaries
from termgrid.models import (
    enrolment_forecast,
    final_seats,
    full_risk,
    room_clusters,
    suggestions,
)
from termgrid.operators import sketches
from termgrid.plans import enrolment, plain_sql, predictions
from termgrid.plans import timetable as timetable_queries
from termgrid.sources.tables import load, load_schedule
from tests.builders import row_multiset, read_output_table, row, timetable
from tests.comparison import connect


def perturb_columns(df, condition, *columns):
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, 7 + {name} * 3 % 11, {name})")
            for name in columns
        }
    )


def collect_values_by_key(df, value_col, *key_cols):
    return {
        record[:-1]: record[-1] for record in row_multiset(df, *key_cols, value_col)
    }


def test_enrolment_forecast(spark, sample_dir, tmp_path):
    courses = connect(sample_dir).sql(
        f"SELECT semester, code, enrolment FROM ({plain_sql('seasonal_enrolment')})"
    )
    held_out = sorted(course for course in courses.fetchall() if course[0] >= "202101")
    train_median = median(
        course[2] for course in courses.fetchall() if course[0] < "202101"
    )
    result = predictions.enrolment_forecast(spark, sample_dir)
    assert (
        sorted(row_multiset(result, "semester", "code", "enrolment").elements())
        == held_out
    )
    baseline_error = median(abs(course[2] - train_median) for course in held_out)
    assert (
        median(abs(r.predicted - r.enrolment) for r in result.collect())
        <= baseline_error / 3
    )

    perturbed_df = perturb_columns(
        load_schedule(spark, sample_dir), "semester >= '202101'", "actual", "capacity"
    )
    rerun = write_predictions(
        enrolment_forecast.forecast(perturbed_df),
        enrolment_forecast.score,
        str(tmp_path),
    )
    columns = ("predicted", "semester", "code")
    assert collect_values_by_key(rerun, *columns) == pytest.approx(
        collect_values_by_key(result, *columns)
    )
    score = read_output_table(spark, tmp_path, "score").first()
    assert score.examples == len(held_out) and score.model > 0 and score.baseline > 0


def test_full_risk(spark, sample_dir):
    sql = """
        SELECT semester, code, crn, max(actual) >= max(capacity)
        FROM class_schedule GROUP BY ALL HAVING max(capacity) > 0"""
    sections = connect(sample_dir).sql(sql).fetchall()
    prior = mean(section[3] for section in sections if section[0] < "202101")
    result = predictions.section_full_risk(spark, sample_dir)
    risks = result.collect()
    assert sorted(risk[:4] for risk in risks) == sorted(
        section for section in sections if section[0] >= "202101"
    )
    assert mean((r.probability - r.is_full) ** 2 for r in risks) <= 0.7 * mean(
        (prior - r.is_full) ** 2 for r in risks
    )

    rerun = full_risk.full_risk(
        perturb_columns(
            load_schedule(spark, sample_dir), "semester >= '202101'", "actual"
        )
    )
    columns = ("probability", "semester", "code", "crn")
    assert collect_values_by_key(rerun, *columns) == pytest.approx(
        collect_values_by_key(result, *columns)
    )


def test_final_seats(spark, sample_dir):
    sql = f"""
        SELECT crn, arg_max(actual, (polled_at, poll_id)), max(final)
        FROM ({plain_sql("usable_polls")})
        JOIN (SELECT semester, crn, max(actual) AS final FROM class_schedule GROUP BY ALL) USING (semester, crn)
        WHERE semester = '202109' AND polled_at < '2021-08-05 00:00:00+00' GROUP BY crn"""
    result = predictions.final_seats_from_polls(spark, sample_dir)
    rows = result.collect()
    assert sorted(r[:3] for r in rows) == sorted(
        connect(sample_dir).sql(sql).fetchall()
    )
    baseline_error = mean(abs(r.early_actual - r.final_actual) for r in rows)
    assert mean(abs(r.predicted - r.final_actual) for r in rows) <= baseline_error / 3

    is_after_cutoff = (
        "semester = '202109' AND polled_at >= timestamp'2021-08-05 00:00:00Z'"
    )
    polls = perturb_columns(
        load(spark, sample_dir, "seat_polls"), is_after_cutoff, "actual", "capacity"
    )
    schedule = perturb_columns(
        load_schedule(spark, sample_dir), "semester = '202109'", "actual"
    )
    rerun = final_seats.final_seats(
        polls, schedule, predictions.WINTER_2021, predictions.AUTUMN_2021
    )
    assert collect_values_by_key(rerun, "predicted", "crn") == pytest.approx(
        collect_values_by_key(result, "predicted", "crn")
    )


@pytest.mark.parametrize(
    ("name", "column", "highest"),
    [
        ("enrolment_forecast", "predicted", 1e6),
        ("section_full_risk", "probability", 1),
        ("final_seats_from_polls", "predicted", 1e6),
    ],
)
def test_predictions_stay_in_range_on_dirty_data(
    spark, messy_dir, name, column, highest
):
    values = [r[column] for r in getattr(predictions, name)(spark, messy_dir).collect()]
    assert values and all(0 <= value <= highest for value in values)


@pytest.mark.parametrize("sections", [12, 29])
def test_final_seats_beats_baseline_with_small_training_set(
    spark, sample_dir, caplog, sections
):
    polls = load(spark, sample_dir, "seat_polls")
    schedule = load_schedule(spark, sample_dir)
    sample = (
        final_seats._build_examples(polls, schedule, predictions.WINTER_2021)
        .orderBy(F.hash("crn"))
        .head(sections)
    )
    sampled_df = schedule.filter(
        (F.col("semester") != "202101") | F.col("crn").isin([r.crn for r in sample])
    )
    result = final_seats.final_seats(
        polls, sampled_df, predictions.WINTER_2021, predictions.AUTUMN_2021
    )
    score = final_seats.score(result).first()
    assert score.examples >= 100 and score.model <= score.baseline / 2
    assert "rule of thumb" not in caplog.text


def test_models_fall_back_to_heuristic_without_training_data(spark, caplog):
    schedule = timetable(spark, row(semester="202109"))
    assert enrolment_forecast.forecast(schedule).first().predicted == 0
    assert full_risk.full_risk(schedule).first().probability == 0.5
    assert caplog.text.count("rule of thumb") == 2


def test_suggestions_are_complete_ranked_and_exclude_past_instructors(spark, data_dir):
    sql = f"SELECT code, instructor FROM ({plain_sql('described_rows')}) WHERE is_named AND semester < '201709'"
    history = set(connect(data_dir).sql(sql).fetchall())
    instructors = {name for _, name in history}
    suggestions_by_code = defaultdict(list)
    for suggestion in sorted(
        predictions.instructor_course_suggestions(spark, data_dir).collect()
    ):
        suggestions_by_code[suggestion.code].append(suggestion)
    assert set(suggestions_by_code) <= {code for code, _ in history}
    for code in {code for code, _ in history}:
        candidates, ranked = {
            name for name in instructors if (code, name) not in history
        }, suggestions_by_code[code]
        assert [s.place for s in ranked] == list(range(1, min(5, len(candidates)) + 1))
        assert len({s.instructor for s in ranked} & candidates) == len(ranked)
        assert [s.score for s in ranked] == sorted(
            (s.score for s in ranked), reverse=True
        )


def test_suggestions_predict_new_assignments_without_leakage(spark, sample_dir):
    sql = f"SELECT code, instructor, min(semester) FROM ({plain_sql('described_rows')}) WHERE is_named GROUP BY ALL"
    pairs = connect(sample_dir).sql(sql).fetchall()
    codes, instructors = (
        {pair[index] for pair in pairs if pair[2] < "201709"} for index in (0, 1)
    )
    held_out = {
        pair[:2]
        for pair in pairs
        if pair[2] >= "201709" and pair[0] in codes and pair[1] in instructors
    }

    schedule = load_schedule(spark, sample_dir)
    result = suggestions.suggest_instructors(schedule)
    recall = len(held_out & set(row_multiset(result, "code", "instructor"))) / len(
        held_out
    )
    score = suggestions.score(result, schedule).first()
    assert recall >= 0.5 and (score.examples, score.model) == (
        len(held_out),
        pytest.approx(recall),
    )
    train_only_result = suggestions.suggest_instructors(
        schedule.filter("semester < '201709'")
    )
    assert sorted(train_only_result.collect()) == sorted(result.collect())


def test_room_clusters_have_low_inertia_and_correct_centroid_distances(
    spark, sample_dir
):
    sql = f"""
        SELECT room, i, count(DISTINCT (semester, weekday)) FROM ({plain_sql("slot_occupancy")})
        WHERE room NOT IN ('', 'TBA') AND room NOT ILIKE 'virtual%' GROUP BY ALL"""
    usage = defaultdict(lambda: np.zeros(24))
    for room, slot, days in connect(sample_dir).sql(sql).fetchall():
        usage[room][slot] = days
    result = predictions.room_usage_clusters(spark, sample_dir).collect()
    assert sorted((r.room, r.busy_slots) for r in result) == sorted(
        (room, days.sum()) for room, days in usage.items()
    )
    profiles = np.array([usage[r.room] / r.busy_slots for r in result])
    labels = np.array([r.cluster_id for r in result])
    distances = np.linalg.norm(
        profiles - [profiles[labels == label].mean(axis=0) for label in labels], axis=1
    )
    np.testing.assert_allclose([r.distance for r in result], distances, atol=1e-12)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances**2).sum() <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_identical_profiles_share_a_cluster_on_small_input(spark):
    schedule = timetable(
        spark,
        row(room="A"),
        row(room="B"),
        row("15:00-16:00", room="C"),
        row(None, room="D"),
    )
    a, b, c = sorted(room_clusters.cluster_rooms_by_usage(schedule).collect())
    assert (
        a.cluster_id == b.cluster_id != c.cluster_id and a.distance == c.distance == 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    counts = "count(*), count(DISTINCT code), count(DISTINCT instructor), count(DISTINCT room)"
    periods = {"term": "semester", "year": "left(semester, 4)", "all": "'all'"}
    sql = " UNION ALL ".join(
        f"SELECT '{grain}', {period}, {counts} FROM class_schedule GROUP BY ALL"
        for grain, period in periods.items()
    )
    estimates = sorted(
        timetable_queries.approx_distinct_counts(spark, data_dir).collect()
    )
    for estimate, exact in zip(
        estimates, sorted(connect(data_dir).sql(sql).fetchall()), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.02)


def test_estimates_counts_for_term_subset_from_stored_sketches(spark, tmp_path):
    schedule = spark.range(90_000).selectExpr(
        "string(id div 30000) AS semester",
        "string(id % 40000) AS code",
        "'' AS instructor",
        "string(id) AS room",
    )
    estimate = sketches.estimate_terms(
        write_term_summaries(schedule, str(tmp_path)), ["0", "2"]
    ).first()
    assert tuple(estimate) == pytest.approx((60_000, 40_000, 1, 60_000), rel=0.03)


def test_class_size_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT left(semester, 4), schtype, list(size ORDER BY size)
        FROM (SELECT semester, code, crn, schtype, max(actual) AS size FROM class_schedule GROUP BY ALL) GROUP BY ALL"""
    result = sorted(enrolment.approx_class_size_quantiles(spark, data_dir).collect())
    for group, (year, schtype, sizes) in zip(
        result, sorted(connect(data_dir).sql(sql).fetchall()), strict=True
    ):
        n = len(sizes)
        assert group[:4] == (year, schtype, n, sizes[-1])
        for value, quantile in zip(group[4:], (0.5, 0.9, 0.99)):
            assert value in [
                size
                for rank, size in enumerate(sizes, 1)
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]
