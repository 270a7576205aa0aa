from collections import Counter
from itertools import cycle, product
from math import comb
from random import Random

import numpy as np
import pytest

from termgrid.operators import graph, triangles
from termgrid.plans import graph as queries
from termgrid.plans import plain_sql
from tests.builders import row, write_tables
from tests.comparison import assert_matches_sql, connect
from tests.metering import rows_made


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a schedule whose instructor graph covers edge-case topologies.

    Includes a long path in name order, a star, a large clique with a few outside edges, a sparse random subgraph,
    overlapping cliques and an isolated node.
    """
    rng = Random(3)
    courses = [[f"path {n:03}", f"path {n + 1:03}"] for n in range(150)]
    courses += [["hub", f"leaf {n}"] for n in range(40)]
    courses += [
        [f"crowd {n}" for n in range(60)],
        ["crowd 1", "crowd 2", "guest"],
        ["crowd 3", "guest"],
        ["loner"],
    ]
    courses += [
        [f"tangle {n}" for n in rng.sample(range(80), rng.randint(1, 4))]
        for _ in range(50)
    ]
    courses += [
        [f"twin {n}" for n in range(start, start + size)]
        for start, size in ((0, 9), (6, 8), (12, 7), (2, 3))
    ]
    courses += [[f"twin {n}" for n in (0, 1, 9, 10, 16, 17)]]
    rows = [
        row(code=f"ART {n}U", instructor=name)
        for n, names in enumerate(courses)
        for name in names
    ]
    return write_tables(tmp_path_factory.mktemp("shapes"), {"class_schedule": rows})


@pytest.fixture(params=["sample_dir", "shapes_dir"])
def graph_dir(request):
    return request.getfixturevalue(request.param)


def read_instructor_edges(data_dir):
    return connect(data_dir).sql(plain_sql("instructor_neighbours")).fetchall()


def modularity(edges, communities):
    volumes = Counter()
    for src, _, weight in edges:
        volumes[communities[src]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if communities[src] == communities[dst]
    )
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize(
    "name", ["instructor_components", "instructor_triangles", "connected_instructors"]
)
def test_graph_queries_match_sql_on_edge_case_topologies(spark, shapes_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, shapes_dir), shapes_dir, plain_sql(name)
    )


def test_connected_components_with_few_edges_per_task(spark):
    nodes = spark.range(120).selectExpr("string(id) AS node")
    edges = (
        spark.range(119)
        .filter("id % 40 != 39")
        .selectExpr("string(id) AS a", "string(id + 1) AS b")
    )
    labels = {
        (int(node) // 40, label)
        for node, label in graph.connected_components(nodes, edges, 2).collect()
    }
    assert len(labels) == len({label for _, label in labels}) == 3


def test_edges_are_sorted_by_weight_descending(spark, tiny_dir):
    weights = [
        edge.weight for edge in queries.instructor_edges(spark, tiny_dir).collect()
    ]
    assert len(set(weights)) > 1 and weights == sorted(weights, reverse=True)


def test_centrality_solves_the_pagerank_equations(spark, graph_dir):
    edges = read_instructor_edges(graph_dir)
    index = {name: n for n, name in enumerate(sorted({edge[0] for edge in edges}))}
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weight
    strengths = weights.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / strengths,
        np.full(len(index), 0.15 / len(index)),
    )

    result = sorted(queries.instructor_centrality(spark, graph_dir).collect())
    assert [(node.instructor, node.strength) for node in result] == list(
        zip(index, strengths)
    )
    np.testing.assert_allclose([node.score for node in result], exact, rtol=1e-6)
    assert sum(node.score for node in result) == pytest.approx(1, abs=1e-9)


def make_department_rows(num_common_courses, most_on_a_course=5):
    """Build rows for 20 departments of 12 instructors and 30 courses each, plus courses shared by all instructors."""
    rng = Random(1)
    staff = [[f"Name {subject} {n}" for n in range(12)] for subject in range(20)]
    courses = {f"ZZZ {n}U": sum(staff, []) for n in range(num_common_courses)}
    for subject, n in product(range(20), range(30)):
        courses[f"D{subject} {n}U"] = rng.sample(
            staff[subject], most_on_a_course - rng.randrange(4)
        )
    return [
        row(code=code, instructor=name)
        for code, names in courses.items()
        for name in names
    ]


def with_common_courses(rows, num_courses):
    """Reassign a third of the rows to `num_courses` courses, so that nearly all instructors share them."""
    codes = [f"CSCI 106{n}U" for n in range(num_courses)] + [None] * 2 * num_courses
    return [
        record | {"code": code or record["code"]}
        for record, code in zip(rows, cycle(codes))
    ]


COMMUNITY_INPUTS = {
    "sample": lambda sample: sample,
    "sample_1_common": lambda sample: with_common_courses(sample, 1),
    "sample_2_common": lambda sample: with_common_courses(sample, 2),
    "departments_2_common": lambda _: make_department_rows(2, most_on_a_course=12),
    "departments_5_common": lambda _: make_department_rows(5),
}


def test_triangle_count_avoids_pair_enumeration_for_large_overlapping_courses(spark):
    instructors = spark.range(75_000).selectExpr(
        "id", "concat('Name ', id) AS instructor"
    )
    members = instructors.selectExpr(
        "instructor",
        "explode(array(if(id < 50000, 'A', NULL), if(id >= 25000, 'B', NULL))) AS code",
    )
    counts = (
        triangles.instructor_triangles(members.dropna())
        .groupBy("degree", "triangles")
        .count()
    )
    expected_overlap = (74_999, comb(74_999, 2) - 25_000**2, 25_000)
    assert sorted(counts.collect()) == [
        (49_999, comb(49_999, 2), 50_000),
        expected_overlap,
    ]


def test_triangle_count_avoids_pair_enumeration_for_large_overlapping_courses_with_seminars(
    spark,
):
    """Split 75,000 instructors evenly into three groups: course A only, course B only and both courses.

    Each seminar pairs an A-only instructor with a B-only instructor, or two instructors who teach both.
    """
    courses = "if(id < 50000, 'A', NULL), if(id >= 25000, 'B', NULL), concat('seminar ', least(id, 74999 - id))"
    members = spark.range(75_000).selectExpr(
        "concat('Name ', id) AS instructor", f"explode(array({courses})) AS code"
    )
    with rows_made(spark) as row_counts:
        counts = (
            triangles.instructor_triangles(members.dropna())
            .groupBy("degree", "triangles")
            .count()
            .collect()
        )
    expected_overlap = (74_999, comb(74_999, 2) - 25_000**2 + 25_000, 25_000)
    assert sorted(counts) == [
        (50_000, comb(49_999, 2) + 25_000, 50_000),
        expected_overlap,
    ]
    assert row_counts["joined"] < 50 * 75_000


@pytest.mark.parametrize("large_scales", [None, [5], [3, 4]])
def test_triangle_count_matches_sql_across_large_course_thresholds(
    spark, tmp_path, monkeypatch, large_scales
):
    rng = Random(5)
    sizes = [130, 120, 70, 40, 35, 20, 12, 12, 9, 9, *[5] * 20, *[3] * 40, *[2] * 60]
    rows = [
        row(code=f"C {n}", instructor=f"P{p}")
        for n, k in enumerate(sizes)
        for p in rng.sample(range(300), k)
    ]
    data_dir = write_tables(tmp_path, {"class_schedule": rows})
    if large_scales:
        level_thresholds = iter(large_scales)
        monkeypatch.setattr(
            triangles, "_least_large_scale", lambda *_: next(level_thresholds, None)
        )
    assert_matches_sql(
        queries.instructor_triangles(spark, data_dir),
        data_dir,
        plain_sql("instructor_triangles"),
    )
