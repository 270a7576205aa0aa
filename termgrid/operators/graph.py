"""The instructor graph, in which two instructors share an edge if they have taught the same course in any terms.

The graph is stored as teaching assignments: distinct (instructor, code) rows. A course with k instructors has k
assignments but k(k-1)/2 edges, so edges are only generated when they are the output or cannot be avoided.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.labels import is_named_instructor, is_placeholder_instructor
from termgrid.operators.local_components import RESULT_SCHEMA, local_leaders
from termgrid.operators.skew import join_summary, ordered_pairs
from termgrid.session import pickle_by_value
from termgrid.sources.scratch import materialise, materialise_with_count

GRAPH_START_TERM = "201109"
MAX_LOCAL_EDGES = 500_000


def get_teaching_assignments(
    schedule: DataFrame, since: str = GRAPH_START_TERM, keep_blank: bool = False
) -> DataFrame:
    """Return distinct (instructor, code) rows from term `since` onwards, excluding placeholder instructors.

    `keep_blank` treats the empty name as an instructor.
    """
    is_instructor = (
        ~is_placeholder_instructor() if keep_blank else is_named_instructor()
    )
    return (
        schedule.where((F.col("semester") >= since) & is_instructor)
        .select("instructor", "code")
        .distinct()
    )


def shared(assignments: DataFrame) -> DataFrame:
    """Return the assignments for courses with multiple instructors, adding the number of `colleagues` on the course."""
    shared_courses = (
        assignments.groupBy("code")
        .agg(F.expr("count(*) - 1 AS colleagues"))
        .where("colleagues > 0")
    )
    return join_summary(assignments, shared_courses, "code")


def instructor_edges(assignments: DataFrame) -> DataFrame:
    """Return the edges with `x` < `y`, sorted by descending `weight`, the number of courses the two have in common."""
    pairs = ordered_pairs(assignments, ["code"], "instructor", ("x", "y"))
    return (
        pairs.groupBy("x", "y")
        .agg(F.count("*").alias("weight"))
        .orderBy(F.desc("weight"), "x", "y")
    )


def connected_instructors(assignments: DataFrame) -> DataFrame:
    """Return one row counting the `instructors` with at least one edge, i.e. more courses than they taught alone."""
    solo_courses = (
        assignments.groupBy("code")
        .agg(F.count("*").alias("n"), F.min("instructor").alias("instructor"))
        .where("n = 1")
    )
    deltas = assignments.selectExpr("instructor", "1 AS n").union(
        solo_courses.selectExpr("instructor", "-1")
    )
    return (
        deltas.groupBy("instructor")
        .agg(F.sum("n").alias("n"))
        .selectExpr("count_if(n > 0) AS instructors")
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_at_once: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Assign each `node` a `label` identifying its connected component over the edges (`a`, `b`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into a connected node with a lower
    hash, so the graph shrinks by a constant fraction per iteration regardless of its shape. To reduce iterations, each
    task first contracts its local edges in batches of `edges_at_once`, like a partial aggregate.
    """
    labels = nodes.selectExpr("node", "node AS label")
    schema = RESULT_SCHEMA.format(node=dict(nodes.dtypes)["node"])
    for seed in count():
        edges, n_edges = materialise_with_count(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not n_edges:
            return labels
        merges = materialise(
            edges.coalesce(math.ceil(n_edges / edges_at_once))
            .selectExpr(
                f"xxhash64({seed}, a) AS rank_a",
                "a",
                f"xxhash64({seed}, b) AS rank_b",
                "b",
            )
            .mapInPandas(
                partial(pickle_by_value(local_leaders), edges_at_once=edges_at_once),
                schema,
            )
            .groupBy("label")
            .agg(F.expr("min(struct(rank, leader)).leader AS merged"))
        )
        labels = labels.join(merges, "label", "left").selectExpr(
            "node", "coalesce(merged, label) AS label"
        )
        edges = (
            edges.join(merges.toDF("a", "merged_a"), "a")
            .join(merges.toDF("b", "merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )


def label_components(labels: DataFrame, group_col: str) -> DataFrame:
    """Replace `label` with the group's minimum instructor name in `group_col`, and add the group's size."""
    groups = labels.groupBy("label").agg(
        F.min("instructor").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return join_summary(labels, groups, "label").select(
        "instructor", group_col, f"{group_col}_size"
    )


def instructor_components(assignments: DataFrame) -> DataFrame:
    """Return each instructor's connected `component` over shared courses, identified by its minimum instructor name."""
    assignments = materialise(assignments)
    # A star graph per course gives the same connectivity as all of its pairwise edges.
    star_edges = join_summary(
        assignments,
        assignments.groupBy("code").agg(F.min("instructor").alias("hub")),
        "code",
    )
    labels = connected_components(
        assignments.selectExpr("instructor AS node").distinct(),
        star_edges.selectExpr("instructor AS a", "hub AS b"),
    )
    return label_components(
        materialise(labels.withColumnRenamed("node", "instructor")), "component"
    )
