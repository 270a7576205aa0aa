"""Traversals of the prerequisite graph, whose edges point from `code` to `required_code`. It may contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.operators.skew import tiled_join
from termgrid.sources.scratch import materialise, materialise_with_count

EDGE_KEYS = ["code", "required_code"]


def prerequisite_closure(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure: every course reachable from each course, with the minimum number of `hops`.

    Each iteration extends the frontier of longest known paths. A small frontier is joined to all known paths, doubling
    the distance covered. For a large frontier that would produce many duplicates, so it is extended by one edge.
    """
    paths, n_edges = materialise_with_count(edges.selectExpr(*EDGE_KEYS, "1 AS hops"))
    max_hops, frontier_size = 1, n_edges
    while frontier_size:
        step_size = max_hops if frontier_size <= n_edges else 1
        frontier = paths.filter(f"hops = {max_hops}").selectExpr(
            "code", "required_code AS via"
        )
        extensions = paths.filter(f"hops <= {step_size}").withColumnRenamed(
            "code", "via"
        )
        extended_paths = tiled_join(frontier, extensions, ["via"]).selectExpr(
            *EDGE_KEYS, f"hops + {max_hops} AS hops"
        )
        max_hops += step_size
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy(*EDGE_KEYS)
            .agg(F.min("hops").alias("hops"))
        )
        paths, frontier_size = materialise_with_count(
            shortest_paths, f"hops = {max_hops}"
        )
    return paths


def _min_reachable_codes(edges: DataFrame) -> DataFrame:
    """Return `least`: each course's minimum code reachable forward (`ahead`) and backward (`behind`), itself included."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, code, required_code, false, required_code, code) AS (forward, code, via)"
    )
    labels = edges.selectExpr("explode(array(code, required_code)) AS code").distinct()
    labels = labels.selectExpr(
        "explode(array(true, false)) AS forward", "code", "code AS label"
    )
    changed = True
    while changed:
        # Pointer jumping: a label is a course already reached, so its own label is reachable too.
        candidate_labels = bidirectional_edges.union(labels).join(
            labels.withColumnRenamed("code", "via"), ["forward", "via"]
        )
        updated_labels, changed = materialise_with_count(
            candidate_labels.selectExpr("forward", "code", "label", "NULL AS old")
            .union(labels.selectExpr("*", "label AS old"))
            .groupBy("forward", "code")
            .agg(F.min("label").alias("label"), F.min("old").alias("old")),
            "label < old",
        )
        labels = updated_labels.drop("old")
    min_codes_sql = "struct(min(if(forward, label, NULL)) AS ahead, min(if(forward, NULL, label)) AS behind) AS least"
    return labels.groupBy("code").agg(F.expr(min_codes_sql))


def find_courses_in_cycles(edges: DataFrame) -> DataFrame:
    """Find courses that directly or transitively require themselves, keeping row counts linear in the number of edges.

    Courses on a cycle share the same minimum reachable code in each direction, so an edge whose endpoints differ is not
    on a cycle. If the forward and backward minimums are also equal, the edge is on a cycle through that code. The few
    remaining edges are rechecked in the next iteration.
    """
    cyclic_courses = edges.select("code").limit(0)
    unresolved = True
    while unresolved:
        min_codes = materialise(_min_reachable_codes(edges))
        candidate_edges = edges.join(min_codes, "code").join(
            min_codes.toDF("required_code", "least"), ["required_code", "least"]
        )
        candidate_edges, unresolved = materialise_with_count(
            candidate_edges, "least.ahead != least.behind"
        )
        cyclic_courses = cyclic_courses.union(
            candidate_edges.filter("least.ahead = least.behind").select("code")
        )
        edges = candidate_edges.filter("least.ahead != least.behind").select(*EDGE_KEYS)
    return cyclic_courses.distinct()


def prerequisite_depth(courses: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the `depth` of each course's longest prerequisite chain; null if `status` is "on_cycle" or "behind_cycle".

    Courses are removed in topological order once all their prerequisites are resolved. Any that remain lead to a cycle.
    """
    edges, n_edges = materialise_with_count(edges.select(*EDGE_KEYS))
    depths = courses.selectExpr(
        "code", "0 AS depth", "false AS is_stuck", "false AS is_circular"
    )
    depth, prev_n_edges = 0, None
    while n_edges not in (0, prev_n_edges):
        depth, prev_n_edges = depth + 1, n_edges
        depths = depths.union(edges.selectExpr("code", str(depth), "false", "false"))
        unresolved_courses = edges.selectExpr("code AS required_code")
        edges, n_edges = materialise_with_count(
            edges.join(unresolved_courses, "required_code", "left_semi")
        )
    return (
        depths.union(edges.selectExpr("code", "NULL", "true", "false"))
        .union(find_courses_in_cycles(edges).selectExpr("code", "NULL", "true", "true"))
        .groupBy("code")
        .agg(
            F.expr(
                "if(bool_or(is_circular), 'on_cycle', if(bool_or(is_stuck), 'behind_cycle', 'ok')) AS status"
            ),
            F.expr("if(bool_or(is_stuck), NULL, max(depth)) AS depth"),
        )
    )
