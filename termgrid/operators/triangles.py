"""Count triangles in the instructor graph without enumerating the edges of large courses.

A course with k instructors contains about k^3/6 triangles. To avoid enumerating them, instructors are grouped into
*communities* (the `circle` column) by their set of large courses, or by their largest course if none is large. Each
community is a clique. Two communities are *adjacent* if they share a large course, which also connects all their members.
Only the remaining edges, called *bridges* here, are enumerated. Triangles are counted by their number of bridges:

* none: counted recursively on the much smaller community graph;
* one: the third vertex is any member of a community adjacent to both endpoints;
* two: derived from the number of bridges from the shared endpoint into each community;
* three: enumerated once each, starting from the vertex with the fewest bridges.

The large-course threshold is cost-based and never affects the result. A `node` represents `weight` instructors with the
same neighbours. `closed` counts the connected ordered pairs of one such instructor's neighbours, which is twice their
triangle count.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.operators.graph import shared
from termgrid.operators.skew import join_summary, set_fingerprint, tiled_join
from termgrid.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_metric,
)

# A course's scale is floor(log2(node count)). Below this scale, enumerating its edges is always cheap.
MIN_LARGE_SCALE = 5


def _least_large_scale(members: DataFrame, max_scale: int) -> int | None:
    """Return the cheapest scale threshold for large courses, or None if none halves the pairwise comparisons.

    Small courses compare nodes and large courses compare communities, but more large courses mean more communities.
    """
    if max_scale < MIN_LARGE_SCALE:
        return None
    course_counts = members.groupBy("scale").agg(F.countDistinct("code")).collect()
    community_counts = (
        members.filter(F.col("scale") >= MIN_LARGE_SCALE)
        .withColumn("least", F.expr(f"explode(sequence({MIN_LARGE_SCALE}, scale))"))
        .groupBy("least", "node")
        .agg(set_fingerprint("code").alias("circle"))
        .groupBy("least")
        .agg(F.countDistinct("circle"))
    )

    def estimate_pairs(threshold: int, n_communities: int) -> int:
        return sum(
            n * (2**scale if scale < threshold else min(2**scale, n_communities)) ** 2
            for scale, n in course_counts
        )

    best = min(
        sorted(community_counts.collect(), reverse=True),
        key=lambda candidate: estimate_pairs(*candidate),
    )
    return (
        best.least
        if 2 * estimate_pairs(*best) <= estimate_pairs(max_scale + 1, 0)
        else None
    )


def _cross_community_pairs(endpoints: DataFrame, key: str) -> DataFrame:
    """Pair `end` values from different communities as `host` and `guest`, emitting each unordered pair once per `key`.

    Every such pair has an endpoint outside the key's most frequent community, so one side of the self-join is filtered
    to those endpoints.
    """
    top_community = (
        endpoints.groupBy(key, "end.circle")
        .count()
        .groupBy(key)
        .agg(F.expr("max(struct(count, circle)) AS top"))
    )
    flagged_endpoints = materialise(
        join_summary(endpoints, top_community, key).selectExpr(
            key, "end", "end.circle = top.circle AS inside"
        )
    )
    outside_endpoints = flagged_endpoints.filter("NOT inside").selectExpr(
        key, "end AS guest"
    )
    pairs = tiled_join(
        outside_endpoints, flagged_endpoints.withColumnRenamed("end", "host"), [key]
    )
    return pairs.filter("inside OR host.circle < guest.circle").drop("inside")


def _symmetrise_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, host, guest, guest, host) AS (host, guest)")


def _one_bridge_triangles(
    bridges: DataFrame, adjacency: DataFrame, nodes: DataFrame
) -> list[DataFrame]:
    """Return partial `closed` counts by `node`. Bridges between the same two communities share their third vertices."""
    keyed_bridges = bridges.selectExpr(
        "*", "host.circle AS first", "guest.circle AS second"
    )
    community_pairs = materialise(
        keyed_bridges.groupBy("first", "second").agg(
            F.expr("sum(host.weight * guest.weight) AS links")
        )
    )
    common_neighbours = materialise(
        tiled_join(
            community_pairs, adjacency.toDF("first", "circle", "size"), ["first"]
        ).join(
            adjacency.selectExpr("circle AS second", "other AS circle"),
            ["second", "circle"],
            "left_semi",
        )
    )
    third_vertex_counts = common_neighbours.groupBy("first", "second").agg(
        F.sum("size").alias("size")
    )
    closed_by_community = common_neighbours.groupBy("circle").agg(
        F.sum("links").alias("closed")
    )
    return [
        join_summary(
            keyed_bridges, third_vertex_counts, ["first", "second"]
        ).selectExpr("host.node", "2 * guest.weight * size AS closed"),
        join_summary(nodes, closed_by_community, "circle").select("node", "closed"),
    ]


def _two_bridge_triangles(
    bridges: DataFrame, adjacency: DataFrame | None
) -> list[DataFrame]:
    """Return partial `closed` counts by `node`.

    A `guest` forms a triangle with each pair of its `host` neighbours in the same or adjacent communities.
    """
    keyed_bridges = bridges.selectExpr("*", "guest.node AS visitor", "host.circle")
    join_keys = ["visitor", "circle"]
    neighbour_counts = (
        keyed_bridges.groupBy(*join_keys)
        .agg(F.sum("host.weight").alias("hosts"))
        .withColumn("known", F.expr("hosts - 1"))
    )
    if adjacency is not None:
        candidates = materialise(
            neighbour_counts.drop("known").join(
                adjacency.select("circle").distinct(), "circle", "left_semi"
            )
        )
        community_pairs = tiled_join(
            candidates,
            candidates.selectExpr("visitor", "circle AS other", "hosts AS known"),
            ["visitor"],
        )
        adjacent_counts = community_pairs.join(
            adjacency, ["circle", "other"], "left_semi"
        ).drop("other")
        neighbour_counts = (
            neighbour_counts.unionByName(adjacent_counts)
            .groupBy(*join_keys, "hosts")
            .agg(F.sum("known").alias("known"))
        )
    neighbour_counts = neighbour_counts.filter("known > 0")
    return [
        neighbour_counts.selectExpr("visitor AS node", "hosts * known AS closed"),
        join_summary(keyed_bridges, neighbour_counts, join_keys).selectExpr(
            "host.node", "2 * guest.weight * known AS closed"
        ),
    ]


def _three_bridge_triangles(bridges: DataFrame) -> DataFrame:
    """Return one row of `node` and `closed` for each vertex of each three-bridge triangle."""
    ranks = bridges.groupBy("host").agg(F.expr("struct(count(*), host.node)"))
    oriented_edges = materialise(
        join_summary(bridges, ranks.toDF("host", "low"), "host")
        .transform(join_summary, ranks.toDF("guest", "high"), "guest")
        .filter("low < high")
        .selectExpr("host AS apex", "guest AS end")
    )
    vertices = (
        _cross_community_pairs(oriented_edges, "apex")
        .join(bridges, ["host", "guest"], "left_semi")
        .selectExpr(
            "inline(array(apex, host, guest))",
            "apex.weight * host.weight * guest.weight AS copies",
        )
    )
    return vertices.selectExpr("node", "2 * (copies div weight) AS closed")


def _count_degrees_and_triangles(members: DataFrame) -> DataFrame:
    """Compute `degree` and `closed` for each `node` from distinct rows of `node`, `weight` and `code`."""
    course_sizes = (
        members.groupBy("code")
        .agg(F.count("*").alias("nodes"))
        .withColumn("scale", F.floor(F.log2("nodes")))
    )
    members, max_scale = materialise_with_metric(
        join_summary(members, course_sizes, "code"), F.max("scale")
    )
    threshold = _least_large_scale(members, max_scale or 0)
    is_large = F.lit(False) if threshold is None else F.col("scale") >= threshold
    largest_courses = members.groupBy("node", "weight").agg(
        F.expr("max(struct(nodes, code)).code AS code")
    )
    grouping_courses = largest_courses.unionByName(
        members.filter(is_large).select(*largest_courses.columns)
    ).distinct()
    nodes = materialise(
        grouping_courses.groupBy("node", "weight").agg(
            set_fingerprint("code").alias("circle")
        )
    )
    communities = nodes.groupBy("circle").agg(
        F.sum("weight").alias("size"), F.min("node").alias("node")
    )
    endpoints = members.filter(~is_large).join(nodes, ["node", "weight"])
    edges = _cross_community_pairs(
        endpoints.select("code", F.struct(*nodes.columns).alias("end")), "code"
    )

    if threshold is None:
        adjacency = None
        community_stats = communities.selectExpr(
            "circle", "size - 1 AS degree", "(size - 1) * (size - 2) AS closed"
        )
    else:
        community_courses = materialise(
            communities.join(members.filter(is_large), "node").select(
                "circle", "size", "code"
            )
        )
        community_pairs = tiled_join(
            community_courses.drop("size"),
            community_courses.withColumnRenamed("circle", "other"),
            ["code"],
        )
        adjacency, community_stats = materialise_all(
            community_pairs.filter("circle != other")
            .select("circle", "other", "size")
            .distinct(),
            _count_degrees_and_triangles(
                community_courses.toDF("node", "weight", "code")
            ).withColumnRenamed("node", "circle"),
        )
        remaining_communities = communities.join(community_stats, "circle", "left_anti")
        community_stats = community_stats.union(
            remaining_communities.selectExpr(
                "circle", "size - 1", "(size - 1) * (size - 2)"
            )
        )
        edges = edges.join(
            adjacency,
            F.expr("host.circle = circle AND guest.circle = other"),
            "left_anti",
        )
    bridges = materialise(_symmetrise_edges(edges).distinct())

    partial_counts = [
        join_summary(nodes, community_stats, "circle").select(
            "node", "degree", "closed"
        ),
        bridges.selectExpr("host.node", "guest.weight AS degree"),
        *(
            []
            if adjacency is None
            else _one_bridge_triangles(bridges, adjacency, nodes)
        ),
        *_two_bridge_triangles(bridges, adjacency),
        _three_bridge_triangles(bridges),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    return all_counts.groupBy("node").agg(
        F.sum("degree").alias("degree"), F.sum("closed").alias("closed")
    )


def instructor_triangles(members: DataFrame) -> DataFrame:
    """Return each connected instructor's `degree`, number of `triangles` and local `clustering` coefficient."""
    memberships = materialise(
        shared(members).selectExpr("instructor AS node", "1L AS weight", "code")
    )
    clustering = "if(degree > 1, closed / (degree * (degree - 1)), 0D) AS clustering"
    return _count_degrees_and_triangles(memberships).selectExpr(
        "node AS instructor", "degree", "closed div 2 AS triangles", clustering
    )
