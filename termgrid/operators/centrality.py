"""Weighted PageRank on the instructor graph, computed from course memberships without building an edge list.

An instructor's `share` is their score divided by their strength (weighted degree). The total contribution from their
neighbours is the sum, over their courses, of the course's total share minus their own. Each iteration therefore takes
two joins and two aggregations.

The graph is undirected, so the iteration matrix has real eigenvalues bounded in magnitude by the damping factor.
Chebyshev acceleration (Golub and Varga, 1961) then needs under a third as many iterations as the power method. The
iteration count is known in advance, so nothing has to be collected to the driver to check convergence.
"""

import math
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.operators.graph import shared
from termgrid.operators.skew import join_summary
from termgrid.sources.scratch import materialise, materialise_with_count

DAMPING = 0.85
TOLERANCE = 1e-8

_STEPS_PER_CHECKPOINT = 4


def chebyshev_weights(damping: float, tolerance: float) -> list[float]:
    """Return one extrapolation weight per iteration needed to scale the initial error down by `tolerance`."""
    convergence_rate = (1 - math.sqrt(1 - damping**2)) / damping
    weights = [1.0, 2 / (2 - damping**2)]
    while 2 * convergence_rate ** len(weights) > tolerance:
        weights.append(4 / (4 - damping**2 * weights[-1]))
    # The weights converge quickly. Rounding up makes them repeat exactly, so Spark can reuse its generated code.
    return [math.ceil(weight * 10_000) / 10_000 for weight in weights]


def _build_hub_transitions(
    memberships: DataFrame, instructors: DataFrame, damping: float
) -> DataFrame:
    """Build the transition weights (`gain`) from each hub's total share to its instructors. Each course is a hub.

    Each instructor also has a self-loop hub with a negative ID. It subtracts the instructor's own contribution to their
    course totals and carries their state forward, so that iterations can be chained in one query plan.
    """
    hubs = materialise(
        memberships.select("code")
        .distinct()
        .selectExpr("code", "monotonically_increasing_id() AS hub")
    )
    hub_members = memberships.join(instructors, "instructor").join(hubs, "code")
    course_transitions = hub_members.selectExpr(
        "id", "hub", f"{damping}D / strength", "0D"
    )
    self_loops = instructors.selectExpr(
        "id",
        "-1 - id",
        f"-{damping}D * courses / strength",
        f"(1 - {damping}D) / strength",
    )
    return course_transitions.union(self_loops).toDF("id", "hub", "gain", "base")


def instructor_centrality(
    memberships: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each connected instructor's `strength` (total edge weight) and PageRank `score`. Scores sum to 1."""
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping factor must lie between 0 and 1, and the tolerance above 0"
        )
    shared_memberships = materialise(shared(memberships))
    instructors, instructor_count = materialise_with_count(
        shared_memberships.groupBy("instructor")
        .agg(F.sum("colleagues").alias("strength"), F.count("*").alias("courses"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    transitions = materialise(
        _build_hub_transitions(shared_memberships, instructors, damping)
    )

    state = instructors.selectExpr(
        "id", "1 / strength AS share", "1 / strength AS earlier"
    )
    for weight_batch in batched(
        chebyshev_weights(damping, tolerance), _STEPS_PER_CHECKPOINT
    ):
        for weight in weight_batch:
            hub_totals = (
                join_summary(transitions, state, "id")
                .groupBy("hub")
                .sum("share", "earlier")
            )
            extrapolation_sql = f"{weight}D * (base + gain * share) + if(hub < 0, (1 - {weight}D) * earlier, 0)"
            contributions = join_summary(
                transitions, hub_totals.toDF("hub", "share", "earlier"), "hub"
            ).groupBy("id")
            previous_share = F.expr("sum(if(hub < 0, share, 0)) AS earlier")
            state = contributions.agg(
                F.expr(f"sum({extrapolation_sql}) AS share"), previous_share
            )
        state = materialise(state)
    score_sql = f"share * strength / {instructor_count or 1} AS score"
    return instructors.join(state, "id").selectExpr("instructor", "strength", score_sql)
