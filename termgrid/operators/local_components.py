"""The partition-local step of connected components: union-find over the edges in a single task."""

from collections.abc import Iterator
from itertools import batched

import pandas as pd

RESULT_SCHEMA = "label {node}, rank bigint, leader {node}"


def local_leaders(
    frames: Iterator[pd.DataFrame], edges_at_once: int
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node in its local component.

    Intended for `mapInPandas` over (`rank_a`, `a`, `rank_b`, `b`). Edges are processed in batches to bound memory, so a
    node can be emitted once per batch.
    """
    edges = (
        edge
        for pdf in frames
        for edge in zip(zip(pdf.rank_a, pdf.a), zip(pdf.rank_b, pdf.b))
    )
    for batch in batched(edges, edges_at_once):
        parents = {node: node for edge in batch for node in edge}
        for edge in batch:
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            parents[max_root] = min_root
        yield pd.DataFrame(
            [(node[1], *_find_root(parents, node)) for node in parents],
            columns=["label", "rank", "leader"],
        )


def _find_root(parents: dict, node: tuple) -> tuple:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
