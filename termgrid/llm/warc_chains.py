"""Resolve WARC record boundaries using pointer jumping.

A split alone cannot tell whether a candidate record is real or embedded in another record's payload. However, each
candidate points to its successor's offset, and the real records are exactly those reachable from offset 0. Pointer
jumping runs within each split first, which leaves only about one node per split for Spark to process.
"""

import numpy as np
from pyspark.sql import DataFrame

from termgrid.sources.scratch import materialise, materialise_with_count


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor in the sorted `offsets`. The tail of a chain points to itself."""
    indices = np.searchsorted(offsets, successors)
    return np.where(
        offsets.take(indices, mode="clip") == successors,
        indices,
        np.arange(len(offsets)),
    )


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate in a split, return the first offset on its chain that is not a candidate in that split."""
    pointers = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def reachable_mask(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> np.ndarray:
    """Return a boolean mask of the candidates in a split that are reachable from `entry_offset`."""
    pointers = _successor_indices(offsets, successors)
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return is_reachable


def find_reachable_offsets(start_offsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the (`file`, `offset`) pairs reachable from `start_offsets` along `edges` from `offset` to `target`.

    Each iteration doubles the distance covered and the edge length, so a chain of n nodes takes about log n iterations.
    """
    reachable, (edges, edge_count) = start_offsets, materialise_with_count(edges)
    while edge_count:
        reachable = materialise(
            reachable.union(
                edges.join(reachable, ["file", "offset"]).select("file", "target")
            )
        )
        two_hop_paths = edges.join(
            edges.toDF("file", "target", "further"), ["file", "target"]
        )
        edges, edge_count = materialise_with_count(
            two_hop_paths.selectExpr("file", "offset", "further AS target")
        )
    return reachable
