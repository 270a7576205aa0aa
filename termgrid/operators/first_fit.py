"""Executor-side step of exam scheduling: sequentially assign each course its earliest available period."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, count, groupby

import pandas as pd

WORD_BITS = 63
RESULT_SCHEMA = "semester string, code string, circle string, period int"


class _UsedPeriods:
    """Track the periods used by a clique: every period below `first_open`, plus those in `later`."""

    def __init__(self):
        self.first_open, self.later = 1, set()

    def add(self, period: int) -> None:
        self.later.add(period)
        while self.first_open in self.later:
            self.later.remove(self.first_open)
            self.first_open += 1


def _assign_block_periods(rows: Iterable[tuple]) -> Iterator[tuple[str, str, str, int]]:
    used_by_clique = defaultdict(_UsedPeriods)
    for code, entries in groupby(rows, lambda row: row.code):
        if pd.isna(code):
            for entry in entries:
                for bit in range(entry.bits.bit_length()):
                    if entry.bits >> bit & 1:
                        used_by_clique[entry.circle].add(
                            entry.word * WORD_BITS + bit + 1
                        )
            continue
        memberships = list(entries)
        clique_states = [used_by_clique[entry.circle] for entry in memberships]
        candidates = count(max(state.first_open for state in clique_states))
        period = next(
            period
            for period in candidates
            if all(period not in state.later for state in clique_states)
        )
        for entry, state in zip(memberships, clique_states):
            state.add(period)
            yield entry.semester, code, entry.circle, period


def first_fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Assign first-fit exam periods in `mapInPandas`, keeping only one block's state in memory at a time.

    Input must be sorted by `semester`, `block`, `code` and `word`. Each block starts with rows whose `code` is null.
    These hold a bitmask of the periods already used by a clique (`circle`), split into 63-bit chunks (`bits`) indexed by
    `word`. The remaining rows, one per course and clique, are returned with the course's assigned `period`.
    """
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    blocks = groupby(rows, lambda row: (row.semester, row.block))
    for batch in batched(
        (row for _, block in blocks for row in _assign_block_periods(block)), 10_000
    ):
        yield pd.DataFrame(batch, columns=["semester", "code", "circle", "period"])
