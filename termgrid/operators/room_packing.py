"""Greedy room allocation for a single pool and day, run on executors.

Rooms are indexed by `number` in ascending size order. The day is split into segments at the requested start and end
times. Each segment has an occupancy bitmap with one bit per room, so finding a demand's free rooms is vectorised.
"""

import numpy as np
import pyarrow as pa

_ALLOCATION_ORDER = [
    ("end_minute", "ascending"),
    ("start_minute", "ascending"),
    ("seats", "descending"),
    ("max_size", "ascending"),
]


def _build_occupancy_bitmap(
    bookings: pa.Table, boundaries: np.ndarray, n_rooms: int
) -> np.ndarray:
    """Return a packed bitmap of the booked rooms for each segment between consecutive boundaries."""
    room, start, end = (
        bookings[name].to_numpy() for name in ("number", "start_minute", "end_minute")
    )
    occupancy = np.zeros((len(boundaries) - 1, (n_rooms + 7) // 8), np.uint8)
    for segment in range(len(occupancy)):
        is_booked = np.zeros(n_rooms, bool)
        is_booked[
            room[
                (room < n_rooms)
                & (start < boundaries[segment + 1])
                & (boundaries[segment] < end)
            ]
        ] = True
        occupancy[segment] = np.packbits(is_booked)
    return occupancy


def pack_day(demands: pa.Table, bookings: pa.Table) -> pa.Table:
    """Return one row per demand and assigned `room_number`, with a zero-based `number` within the demand.

    Each demand gets up to `missing` of the smallest free rooms among the `eligible` rooms starting at index `first`.
    Demands are processed by earliest end time, with larger classes first for identical times.
    """
    demands = demands.sort_by(_ALLOCATION_ORDER)
    assignments = [np.empty((3, 0), np.int64)]
    if demands.num_rows:
        columns = ("start_minute", "end_minute", "first", "eligible", "missing")
        start, end, first_room, n_eligible, n_missing = (
            demands[name].to_numpy() for name in columns
        )
        boundaries = np.union1d(start, end)
        occupancy = _build_occupancy_bitmap(
            bookings, boundaries, (first_room + n_eligible).max()
        )
        for idx, (start_segment, end_segment) in enumerate(
            zip(boundaries.searchsorted(start), boundaries.searchsorted(end))
        ):
            byte_offset, bit_offset = divmod(first_room[idx], 8)
            occupancy_view = occupancy[
                start_segment:end_segment,
                byte_offset : byte_offset + (bit_offset + n_eligible[idx] + 7) // 8,
            ]
            is_free = np.unpackbits(~np.bitwise_or.reduce(occupancy_view)).view(bool)
            selected = np.flatnonzero(
                is_free[bit_offset : bit_offset + n_eligible[idx]]
            )[: n_missing[idx]]
            is_assigned = np.zeros_like(is_free)
            is_assigned[bit_offset + selected] = True
            occupancy_view |= np.packbits(is_assigned)
            assignments.append(
                np.stack(
                    [
                        np.full(len(selected), idx),
                        np.arange(len(selected)),
                        first_room[idx] + selected,
                    ]
                )
            )
    demand_indices, ordinals, room_numbers = np.concatenate(assignments, axis=1)
    return (
        demands.take(demand_indices)
        .append_column("number", pa.array(ordinals))
        .append_column("room_number", pa.array(room_numbers))
    )
