"""Read-only maps from 64-bit hashes to numeric rows, stored as sorted arrays and memory-mapped by workers.

Each shard is an uncompressed Arrow file, so workers on the same machine share one copy in the page cache and only
the pages that lookups touch are read.

Hashes are uniformly distributed, so equal-width *buckets* of a shard's key range hold similar numbers of keys. An index
stores each bucket's start offset. The bucket encodes a hash's leading bits, so only the rest, its *tail*, is stored.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa

from termgrid.llm.hash_counts import KeyedValues, dictionary_encode, assign_shards
from termgrid.llm.task_files import whole_file

_KEYS_PER_BUCKET = 8
_KEYS_PER_BATCH = 1 << 13

# Per-shard metadata tracked by the reader: the key range, the widths of buckets and row numbers, and the sizes and
# addresses of the arrays.
_ARRAY_NAMES = ("bucket_starts", "tails", "row_numbers", "rows")
_LAYOUT = {
    **dict.fromkeys(("low", "high", "stretch_bits"), np.uint64),
    **dict.fromkeys(("number_bytes", "n_keys", "n_rows", *_ARRAY_NAMES), np.int64),
}


def write_shard(
    folder_uri: str, shard_id: int, entries: KeyedValues, tail_type: type = np.uint64
) -> None:
    """Write sorted keys and their rows to a shard file.

    64-bit tails store keys losslessly. With 32-bit tails, about three lookups in a billion return another key's row.
    """
    bounds = entries.keys[[0, -1]]
    buckets, tails = _split_bucket_and_tail(
        entries.keys - bounds[0],
        _bucket_width_bits(bounds, len(entries.keys)),
        np.dtype(tail_type),
    )
    rows, row_ids = dictionary_encode(entries.values)
    bucket_starts = np.cumulative_sum(
        np.bincount(buckets), include_initial=True
    ).astype(np.uint32)
    arrays = (
        bounds,
        bucket_starts,
        tails,
        row_ids.astype(np.min_scalar_type(len(rows))),
        rows.ravel(),
    )
    batch = pa.record_batch(
        [pa.LargeListArray.from_arrays([0, len(a)], a) for a in arrays],
        ["bounds", *_ARRAY_NAMES],
    )
    with whole_file(folder_uri, _shard_file_name(shard_id)) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)


class MappedTable:
    """A sharded lookup table in a local directory. Each shard is memory-mapped on first use.

    Looping over shards would slow lookups as the table grows. Instead, one array spans the addresses of all mappings,
    so the search is vectorised across shards. Only addresses inside a shard are read.
    """

    def __init__(
        self, folder: str, shards: int, written_shards: Collection[int], width: int
    ):
        self.folder, self.width = folder, width
        self.layout = {name: np.zeros(shards, dtype) for name, dtype in _LAYOUT.items()}
        self.is_written = np.isin(np.arange(shards), written_shards)
        self.is_mapped = np.zeros(shards, bool)
        self.memory = self.zero_row = pa.py_buffer(np.zeros(width))
        self.mapped = [self.zero_row]

    def lookup(
        self, keys: np.ndarray, mask: np.ndarray | bool = True, width: int | None = None
    ) -> np.ndarray:
        """Return the first `width` values for each key selected by `mask`, and zeros for unselected or missing keys."""
        shards = assign_shards(keys, len(self.is_written)).astype(np.int64)
        width = width or self.width
        mask = mask & self.is_written[shards]
        for shard_id in np.unique(shards[mask & ~self.is_mapped[shards]]).tolist():
            self._map(shard_id)
        indices = np.flatnonzero(mask)
        row_starts = np.full(
            len(keys), (self.zero_row.address - self.memory.address) // 8
        )
        for batch_indices in np.split(indices, range(0, len(indices), _KEYS_PER_BATCH))[
            1:
        ]:
            hits, positions = self._search(shards[batch_indices], keys[batch_indices])
            row_starts[batch_indices[hits]] = self._row_starts(
                shards[batch_indices[hits]], positions
            )
        row_view = np.ndarray(
            self.memory.size // 8 - width + 1, f"V{8 * width}", self.memory, strides=8
        )
        return row_view[row_starts].view(np.float64).reshape(-1, width)

    def _map(self, shard_id: int) -> None:
        with pa.memory_map(f"{self.folder}/{_shard_file_name(shard_id)}") as file:
            buffer = file.read_buffer()
        batch = pa.ipc.open_file(buffer).get_batch(0)
        batch.validate()
        bounds, *arrays = (column.values.to_numpy() for column in batch)
        starts, tails, row_ids, rows = arrays
        width_bits = _bucket_width_bits(bounds, len(tails))
        self._require(
            len(starts) == (int(bounds[1] - bounds[0]) >> width_bits) + 2
            and len(row_ids) == len(tails)
        )
        sizes = row_ids.itemsize, len(tails), len(rows) // self.width
        for name, value in zip(
            _LAYOUT,
            (*bounds, width_bits, *sizes, *(array.ctypes.data for array in arrays)),
        ):
            self.layout[name][shard_id] = value
        self.is_mapped[shard_id], self.tail_type = True, tails.dtype
        start = min(buffer.address, self.memory.address)
        end = max(buffer.address + buffer.size, self.memory.address + self.memory.size)
        self.mapped.append(buffer)
        self.memory = pa.foreign_buffer(start, (end - start) // 8 * 8, base=self.mapped)

    def _require(self, is_valid: np.ndarray | bool) -> None:
        """Raise if a shard is corrupt. An unchecked stored offset could point into the gap between two mappings."""
        if not np.all(is_valid):
            raise ValueError(f"A shard in {self.folder} is damaged")

    def _view(
        self, name: str, shards: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a `dtype` view of all mapped memory and the start index of the named array in each shard."""
        elements = np.frombuffer(self.memory, dtype)
        return elements, (self.layout[name][shards] - self.memory.address) >> (
            elements.itemsize.bit_length() - 1
        )

    def _search(
        self, shards: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each key's bucket. Return the indices of the keys found and their positions in their shards."""
        min_keys, max_keys, width_bits = (
            self.layout[name][shards] for name in ("low", "high", "stretch_bits")
        )
        clipped_keys = np.minimum(np.maximum(keys, min_keys), max_keys)
        buckets, tails = _split_bucket_and_tail(
            clipped_keys - min_keys, width_bits, self.tail_type
        )
        bucket_starts, bucket_base = self._view("bucket_starts", shards, np.uint32)
        stored_tails, tail_base = self._view("tails", shards, self.tail_type)
        left, right = (
            tail_base + bucket_starts[bucket_base + buckets + step] - 1
            for step in (0, 1)
        )
        self._require(
            (left <= right) & (right - tail_base < self.layout["n_keys"][shards])
        )
        for power in reversed(range(int((right - left).max()).bit_length())):
            probe = np.minimum(left + (1 << power), right)
            left += (probe - left) * (stored_tails[probe] < tails)
        positions = np.minimum(left + 1, right)
        hits = np.flatnonzero(
            (left < right) & (stored_tails[positions] == tails) & (clipped_keys == keys)
        )
        return hits, (positions - tail_base)[hits]

    def _row_starts(self, shards: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each row's start offset. Row numbers vary in width by shard, so are unpacked from 64-bit words."""
        words, base = self._view("row_numbers", shards, np.int64)
        bits = 8 * self.layout["number_bytes"][shards]
        row_ids = (
            words[base + (positions * bits >> 6)] >> (positions * bits & 63)
            & (1 << bits) - 1
        )
        self._require(row_ids < self.layout["n_rows"][shards])
        _, base = self._view("rows", shards, np.float64)
        return base + row_ids * self.width


def _shard_file_name(shard_id: int) -> str:
    return f"shard-{shard_id:07}.arrow"


def _bucket_width_bits(bounds: np.ndarray, n_keys: int) -> int:
    return min(
        (int(bounds[1] - bounds[0]) * _KEYS_PER_BUCKET // n_keys | 1).bit_length(), 63
    )


def _split_bucket_and_tail(
    key_offsets: np.ndarray, width_bits: np.ndarray | int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each key's bucket and tail from its offset relative to the shard's minimum key."""
    tails = key_offsets << 64 - width_bits >> 64 - 8 * tail_type.itemsize
    return (key_offsets >> width_bits).astype(np.int64), tails.astype(tail_type)
