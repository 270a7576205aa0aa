"""Skew-resistant joins and ranking for data with hot keys.

Adaptive query execution (AQE) already splits join partitions that are large in bytes. It cannot anticipate the fan-out
of a many-to-many join or split a window partition; these helpers cover those two cases with exact results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termgrid.session import shuffle_partitions

BROADCAST_ROWS = 100_000
TILE_ROWS = 2_000
NUMBERING_SHARDS = 256
UNSHARDED_ROWS = 50_000
BLOOM_FILTER_WORDS = 2**18


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Eagerly check a narrow DataFrame's size. Broadcast it if it has at most `max_rows` rows, else return it as is.

    Use this when the other join side is too expensive to shuffle while AQE determines the size at runtime.
    """
    head = df.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(head, df.schema))
        if head.num_rows <= max_rows
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions. Use before a step that is expensive for its input size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def explode_range(
    df: DataFrame, size: str, name: str, chunk: int = TILE_ROWS
) -> DataFrame:
    """Repeat each row with `name` from 0 to `size` - 1, splitting long ranges across tasks. `size` must be positive."""
    chunks = df.withColumn(
        "_from", F.expr(f"explode(sequence(0L, {size} - 1, {chunk}))")
    )
    index = F.expr(f"explode(sequence(_from, least(_from + {chunk}, {size}) - 1))")
    return (
        repartition_by_keys(chunks, *chunks.columns)
        .withColumn(name, index)
        .drop("_from")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, rebalancing the aggregate so that AQE can split a hot key.

    Spark would otherwise join in the final aggregation stage, where it never splits skewed partitions. Splitting at the
    cost of an extra shuffle requires `SKEW_SETTINGS`, which `start_session` and `materialise` apply.
    """
    return rows.join(
        summary.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose `keys` occur in `build_side`, plus a few false positives, to shrink a large join's shuffle.

    The filter is a bitmap of the key hashes. It has at most `BLOOM_FILTER_WORDS` rows, so it can always be broadcast.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word = F.expr(f"pmod(shiftright({key_hash}, 6), {BLOOM_FILTER_WORDS})")
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = F.broadcast(
        build_side.groupBy(word.alias("_word")).agg(F.expr(f"bit_or({bit}) AS _bits"))
    )
    return (
        rows.withColumn("_word", word)
        .join(bitmap, "_word")
        .filter(f"_bits & {bit} != 0")
        .select(*rows.columns)
    )


def set_fingerprint(member: str | Column, over: WindowSpec | None = None) -> Column:
    """Aggregate distinct members into a 128-bit fingerprint, to compare sets without collecting them."""
    halves = (F.bit_xor(F.xxhash64(F.lit(seed), member)) for seed in (1, 2))
    return F.concat_ws(
        ":", *(F.hex(half.over(over) if over else half) for half in halves)
    )


def _tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return the tile grid dimensions (`_rows`, `_columns`) for the hash of each hot key.

    Sizes affect only partitioning, so they are estimated from a sample of about twenty rows per tile. At most
    `BROADCAST_ROWS` keys are returned; any other key has under 1 / `BROADCAST_ROWS` of the work and is not split.
    """
    sample_modulus = max(tile_rows // 20, 1)

    def sample_keys(side: DataFrame, is_left: bool) -> DataFrame:
        sampled = side.filter(
            f"pmod(hash({', '.join(side.columns)}), {sample_modulus}) = 0"
        )
        return sampled.selectExpr(
            f"xxhash64({', '.join(keys)}) AS _key", f"{is_left} AS is_left"
        )

    return (
        sample_keys(left, True)
        .union(sample_keys(right, False))
        .groupBy("_key")
        .agg(
            F.expr(
                f"1 + count_if(is_left) * {sample_modulus} div {tile_rows} AS _rows"
            ),
            F.expr(
                f"1 + count_if(NOT is_left) * {sample_modulus} div {tile_rows} AS _columns"
            ),
        )
        .filter("_rows * _columns > 1")
        .orderBy(F.expr("-_rows * _columns"), "_key")
        .limit(BROADCAST_ROWS)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys into tiles of about `tile_rows` rows per side.

    A left row is replicated across one row of its key's tile grid and a right row across one column, so each pair joins
    in exactly one tile. Duplicate rows get the same salt, so neither side should have very many. `distinct`
    deduplicates within each tile, without an extra shuffle.
    """
    grids = F.broadcast(_tile_grids(left, right, keys, tile_rows))
    tile_key = [*keys, "_rows_at", "_columns_at"]

    def assign_tiles(
        side: DataFrame, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        with_grid = side.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _key").join(
            grids, "_key", "left"
        )
        salted = with_grid.selectExpr(
            *side.columns,
            f"if({salt_axis} IS NULL, 0, pmod(xxhash64({', '.join(side.columns)}), {salt_axis})) AS {salt_axis}_at",
            f"explode(sequence(0, coalesce({replication_axis}, 1) - 1)) AS {replication_axis}_at",
        )
        return repartition_by_keys(salted, *tile_key)

    joined = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), tile_key
    )
    return (joined.distinct() if distinct else joined).drop("_rows_at", "_columns_at")


def ordered_pairs(
    members: DataFrame, keys: Sequence[str], member: str, names: tuple[str, str]
) -> DataFrame:
    """Self-join on `keys` to list pairs of different members, smaller value first, for pairwise reports."""
    left, right = (members.withColumnRenamed(member, name) for name in names)
    return tiled_join(left, right, keys).filter(F.col(names[0]) < F.col(names[1]))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    unique: Sequence[str],
    by: Column | None = None,
    shards: int = NUMBERING_SHARDS,
) -> DataFrame:
    """Add a zero-based row `number` within `keys` in ascending order of `by`, without sorting a group in one task.

    Rows are numbered within shards, and each shard is offset by the sizes of those before it. `by` must have low
    cardinality. Ties are broken in an arbitrary but deterministic order derived from the `unique` columns. If `by`
    alone splits a group finely enough, use a single shard to sort ties by those columns.
    """
    shard_key = [*keys, "_rank", "_shard"]
    sharded = df.withColumns(
        {
            "_rank": F.lit(0) if by is None else by,
            "_shard": F.pmod(F.xxhash64(*unique), F.lit(shards)),
        }
    )
    running_total = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_rank", "_shard")
    )
    offsets = (
        sharded.groupBy(*shard_key)
        .count()
        .select(*shard_key, (running_total - F.col("count")).alias("_offset"))
    )
    return (
        sharded.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*shard_key).orderBy(*unique)),
        )
        .join(offsets, shard_key)
        .select(*df.columns, F.expr("_offset + _place - 1").alias("number"))
    )


def with_adaptive_row_number(
    df: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    unique: Sequence[str],
    by: Column | None = None,
    shards: int = NUMBERING_SHARDS,
) -> DataFrame:
    """Like `with_row_number`, but shard only the large groups. Use this when most groups are small.

    Small groups would have about one shard per row, so they are numbered in a single shuffle instead. `sizes` holds
    each group's approximate `size`, which affects only performance. At most `BROADCAST_ROWS` groups are sharded.
    """
    key_hash = F.xxhash64(*keys)
    large_groups = (
        sizes.filter(F.col("size") > UNSHARDED_ROWS)
        .select(key_hash.alias("_key"), "size")
        .distinct()
    )
    hot_keys = F.broadcast(
        large_groups.orderBy(F.desc("size"), "_key")
        .limit(BROADCAST_ROWS)
        .select("_key")
    )
    sharded, unsharded = (
        df.join(hot_keys, key_hash == F.col("_key"), how)
        for how in ("left_semi", "left_anti")
    )
    order = [
        *([] if by is None else [by]),
        F.pmod(F.xxhash64(*unique), F.lit(shards)),
        *unique,
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return with_row_number(sharded, keys, unique, by, shards).unionByName(
        unsharded.withColumn("number", row_number)
    )


def top(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, ranked in `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
