"""Check that the skew-handling and matching helpers return the same results as naive implementations."""

import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from termgrid.operators import matching, skew
from tests.builders import row_multiset


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark):
    left = spark.range(200).selectExpr("if(id < 190, 0, id) AS key", "id AS a")
    right = spark.range(100, 195).selectExpr("if(id < 185, 0, id) AS key", "id AS b")
    joined = skew.tiled_join(left, right, ["key"], tile_rows=16).withColumn(
        "task", F.spark_partition_id()
    )
    assert row_multiset(joined, "key", "a", "b") == row_multiset(
        left.join(right, "key"), "key", "a", "b"
    )
    rows_per_partition = row_multiset(joined, "task")
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_ordered_pairs(spark):
    members = spark.range(9).selectExpr("id % 2 AS team", "id")
    pairs = skew.ordered_pairs(members, ["team"], "id", ("a", "b"))
    assert sorted(row_multiset(pairs, "a", "b").elements()) == [
        (a, b) for a, b in combinations(range(9), 2) if a % 2 == b % 2
    ]


def test_explode_range_across_chunk_boundaries(spark):
    exploded = skew.explode_range(spark.range(1, 9), "id", "n", chunk=3)
    assert row_multiset(exploded, "id", "n") == {
        (size, n): 1 for size in range(1, 9) for n in range(size)
    }


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 30, 0) AS key", "id", "id * 7 % 5 AS size"
    )
    groups = {}
    for record in (
        skew.with_row_number(df, ["key"], ["id"], by=F.col("size"))
        .orderBy("number")
        .collect()
    ):
        groups.setdefault(record.key, []).append(record)
    assert sum(map(len, groups.values())) == 3000
    for records in groups.values():
        assert [record.number for record in records] == list(range(len(records)))
        assert [record["size"] for record in records] == sorted(
            record["size"] for record in records
        )


@pytest.mark.parametrize("by", [None, "rank"])
def test_adaptive_row_number_matches_row_number_for_small_and_large_groups(
    spark, monkeypatch, by
):
    monkeypatch.setattr(skew, "UNSHARDED_ROWS", 500)
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 30, 0) AS key", "id", "id * 7 % 5 AS rank"
    )
    group_sizes = df.groupBy("key").agg(F.count("*").alias("size"))
    window_args = (["key"], ["id"], F.col(by) if by else None)
    expected = row_multiset(skew.with_row_number(df, *window_args), "id", "number")
    assert (
        row_multiset(
            skew.with_adaptive_row_number(df, group_sizes, *window_args), "id", "number"
        )
        == expected
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, capsys, size, is_broadcast):
    df = skew.broadcast_if_small(spark.range(size), max_rows=10)
    df.explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out, df.count()) == (is_broadcast, size)


def make_string_df(spark, column_name, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


@pytest.mark.parametrize("untiled_needles", [matching.UNTILED_NEEDLES, 8])
def test_wildcard_join_matches_brute_force_comparison(
    spark, monkeypatch, untiled_needles
):
    monkeypatch.setattr(matching, "UNTILED_NEEDLES", untiled_needles)
    patterns = [
        "".join(parts) for size in range(5) for parts in product("aB%_", repeat=size)
    ]
    patterns += [
        "%\\%",
        "(a%",
        "a.b",
        "%$",
        "É_",
        "%abcdefghijklmno%",
        "%abcdefghijklmnX%",
        "[ab]",
    ]
    texts = [
        "".join(parts) for size in range(5) for parts in product("Ab", repeat=size)
    ]
    texts += ["a\\b", "(ab", "a.b", "a\nb", "1$", "é😀", "-abcdefghijklmno-", "[AB]"]

    def is_match(pattern, text):
        regex = "".join(
            {"%": ".*", "_": "."}.get(character, re.escape(character))
            for character in pattern
        )
        return re.fullmatch(regex, text, re.IGNORECASE | re.DOTALL)

    joined = matching.wildcard_join(
        make_string_df(spark, "p", patterns),
        "p",
        make_string_df(spark, "t", texts),
        "t",
    )
    assert row_multiset(joined, "p", "t") == {
        pair: 1 for pair in product(patterns, texts) if is_match(*pair)
    }


def test_wildcard_only_patterns_are_distributed_across_partitions(spark):
    patterns = spark.range(1000, numPartitions=1).selectExpr(
        "id AS a", "repeat('_', id % 4) || '%' AS p"
    )
    texts = spark.range(1000, numPartitions=1).selectExpr("string(id) AS t")
    joined = matching.wildcard_join(patterns, "p", texts, "t")
    rows_per_partition = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == sum(
        a % 4 <= len(str(b)) for a, b in product(range(1000), repeat=2)
    )
    assert max(rows_per_partition) < sum(rows_per_partition) / 2


def test_wildcard_join_avoids_catastrophic_backtracking(spark):
    patterns = make_string_df(spark, "p", ["%a" * 200 + "%b"])
    texts = make_string_df(spark, "t", ["a" * 2000])
    assert matching.wildcard_join(patterns, "p", texts, "t").count() == 0
