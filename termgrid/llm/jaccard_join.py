"""Exact Jaccard similarity join on word-shingle sets, using the size-aware method of Deng, Tao and Li (2018).

With shingles ordered by ascending frequency, two similar sets must share c shingles within their short prefixes (prefix
filtering). A *small* set enumerates the c-subsets of its prefix and is paired only with sets that have the same subset.
A *large* set would have too many subsets, so it scans the posting list of each prefix shingle instead. The size
threshold between the two minimises the estimated cost. Candidate pairs are verified against the full sets.

A *signature* is a subset or a single shingle. Its `reach` is an upper bound on its set's overlap, assuming no rarer
shingle is shared. This bound prunes most candidates before verification.
"""

import math
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.shingles import ShingleSets, build_shingle_sets
from termgrid.llm.steps import STEP_SETTINGS, stored, semi_join_ids, anti_join_ids
from termgrid.operators.graph import connected_components
from termgrid.operators.skew import join_summary, tiled_join
from termgrid.session import configured, shuffle_partitions

# Relative cost: a subset is a materialised, shuffled row, whereas a posting list scan step is one comparison in a join.
STEPS_PER_SUBSET = 100
_SIZE_CLASSES_PER_DOUBLING = 4

# Each sorted-neighbourhood pass compares every set that has hot shingles with this many neighbours. Passes continue
# while the sets they link account for at least this fraction of the pairs the full join would verify.
_NEIGHBOURS = 8
_MIN_GAIN = 0.1


class Similarity(NamedTuple):
    """Join settings. Sets of `shingle_words`-word shingles link if their Jaccard similarity is at least `percent`%.

    The other fields only tune performance and never change the result: `subset_size` is the shingle count per subset,
    `boundary` overrides the cost-based size threshold, and `crowded` is the minimum posting list length of a hot shingle.
    """

    shingle_words: int = 5
    percent: int = 75
    subset_size: int = 2
    boundary: int | None = None
    crowded: int = 16


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is split on ASCII whitespace and A-Z is lower-cased. A text with too few words becomes one shingle. A null or
    wordless text has no shingles and is its own component. Rows with a null id have no links and no component. Rows that
    share an id must be duplicates, and all are returned. The similarity threshold is inclusive. Long texts are not
    truncated, other columns are ignored, and empty input gives an empty result.

    Each document in a multi-document component also gets a directly linked `linked_id` and their `jaccard` similarity.
    This is the best match among the pairs the join evaluated; `count_links` counts all matches.

    Components are exact, but large groups of duplicates or near-duplicates are not expanded into all pairs. Identical
    sets are deduplicated. Sets with hot shingles are first compared with a few likely matches, in passes that repeat
    while they keep connecting sets. The full join then compares only sets that are still in different groups.
    """
    corpus = build_shingle_sets(docs, similarity.shingle_words, similarity.percent)
    links, components = _build_components(corpus, similarity)
    duplicate_links = corpus.members.filter("doc_id != set_id").selectExpr(
        "doc_id AS a", "set_id AS b", "1D AS jaccard"
    )
    best_matches = (
        duplicate_links.union(links.select(duplicate_links.columns))
        .selectExpr("stack(2, a, b, b, a) AS (doc_id, linked_id)", "jaccard")
        .groupBy("doc_id")
        .agg(
            F.expr("min(struct(-jaccard, linked_id)).linked_id AS linked_id"),
            F.max("jaccard").alias("jaccard"),
        )
    )
    return components.join(best_matches, "doc_id", "left")


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets, and the sets' members, using the rules of `near_duplicate_classes`.

    Each link has the set ids `a` and `b`, their `overlap` and their `jaccard` similarity. The members map `doc_id` to
    `set_id`; documents missing from that mapping have no duplicates or links. A group of m near-duplicates has up to
    m(m - 1)/2 links, so prefer `near_duplicate_classes` unless you need the individual pairs.
    """
    corpus = build_shingle_sets(docs, similarity.shingle_words, similarity.percent)
    singleton_groups = corpus.members.filter("doc_id = set_id").toDF("set_id", "group")
    candidates = _candidates(
        _filter_multi_group_postings(
            _build_prefix_postings(corpus, similarity), singleton_groups
        ),
        similarity,
    )
    return stored(_verified(candidates, corpus.sets, similarity)), corpus.members


def count_links(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other documents directly linked to it.

    The rules of `near_duplicate_classes` apply: rows with a null id or no words have no links, and rows that share an
    id count as one document. Exact duplicates are counted without generating pairs, but all links between distinct sets
    are computed, at the cost described in `find_similar_pairs`.
    """
    links, members = find_similar_pairs(docs, similarity)
    member_counts = stored(members.groupBy("set_id").agg(F.count("*").alias("n")))
    symmetric_links = links.selectExpr("a AS linked", "b AS set_id").union(
        links.select("b", "a")
    )
    set_link_counts = (
        member_counts.selectExpr("set_id", "n - 1 AS n")
        .union(symmetric_links.join(member_counts, "set_id").select("linked", "n"))
        .groupBy("set_id")
        .agg(F.sum("n").alias("n_links"))
    )
    doc_link_counts = stored(
        join_summary(members, set_link_counts, "set_id").select("doc_id", "n_links")
    )
    return (
        docs.select(F.col("doc_id").cast("long"))
        .join(doc_link_counts, "doc_id", "left")
        .fillna(0, "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per component, the one with the smallest `doc_id`, with all columns. Null-id rows are all kept."""
    _, components = _build_components(
        build_shingle_sets(docs, similarity.shingle_words, similarity.percent),
        similarity,
    )
    row_counts = components.dropna().groupBy("doc_id", "component_id").count()
    duplicate_ids = stored(row_counts.filter("doc_id != component_id OR count > 1"))
    unique_docs = anti_join_ids(docs, duplicate_ids)
    repeated_canonical_ids = duplicate_ids.filter("doc_id = component_id")
    return (
        unique_docs
        if repeated_canonical_ids.isEmpty()
        else unique_docs.union(
            semi_join_ids(docs, repeated_canonical_ids).dropDuplicates(["doc_id"])
        )
    )


def choose_size_threshold(postings: DataFrame, subset_size: int) -> int:
    """Return the cheapest size threshold. Sets up to this size enumerate subsets; larger sets scan posting lists."""
    prefix_stats = postings.groupBy("set_id", "size").agg(
        F.count("*").alias("prefix"), F.sum("rivals").alias("steps")
    )
    n_subsets = math.prod(
        F.greatest(F.col("prefix") - i, F.lit(0)) / (i + 1) for i in range(subset_size)
    )
    size_classes = (
        prefix_stats.groupBy(F.ceil(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING))
        .agg(
            F.max("size").alias("size"),
            F.sum(STEPS_PER_SUBSET * n_subsets - F.col("steps")).alias("extra_cost"),
        )
        .select("size", "extra_cost")
    )
    sizes, extra_costs = zip((0, 0.0), *sorted(size_classes.collect()))
    return min(zip(accumulate(extra_costs), sizes))[1]


def _build_components(
    corpus: ShingleSets, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return enough links between sets to span every component, and each row's `component_id`."""
    postings = _build_prefix_postings(corpus, similarity)
    links = stored(_verified(_hub_pairs(postings, similarity), corpus.sets, similarity))
    set_ids = corpus.members.filter("doc_id = set_id").select("set_id")
    groups = stored(_run_connected_components(set_ids, links).toDF("set_id", "group"))
    for seed in count():
        postings = _filter_multi_group_postings(postings, groups)
        if (
            new_links := _find_neighbour_links(postings, corpus, similarity, seed)
        ) is None:
            break
        links = links.union(new_links)
        groups = stored(_merge_linked_groups(groups, new_links))

    new_links = stored(
        _verified(_candidates(postings, similarity), corpus.sets, similarity)
    )
    labelled_members = stored(
        corpus.members.join(_merge_linked_groups(groups, new_links), "set_id")
    )
    min_doc_ids = labelled_members.groupBy("group").agg(F.min("doc_id").alias("least"))
    components = join_summary(labelled_members, min_doc_ids, "group").select(
        "doc_id", "least"
    )
    return links.union(new_links), corpus.sizes.join(
        components, "doc_id", "left"
    ).select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def _merge_linked_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups connected by `links` and return each set's new `group`. A group's id is one of its set ids."""
    labelled_links = links.join(groups.toDF("a", "group_a"), "a").join(
        groups.toDF("b", "group_b"), "b"
    )
    group_ids = groups.filter("set_id = group").select("group")
    edges = labelled_links.selectExpr("group_a AS a", "group_b AS b")
    group_mapping = stored(
        _run_connected_components(group_ids, edges)
        .toDF("group", "merged")
        .filter("group != merged")
    )
    return groups.join(group_mapping, "group", "left").selectExpr(
        "set_id", "coalesce(merged, group) AS group"
    )


def _filter_multi_group_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep only the posting lists that still span multiple groups."""
    labelled_postings = postings.select(
        "set_id", "size", "shingle", "remaining", "length"
    ).join(groups, "set_id")
    return stored(_with_cross_group_counts(labelled_postings, "shingle"))


def _find_neighbour_links(
    postings: DataFrame, corpus: ShingleSets, similarity: Similarity, seed: int
) -> DataFrame | None:
    """Run one sorted-neighbourhood pass over the sets with hot shingles and return the links found.

    Return None if the full join is down to a few pairs per corpus document, or if the pass saves it too little work.
    """
    hot_sets = _find_sets_with_hot_shingles(postings, similarity, seed)
    n_pairs = hot_sets.agg(F.sum("rivals")).first()[0] or 0
    if n_pairs <= 2 * _NEIGHBOURS * corpus.sizes.count():
        return None
    hot_sets = stored(hot_sets)
    new_links = stored(
        _verified(
            _sorted_neighbour_pairs(hot_sets, similarity), corpus.sets, similarity
        )
    )
    linked_ids = new_links.selectExpr("explode(array(a, b)) AS doc_id")
    linked_sets = semi_join_ids(
        hot_sets.selectExpr("set_id AS doc_id", "rivals"), linked_ids
    )
    return (
        new_links
        if (linked_sets.agg(F.sum("rivals")).first()[0] or 0) >= _MIN_GAIN * n_pairs
        else None
    )


def _find_sets_with_hot_shingles(
    postings: DataFrame, similarity: Similarity, seed: int
) -> DataFrame:
    """Return the sets with hot shingles, each with its estimated join candidate count (`rivals`) and a sort `key`.

    The key lists a set's hot shingles in seeded hash order, so similar sets tend to share a prefix and sort together.
    """
    return (
        postings.filter(f"length >= {similarity.crowded}")
        .filter(_meets_jaccard_threshold("remaining", "size", "least_size", similarity))
        .groupBy("set_id", "size", "group")
        .agg(
            F.expr("max(if(in_largest, 0, rivals)) AS rivals"),
            F.expr(
                f"slice(sort_array(collect_list(hash({seed}, shingle))), 1, 64) AS key"
            ),
        )
    )


def _sorted_neighbour_pairs(hot_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set with the next few in key order, keeping cross-group pairs whose sizes allow a match."""
    range_partitioned = hot_sets.repartitionByRange(
        shuffle_partitions(hot_sets.sparkSession), "key", "set_id"
    )
    neighbour_window = (
        Window.partitionBy("range").orderBy("key", "set_id").rowsBetween(1, _NEIGHBOURS)
    )
    return (
        stored(range_partitioned.withColumn("range", F.spark_partition_id()))
        .withColumn(
            "neighbours",
            F.collect_list(F.struct("set_id", "size", "group")).over(neighbour_window),
        )
        .withColumn("other", F.explode("neighbours"))
        .filter(
            F.expr("group != other.group")
            & _meets_jaccard_threshold(
                "least(size, other.size)", "size", "other.size", similarity
            )
        )
        .selectExpr("set_id AS a", "other.set_id AS b")
    )


def _build_prefix_postings(corpus: ShingleSets, similarity: Similarity) -> DataFrame:
    """Build posting lists for the prefix shingles shared by multiple sets, with each list's `length` and `hub`.

    `remaining` counts a set's shingles from the current one to its most frequent. The hub is the set with the lowest
    fraction of rarer shingles, which makes it the most likely to match the others in the list.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    prefixes = stored(
        semi_join_ids(corpus.sets, corpus.members.filter("doc_id = set_id"))
        .selectExpr(
            "doc_id AS set_id",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        .join(corpus.frequencies, "shingle")
        .select(
            "set_id",
            "size",
            "shingle",
            F.dense_rank().over(frequency_window).cast("long").alias("remaining"),
        )
        .filter(
            f"100 * (remaining + {similarity.subset_size - 1}) >= {similarity.percent} * size"
        )
        .distinct()
    )
    hub = F.max(
        F.struct(F.expr("remaining / size AS share"), "set_id", "size", "remaining")
    )
    posting_stats = (
        prefixes.groupBy("shingle")
        .agg(F.count("*").alias("length"), hub.alias("hub"))
        .filter("length > 1")
    )
    return stored(join_summary(prefixes, posting_stats, "shingle"))


def _run_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    with configured(edges.sparkSession, STEP_SETTINGS):
        return connected_components(nodes.toDF("node"), edges)


def _meets_jaccard_threshold(
    overlap: str, size_a: str, size_b: str, similarity: Similarity
) -> Column:
    return F.expr(
        f"100 * {overlap} >= {similarity.percent} * ({size_a} + {size_b} - {overlap})"
    )


def _hub_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    return (
        postings.filter(f"length >= {similarity.crowded} AND set_id != hub.set_id")
        .filter(
            _meets_jaccard_threshold(
                "least(remaining, hub.remaining)", "size", "hub.size", similarity
            )
        )
        .selectExpr("set_id AS a", "hub.set_id AS b")
    )


def _with_cross_group_counts(postings: DataFrame, key: str) -> DataFrame:
    """Keep multi-group posting lists. Flag the largest group (`in_largest`) and bound cross-group matches (`rivals`)."""
    posting_stats = (
        postings.groupBy(key, "group")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            F.max(F.struct("n", "group")).alias("top"),
            F.min("size").alias("least_size"),
        )
        .filter("n > top.n")
    )
    return join_summary(postings, posting_stats, key).selectExpr(
        *postings.columns,
        "least_size",
        "group = top.group AS in_largest",
        "n - if(group = top.group, top.n, 1) AS rivals",
    )


def _build_signatures(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Build subset signatures for small sets and single-shingle signatures for all. `probes` flags the probe side."""
    size_threshold = similarity.boundary
    if size_threshold is None:
        size_threshold = choose_size_threshold(postings, similarity.subset_size)
    # Sets small enough to match on fewer than `subset_size` shingles must scan posting lists, as large sets do.
    is_small = F.expr(
        f"size <= {size_threshold} AND {similarity.percent} * size > 100 * {similarity.subset_size - 1}"
    )
    small_set_postings = postings.filter(is_small)
    set_columns = ["set_id", "size", "group"]
    subsets = small_set_postings.selectExpr(
        *set_columns, "xxhash64(shingle) AS signature", "remaining AS last"
    )
    for _ in range(similarity.subset_size - 1):
        extended_subsets = subsets.join(
            small_set_postings.select("set_id", "shingle", "remaining"), "set_id"
        ).filter("remaining < last")
        subsets = extended_subsets.selectExpr(
            *set_columns,
            "xxhash64(signature, shingle) AS signature",
            "remaining AS last",
        )
    return (
        subsets.selectExpr(
            *set_columns,
            "signature",
            f"last + {similarity.subset_size - 1} AS reach",
            "true AS probes",
        )
        .union(postings.select(*set_columns, "shingle", "remaining", ~is_small))
        .filter(f"100 * reach >= {similarity.percent} * size")
    )


def _candidates(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidate pairs of sets from different groups. The larger set `a` probes for the smaller set `b`."""
    signatures = _build_signatures(postings, similarity)
    signature_postings = stored(
        _with_cross_group_counts(signatures, "signature").filter(
            _meets_jaccard_threshold("reach", "size", "least_size", similarity)
        )
    )
    # Split each posting list into its largest group and the rest, so the largest group probes only the rest.
    probes = signature_postings.filter("probes").selectExpr(
        "signature",
        "explode(if(in_largest, array(false), array(false, true))) AS in_largest",
        *(f"{name} AS {name}_a" for name in ("set_id", "size", "group", "reach")),
    )
    targets = signature_postings.filter(
        _meets_jaccard_threshold("reach", "size", "size", similarity)
    ).drop("probes", "least_size", "rivals")
    return (
        tiled_join(probes, targets, ["signature", "in_largest"])
        .filter(
            "group_a != group AND (size_a > size OR size_a = size AND set_id_a > set_id)"
        )
        .filter(
            _meets_jaccard_threshold(
                "least(reach_a, reach)", "size_a", "size", similarity
            )
        )
        .selectExpr("set_id_a AS a", "set_id AS b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct pairs that meet the Jaccard threshold. Only sets that occur in a pair are shuffled."""
    pairs = stored(pairs.distinct())

    def get_sets_for_side(side: str) -> DataFrame:
        return semi_join_ids(sets, pairs.selectExpr(f"{side} AS doc_id")).toDF(
            side, f"shingles_{side}"
        )

    # Wrap the intersection in a generator (explode) so Spark does not recompute it for the filter.
    overlap_expr = "explode(array(bigint(size(array_intersect(shingles_a, shingles_b))))) AS overlap"
    return (
        pairs.join(get_sets_for_side("a"), "a")
        .join(get_sets_for_side("b"), "b")
        .selectExpr(
            "a",
            "b",
            "size(shingles_a) AS size_a",
            "size(shingles_b) AS size_b",
            overlap_expr,
        )
        .filter(_meets_jaccard_threshold("overlap", "size_a", "size_b", similarity))
        .selectExpr(
            "a", "b", "overlap", "overlap / (size_a + size_b - overlap) AS jaccard"
        )
    )
