from collections import Counter
from functools import partial
from itertools import combinations
from math import comb
from random import Random
from threading import get_ident

import pytest

from termgrid.llm import jaccard_join, queries
from termgrid.llm.jaccard_join import Similarity
from termgrid.sources.scratch import materialise_with_count
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_text,
    run_concurrently,
    run_reference_sql,
    table,
    with_conflicting_columns,
    split_words,
)

VARIANTS = {
    "by_cost": Similarity(crowded=4),
    "all_small": Similarity(boundary=10**6, subset_size=3, crowded=10**6),
    "mixed_single_words": Similarity(
        shingle_words=1, percent=50, boundary=45, crowded=3
    ),
}


def apply_word_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Return near-duplicates around the threshold, sliding windows, duplicates, shared passages and edge cases."""
    rng = Random(1)
    chain_words = generate_text(1, 200).split()
    words = [f"w{n}" for n in range(12)]
    texts = [
        apply_word_edits(generate_text(seed, 30 * seed), rng.randint(0, 3), rng)
        for seed in (2, 3, 4)
        for _ in range(14)
    ]
    texts += [
        " ".join(chain_words[start : start + rng.randint(44, 52)])
        for start in range(0, 150, 4)
    ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(10 + extra, extra)}"
        for extra in range(0, 30, 3)
    ]
    texts += [" ".join(words[:count]) for count in (4, 5, 6, 7, 8, 10, 12)]
    texts += EDGE_CASE_TEXTS * 2 + [generate_text(6, 40).upper(), generate_text(6, 40)]
    return rng.sample(texts, len(texts))


TEXTS = make_near_duplicate_texts()


def shingles(text, length):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length, 0) + bool(words))
    )


def brute_force_similar_pairs(config, texts=TEXTS):
    sets = [shingles(text, config.shingle_words) for text in texts]
    bits = {shingle: 1 << bit for bit, shingle in enumerate(frozenset().union(*sets))}
    masks = [
        (n, sum(map(bits.get, shingle_set)))
        for n, shingle_set in enumerate(sets)
        if shingle_set
    ]
    return sets, [
        (a, b)
        for (a, mask_a), (b, mask_b) in combinations(masks, 2)
        if 100 * (mask_a & mask_b).bit_count()
        >= config.percent * (mask_a | mask_b).bit_count()
    ]


def expected_clusters(sets, links):
    labels = list(range(len(sets)))
    for a, b in links:
        if labels[a] != labels[b]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingle_set), labels[n]) for n, shingle_set in enumerate(sets)]


@pytest.fixture(scope="module")
def runs(spark, sample_dir):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "n_shingles component_id set_id shingles size count"
    )
    long_text = generate_text(7, 150_000)
    edge_case_rows = [
        make_doc(5, long_text),
        make_doc(-3, f"{long_text} more"),
        *[make_doc(1, "twice over")] * 2,
        make_doc(2, "Twice  over"),
    ]
    edge_case_docs = with_conflicting_columns(
        table(spark, "documents", edge_case_rows + [make_doc(None, "twice over")] * 2),
        "component_id count",
    )

    def collect_clusters(df, config=Similarity()):
        return jaccard_join.near_duplicate_classes(df, config).collect()

    return run_concurrently(
        **{
            name: partial(collect_clusters, docs, config)
            for name, config in VARIANTS.items()
        },
        sample=lambda: queries.near_duplicate_classes(spark, sample_dir).collect(),
        dropped=lambda: jaccard_join.drop_near_duplicates(edge_case_docs).collect(),
        odd=partial(collect_clusters, edge_case_docs),
        pairs=lambda: [
            df.collect()
            for df in jaccard_join.find_similar_pairs(docs, Similarity(boundary=46))
        ],
        empty=partial(collect_clusters, documents(spark, [])),
        links=lambda: jaccard_join.count_links(docs).collect(),
        odd_links=lambda: jaccard_join.count_links(edge_case_docs).collect(),
        no_links=lambda: jaccard_join.count_links(documents(spark, [])).collect(),
    )


@pytest.mark.parametrize("variant", VARIANTS)
def test_components_match_brute_force(runs, variant):
    sets, links = brute_force_similar_pairs(VARIANTS[variant])
    rows = sorted(runs[variant].result())
    assert [row[:3] for row in rows] == expected_clusters(sets, links)
    linked_rows = [row for row in rows if row.linked_id is not None]
    assert {row.doc_id for row in linked_rows} == {n for link in links for n in link}
    for doc_id, *_, linked_id, jaccard in linked_rows:
        left, right = sets[doc_id], sets[linked_id]
        assert tuple(sorted((doc_id, linked_id))) in links and jaccard == len(
            left & right
        ) / len(left | right)


def test_similar_pairs_include_every_link_between_distinct_sets(runs):
    (sets, links), (pairs, members) = (
        brute_force_similar_pairs(Similarity()),
        runs["pairs"].result(),
    )
    expected = {
        (a, b, len(sets[a] & sets[b]))
        for a, b in links
        if (sets.index(sets[a]), sets.index(sets[b])) == (a, b)
    }
    assert sorted((*sorted(pair[:2]), pair.overlap) for pair in pairs) == sorted(
        expected
    )
    assert 0.75 in {pair.jaccard for pair in pairs}
    assert {(n, sets.index(sets[n])) for link in links for n in link} <= set(
        map(tuple, members)
    )


def test_link_counts_match_brute_force(runs):
    degrees = Counter(
        n for link in brute_force_similar_pairs(Similarity())[1] for n in link
    )
    assert sorted(runs["links"].result()) == [
        (n, degrees[n]) for n in range(len(TEXTS))
    ]


def test_link_counts_handle_long_texts_duplicate_rows_and_null_ids(runs):
    assert Counter(runs["odd_links"].result()) == {
        (5, 1): 1,
        (-3, 1): 1,
        (1, 1): 2,
        (2, 1): 1,
        (None, 0): 2,
    }


def test_sample_clusters_match_reference_sql(runs, sample_dir):
    assert sorted(row[:3] for row in runs["sample"].result()) == run_reference_sql(
        sample_dir, "near_duplicate_classes"
    )


def test_clustering_handles_long_texts_duplicate_rows_and_null_ids(runs):
    actual = Counter((row.doc_id, row.component_id) for row in runs["odd"].result())
    assert actual == {(5, -3): 1, (-3, -3): 1, (1, 1): 2, (2, 1): 1, (None, None): 2}


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(runs):
    actual = Counter((row.doc_id, row.component_id) for row in runs["dropped"].result())
    assert actual == {(-3, "extra"): 1, (1, "extra"): 1, (None, "extra"): 2}


def test_empty_input_returns_no_rows(runs):
    assert runs["empty"].result() == runs["no_links"].result() == []


def test_size_threshold_is_where_subset_enumeration_stops_being_cheaper(spark):
    postings = spark.sql(
        """SELECT size AS set_id, size, rivals, explode(sequence(1, prefix))
           FROM VALUES (5, 3, 1), (10, 4, 9000), (20, 6, 9000), (400, 100, 20) AS sets(size, prefix, rivals)"""
    )
    assert jaccard_join.choose_size_threshold(postings, 2) == 20
    assert jaccard_join.choose_size_threshold(postings.filter("rivals < 100"), 2) == 0


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(2)
    original_verify = jaccard_join._verified
    candidate_counts = []
    texts = [
        apply_word_edits(generate_text(8, 120), rng.randint(0, 8), rng)
        for _ in range(3000)
    ]

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    cluster_sizes = Counter(
        row.component_id
        for row in jaccard_join.near_duplicate_classes(
            documents(spark, texts)
        ).collect()
    )
    assert max(cluster_sizes.values()) > 1000 and sum(candidate_counts) < 5 * len(texts)


def test_candidate_count_grows_subquadratically_for_templated_forms(spark, monkeypatch):
    """Each form is similar to at most a few percent of the others, but nearly all share one connected component."""
    rng = Random(3)
    original_verify = jaccard_join._verified
    candidates_by_thread = Counter()
    template_words = generate_text(9, 200).split()
    forms = [
        " ".join(
            rng.choice(["yes", "no"]) if pos % 10 == 5 else word
            for pos, word in enumerate(template_words)
        )
        for _ in range(1200)
    ]

    def verify_spy(pairs, *args):
        pairs, n_pairs = materialise_with_count(pairs.distinct())
        candidates_by_thread[get_ident()] += n_pairs
        return original_verify(pairs, *args)

    def count_candidates(texts):
        rows = jaccard_join.near_duplicate_classes(documents(spark, texts)).collect()
        assert sorted(row[:3] for row in rows) == expected_clusters(
            *brute_force_similar_pairs(Similarity(), texts)
        )
        return candidates_by_thread[get_ident()]

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    futures = run_concurrently(
        few=partial(count_candidates, forms[:300]),
        many=partial(count_candidates, forms),
    )
    small_count, large_count = (future.result() for future in futures.values())
    assert large_count <= 6 * small_count and large_count < comb(len(forms), 2) / 10, (
        small_count,
        large_count,
    )
