import math
import re
from collections import Counter, defaultdict
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from termgrid.llm import queries, ranked_search
from termgrid.llm.posting_blocks import (
    MAX_IMPACT,
    IndexConfig,
    ShardSearcher,
    build_posting_lists,
    split_terms,
)
from termgrid.llm.ranked_search import Scoring
from termgrid.llm.steps import stored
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

TEXTS = [
    generate_text(seed, 5 + seed % 90, ("en", "de", "ru")[seed % 7 % 3])
    for seed in range(600)
]
ROWS = [
    *enumerate(
        Random(0).sample(
            TEXTS + EDGE_CASE_TEXTS + [TEXTS[30]] * 40,
            len(TEXTS) + len(EDGE_CASE_TEXTS) + 40,
        )
    ),
    *[(-1, "twice over")] * 2,
    (None, "Twice, over!"),
    (2**62, generate_text(7, 60_000)),
]
ITEMS = [
    *((n, generate_text(1000 + n, 1 + n, ("en", "de")[n % 2])) for n in range(25)),
    *enumerate(EDGE_CASE_TEXTS, 30),
    (50, TEXTS[30].upper()),
    (51, "twice"),
    (51, "OVER and one"),
    (None, TEXTS[3]),
    (52, generate_text(8, 5000)),
    (53, "unheard0f"),
]
VARIANTS = {
    "standard": (Scoring(), IndexConfig(), 10, 1024),
    "small_blocks_and_batches": (
        Scoring(),
        IndexConfig(shard_bytes=1, block_size=3, summary_terms=12),
        10,
        7,
    ),
    "other_scoring": (Scoring(12, 75), IndexConfig(block_size=8), 1, 1024),
    "presence_only": (Scoring(0, 0), IndexConfig(block_size=4), 3, 1024),
}


def extract_terms(text):
    return [
        term
        for word in split_words(text)
        for term in re.findall(ranked_search.TERM_PATTERN, word)
    ]


def brute_force_top_k(bm25_config, k):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in ROWS
        if extract_terms(text)
    ]
    n_docs = len(docs)
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq, query_terms, (k1, b) = (
        Counter(term for _, counts in docs for term in counts),
        defaultdict(set),
        bm25_config,
    )
    for item_id, text in ITEMS:
        query_terms[item_id].update(extract_terms(text))

    def compute_bm25(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        hits = [
            (doc_id, score)
            for doc_id, counts in docs
            if (score := compute_bm25(terms, counts))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


@pytest.fixture(scope="module")
def runs(spark, sample_dir):
    docs = with_conflicting_columns(
        table(spark, "documents", (make_doc(*row) for row in ROWS)),
        "term shard rank score item_id",
    )
    items = with_conflicting_columns(
        table(spark, "benchmark", ITEMS), "doc_id term weight batch floor"
    )

    def index_and_search(docs, items, bm25_config, index_config, k, queries_per_batch):
        index = stored(ranked_search.build_index(docs, bm25_config, index_config))
        return ranked_search.search(index, items, k, queries_per_batch).collect()

    return run_concurrently(
        **{
            name: partial(index_and_search, docs, items, *settings)
            for name, settings in VARIANTS.items()
        },
        sample=lambda: queries.best_documents(spark, sample_dir).collect(),
        no_documents=partial(
            index_and_search, documents(spark, []), items, *VARIANTS["standard"]
        ),
        no_terms=partial(
            index_and_search,
            documents(spark, [None, "", "..."]),
            items,
            *VARIANTS["standard"],
        ),
        no_queries=partial(
            index_and_search, docs, table(spark, "benchmark", []), *VARIANTS["standard"]
        ),
    )


@pytest.mark.parametrize("variant", VARIANTS)
def test_ranking_matches_brute_force(runs, variant):
    bm25_config, _, k, _ = VARIANTS[variant]
    assert Counter(runs[variant].result()) == Counter(brute_force_top_k(bm25_config, k))


def test_sample_ranking_matches_reference_sql(runs, sample_dir):
    assert sorted(runs["sample"].result()) == run_reference_sql(
        sample_dir, "best_documents"
    )


@pytest.mark.parametrize("case", ["no_documents", "no_terms", "no_queries"])
def test_empty_input_returns_no_results(runs, case):
    assert runs[case].result() == []


def test_ranking_is_unchanged_when_queries_exceed_broadcast_threshold(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(ranked_search, "BROADCAST_BYTES", 0)
    assert sorted(
        queries.best_documents(spark, tiny_dir).collect()
    ) == run_reference_sql(tiny_dir, "best_documents")


@pytest.fixture(scope="module")
def two_topics():
    """Build posting lists for 1,600 texts that alternate between two topics. The first 400 also contain "shared"."""
    rng = Random(1)
    texts = [
        " ".join(f"{'xy'[n % 2]}{word}" for word in rng.sample(range(12), 9))
        for n in range(1600)
    ]
    texts = [f"{text} shared" if n < 400 else text for n, text in enumerate(texts)]
    posting_lists = build_posting_lists(
        *split_terms(pa.array(texts)),
        lambda tf, _: tf * MAX_IMPACT // 3,
        IndexConfig(1, 16),
    )
    return pa.table(
        posting_lists | {"weight": np.ones(len(posting_lists["term"]), np.int64)}
    ).sort_by("rank")


def test_blocks_cluster_similar_documents_and_summaries_store_max_impacts(two_topics):
    *topic_lists, shared_list = two_topics.to_pylist()
    blocks = np.split(
        shared_list["members"], np.cumsum(shared_list["block_sizes"])[:-1]
    )
    summaries = np.frombuffer(shared_list["summaries"], np.uint8).reshape(
        len(blocks), -1
    )
    assert sorted(shared_list["members"]) == list(range(400)) and all(
        len(set(block % 2)) == 1 for block in blocks
    )
    for block, summary in zip(blocks, summaries):
        assert summary.tolist() == [
            6 * bool(set(block) & set(postings["members"]))
            for postings in (*topic_lists, shared_list)
        ]


def test_block_is_pruned_only_if_upper_bound_is_below_threshold(two_topics):
    searcher = ShardSearcher(two_topics, 1600)
    terms = two_topics["term"].to_pylist()
    query_term_indices = np.array(
        sorted(map(terms.index, ["x1", "x2", "x3", "shared"]))
    )
    single_term_bound = 6 * MAX_IMPACT // 16
    assert len(searcher.promising(query_term_indices, single_term_bound)) == 400
    assert sorted(
        searcher.promising(query_term_indices, single_term_bound + 1)
    ) == list(range(0, 400, 2))
