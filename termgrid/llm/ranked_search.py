"""Exact top-k BM25 search over posting lists partitioned into blocks of similar documents.

The index is a table with one row per shard and term. A shard is a few thousand documents from one input partition, so
indexing needs no shuffle and the shard size bounds the row size of even the most frequent term. A search joins the
query terms to their posting lists, and each shard scores only the blocks whose upper bound reaches the k-th best score
(see `posting_blocks`). This pruning is lossless: the result is the same as with exhaustive scoring.

Text is split into terms on ASCII punctuation, whitespace and control characters, with A-Z lowercased.
"""

import math
import string
from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid.llm.posting_blocks import (
    MAX_IMPACT,
    IndexConfig,
    ShardSearcher,
    build_posting_lists,
    split_terms,
)
from termgrid.llm.steps import Batches, map_batches, stored, generate_unique_ids
from termgrid.llm.text_arrays import split_batches, coalesce_batches
from termgrid.operators.skew import join_summary, top

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
QUERIES_PER_BATCH = 1024
BROADCAST_BYTES = 32 << 20

# Fraction of shards searched in the first pass. Its k-th best scores let the remaining shards prune far more blocks.
_FIRST_PASS_FRACTION = 1 / 8
_SHARD_ROWS = 1 << 14
_ROWS_PER_BATCH = 1 << 14
_ROW_BYTES = 64

# Sentinel term that matches every document. Its row in each shard holds the `doc_ids` that `members` index into.
_MATCH_ALL_TERM = ""
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_docs": pa.int32(),
        "rank": pa.int32(),
        "peak": pa.int32(),
        "members": pa.list_(pa.int16()),
        "impacts": pa.list_(pa.int32()),
        "block_sizes": pa.list_(pa.int16()),
        "summaries": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_HITS_SCHEMA = pa.schema(dict.fromkeys(("item_id", "doc_id", "score"), pa.int64()))


class Scoring(NamedTuple):
    """Integer BM25 parameters, which keep scores independent of summation order: k1 in tenths, b in percent.

    Given N documents with L terms in total, a document with n terms has m = 100 - b + b*n*N div L. A term with frequency
    tf in it has impact 10^9*tf div (1000*tf + k1*m) and weight floor(1000*ln((2N + 2) / (2*df + 1))).
    """

    k1_tenths: int = 8
    b_percent: int = 90


def build_index(
    docs: DataFrame, scoring: Scoring = Scoring(), blocking: IndexConfig = IndexConfig()
) -> DataFrame:
    """Build an inverted index over the full `text` of every row. Materialise the result before querying it.

    Rows whose text is null, empty or has no terms are excluded from the index and its statistics. Every other row is a
    document, so duplicate rows are counted and can be returned separately, and a null `doc_id` is kept. Other columns
    are ignored, and empty input produces an empty index.
    """
    if scoring.k1_tenths < 0 or not 0 <= scoring.b_percent <= 100:
        raise ValueError("k1 must not be negative, and b must be from 0 to 100 percent")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    corpus_stats = (
        map_batches(texts.select("text"), _count_terms, "n_docs long, n_terms long")
        .groupBy()
        .sum()
        .first()
    )
    return map_batches(
        texts,
        partial(_index_shards, scoring, blocking, *corpus_stats),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    queries_per_batch: int = QUERIES_PER_BATCH,
) -> DataFrame:
    """Return the top `k` hits (`rank`, `doc_id`, `score`) from a materialised index for each query (`item_id`, `text`).

    A score is the sum of weight times impact over the query's distinct terms, and must be positive. Ties are broken by
    `doc_id`, nulls last. Rows with the same `item_id`, including null, are merged into one query. A query with no
    indexed terms returns no rows, and the result is empty if either input is. Other columns are ignored.

    Each task searches one shard for about `queries_per_batch` queries, so neither table has to fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_docs, max_shard = (
        index.where(F.col("term") == _MATCH_ALL_TERM)
        .agg(F.sum("n_docs"), F.max("shard"))
        .first()
    )
    query_terms = stored(_weight_query_terms(index, queries, n_docs or 0))
    n_batches = max(math.ceil(queries.count() / queries_per_batch), 1)
    query_terms = query_terms.withColumn(
        "batch", F.pmod(F.xxhash64("item_id"), n_batches)
    )

    is_first_pass = F.col("shard") <= int((max_shard or 0) * _FIRST_PASS_FRACTION)
    first_pass_hits = stored(
        _rank_top_k(
            _retrieve_shard_hits(
                index.where(is_first_pass), query_terms.withColumn("floor", F.lit(1)), k
            ),
            k,
        )
    )
    thresholds = first_pass_hits.where(F.col("rank") == k).selectExpr(
        "item_id", "score AS floor"
    )
    second_pass_hits = _retrieve_shard_hits(
        index.where(~is_first_pass),
        stored(query_terms.join(thresholds, "item_id", "left").fillna({"floor": 1})),
        k,
    )
    return _rank_top_k(second_pass_hits.unionByName(first_pass_hits.drop("rank")), k)


def _broadcast_if_few_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Broadcast `df` to avoid shuffling the index, if the materialised query `terms` it derives from are small enough."""
    (n_bytes,) = terms.agg(F.sum(F.octet_length("term") + _ROW_BYTES)).first()
    return F.broadcast(df) if (n_bytes or 0) <= BROADCAST_BYTES else df


def _weight_query_terms(index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """Return each query's distinct terms with their IDF `weight`, dropping terms that cannot contribute to a score."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    terms = stored(queries.select(F.col("item_id").cast("long"), term).distinct())
    weights = (
        index.join(
            _broadcast_if_few_terms(terms.select("term"), terms), "term", "left_semi"
        )
        .groupBy("term")
        .agg(
            F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.sum("n_docs") + 1))).alias(
                "weight"
            )
        )
    )
    return join_summary(terms, weights.where("weight > 0"), "term")


def _retrieve_shard_hits(index: DataFrame, query_terms: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per shard and query that meet the query's minimum score (`floor`)."""
    queries_by_term = query_terms.groupBy("batch", "term", "weight").agg(
        F.collect_list(F.struct("item_id", "floor")).alias("askers")
    )
    sentinel_terms = query_terms.select(
        "batch", F.lit(_MATCH_ALL_TERM).alias("term")
    ).distinct()
    lookup_terms = queries_by_term.unionByName(sentinel_terms, allowMissingColumns=True)
    posting_lists = index.join(
        _broadcast_if_few_terms(lookup_terms, query_terms), "term"
    )

    def search_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        doc_ids = group["doc_ids"][-1].as_py()
        postings = group[:-1]
        terms_by_query = defaultdict(list)
        for term_index, term_queries in enumerate(postings["askers"].to_pylist()):
            for query in term_queries:
                terms_by_query[query["item_id"], query["floor"]].append(term_index)
        searcher = ShardSearcher(postings, len(doc_ids))
        hits = [
            {"item_id": item_id, "doc_id": doc_ids[doc_index], "score": score}
            for (item_id, min_score), term_indices in terms_by_query.items()
            for doc_index, score in zip(
                *searcher.best(np.array(term_indices), k, min_score)
            )
        ]
        return pa.Table.from_pylist(hits, _HITS_SCHEMA)

    return posting_lists.groupBy("shard", "batch").applyInArrow(
        search_shard, from_arrow_schema(_HITS_SCHEMA)
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top(hits, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)
    return top_hits.selectExpr("item_id", "place AS rank", "doc_id", "score")


def _count_terms(batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        _, doc_lengths = split_terms(chunk["text"])
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(doc_lengths)], "n_terms": [doc_lengths.sum()]}
        )


def _index_shards(
    scoring: Scoring, blocking: IndexConfig, n_docs: int, n_terms: int, batches: Batches
) -> Batches:
    for shard_id, docs in zip(
        generate_unique_ids(),
        coalesce_batches(batches, blocking.shard_bytes, _SHARD_ROWS),
    ):
        # Sort so that breaking ties by position within a shard is the same as breaking them by `doc_id`.
        docs = docs.sort_by("doc_id")
        terms, doc_lengths = split_terms(docs["text"])
        doc_ids, doc_lengths = (
            docs["doc_id"].filter(doc_lengths > 0).to_pylist(),
            doc_lengths[doc_lengths > 0],
        )
        if not doc_ids:
            continue
        k1, b = scoring
        damping = np.array(
            [
                k1 * (100 - b + b * length * n_docs // n_terms)
                for length in doc_lengths.tolist()
            ]
        )
        posting_lists = build_posting_lists(
            terms, doc_lengths, partial(_compute_impacts, damping), blocking
        )
        n_lists = len(posting_lists["term"])
        posting_lists |= {
            "shard": np.full(n_lists, shard_id),
            "doc_ids": pa.nulls(n_lists, pa.list_(pa.int64())),
        }
        sentinel_row = {
            "shard": shard_id,
            "term": _MATCH_ALL_TERM,
            "n_docs": len(doc_ids),
            "doc_ids": doc_ids,
        }
        yield pa.RecordBatch.from_pylist([sentinel_row], _INDEX_SCHEMA)
        yield from pa.table(posting_lists, _INDEX_SCHEMA).to_batches(_ROWS_PER_BATCH)


def _compute_impacts(
    damping: np.ndarray, occurrences: np.ndarray, documents: np.ndarray
) -> np.ndarray:
    return 1000 * MAX_IMPACT * occurrences // (1000 * occurrences + damping[documents])
