"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with perplexity scoring.

Spark counts the n-grams of each order, highest first, and stores them unpruned as sorted hash arrays. Workers
memory-map those arrays, so scoring a corpus takes a single pass with no shuffle. Scoring is fastest when the model,
about six bytes per distinct n-gram, fits in a machine's page cache.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.hash_arrays import MappedTable, write_shard
from termgrid.llm.hash_counts import (
    TEXT_BYTES_PER_SHARD,
    KeyedValues,
    estimate_shard_count,
    sum_by_hash,
)
from termgrid.llm.steps import map_batches, stored
from termgrid.llm.task_files import get_local_folder, create_output_folder, share
from termgrid.llm.text_arrays import (
    split_batches,
    hash_spans,
    ngram_hashes,
    parent_indices,
    runs,
    split_words,
)
from termgrid.sources import files

# Column indices of the statistics stored per n-gram. COUNT is the Kneser-Ney count: the raw count at the highest order
# and at the start of a text, and otherwise the continuation count (distinct preceding words). The rest describe the
# n-gram as a context: the TOTAL count of its extensions, and how many of those have a count of 1, 2 and 3+.
OCCURRENCES, COUNT, TOTAL = range(3)
FOLLOWERS = slice(3, 6)

# Used when an order's counts of counts are too sparse to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The start and end tokens are hashed as a tab and a newline, neither of which can be a word.
_START, _END = hash_spans(
    np.frombuffer(b"\t\n".ljust(10), np.uint8), np.array([0, 1]), np.array([1, 1])
)
_METADATA_FILE = "model.json"
_SUM_COLUMNS = (
    "grams",
    "occurrences",
    "total",
    "once",
    "twice",
    "thrice",
    "four_times",
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class NgramLevel(NamedTuple):
    """Metadata for one n-gram order: non-empty shards, aggregate counts, and discounts for counts of 0, 1, 2 and 3+."""

    written: list[int]
    grams: int
    occurrences: int
    total: int
    discounts: list[float]
    discounted: float


class NgramModel(NamedTuple):
    folder_uri: str
    name: str
    order: int
    shards: int
    levels: dict[int, NgramLevel]


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Count all n-grams in the untruncated `text` and write the model to a new `folder` accessible to all executors.

    `docs` is read once per order and must be deterministic. A task needs about twenty times `text_bytes_per_shard` of
    memory. Null text is treated as empty and contributes only the end token. Duplicate rows are counted each time, and
    other columns are ignored. Empty input produces a model with an empty vocabulary that assigns probability 1 to
    every text.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    n_shards = estimate_shard_count(texts, text_bytes_per_shard)
    model = NgramModel(
        create_output_folder(spark, folder), uuid.uuid4().hex, order, n_shards, {}
    )
    for length in range(order, 0, -1):
        level_uri = create_output_folder(
            spark, f"{folder}/{_level_folder_name(model, length)}"
        )
        schema = ", ".join(f"{name} long" for name in ("shard", *_SUM_COLUMNS))
        # Unigrams keep the full hash so their counts are exact. Higher orders dominate model size, so use fewer bits.
        shard_writer = partial(
            _write_level_shard, level_uri, np.uint64 if length == 1 else np.uint32
        )
        shard_stats = stored(
            sum_by_hash(
                texts,
                _NgramCounter(model, length),
                shard_writer,
                schema,
                n_shards,
                np.float64,
            )
        )
        shard_ids, *sums = (
            shard_stats.agg(F.collect_list("shard"), *map(F.sum, _SUM_COLUMNS))
            .fillna(0)
            .first()
        )
        model.levels[length] = _build_level(sorted(shard_ids), *sums)
        share(spark, level_uri)
    files.create_text_atomically(
        spark, folder, _METADATA_FILE, json.dumps(model._asdict())
    )
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a previously trained model from `folder`."""
    metadata = json.loads(files.read_text(spark, f"{folder}/{_METADATA_FILE}"))
    levels = {
        int(length): NgramLevel(*level) for length, level in metadata["levels"].items()
    }
    model = NgramModel(**metadata)._replace(
        folder_uri=files.qualify_path(spark, folder), levels=levels
    )
    for length in levels:
        share(spark, f"{model.folder_uri}/{_level_folder_name(model, length)}")
    return model


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's `doc_id`, the log10 probability of its full text as `score`, and its `perplexity`.

    `n_known` counts how many of the `n_tokens` were seen in training. `base_score` is a baseline: the log10 probability
    under an add-one unigram model. Null or empty text is scored as the end token alone. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    scores = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        partial(_score_batches, model),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _build_level(
    shard_ids: list[int],
    n_ngrams: int,
    occurrences: int,
    total: int,
    *counts_of_counts: int,
) -> NgramLevel:
    n1, n2, *_ = counts_of_counts
    discounts = FALLBACK_DISCOUNTS
    if all(counts_of_counts):
        scale = n1 / (n1 + 2 * n2)
        estimates = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    backoff_mass = float(np.dot(discounts, (n1, n2, n_ngrams - n1 - n2)))
    return NgramLevel(
        shard_ids, n_ngrams, occurrences, total, [0.0, *discounts], backoff_mass
    )


def _level_folder_name(model: NgramModel, length: int) -> str:
    """Return a level's folder name. It includes the model name because Spark fetches all folders into one directory."""
    return f"order-{length}-{model.name}"


def _open_level_table(model: NgramModel, length: int) -> MappedTable:
    folder = get_local_folder(f"{model.folder_uri}/{_level_folder_name(model, length)}")
    width = COUNT + 1 if length == model.order else FOLLOWERS.stop
    return MappedTable(folder, model.shards, model.levels[length].written, width)


def _tokenise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text, both including start and end tokens."""
    words = split_words(texts)
    lengths = words.counts + 2
    ends = np.cumsum(lengths)
    tokens = np.full(ends[-1], _END)
    tokens[ends - lengths] = _START
    tokens[runs(ends - lengths + 1, words.counts)] = words.hashes
    return tokens, lengths


class _NgramCounter:
    """Counts the n-grams of one order.

    Lower orders need sums over the *distinct* n-grams of the next higher order. Each occurrence of an n-gram seen r
    times is weighted by 1/r, so only hashes need to be shuffled, not the underlying words.
    """

    def __init__(self, model: NgramModel, length: int):
        self.model = model
        self.length = length
        self.longer = None

    def __call__(self, chunk: pa.RecordBatch) -> KeyedValues:
        length = self.length
        is_highest_order = self.length == self.model.order
        tokens, lengths = _tokenise_texts(chunk["text"])
        positions = runs(0, lengths)
        ngrams = ngram_hashes(tokens, length + 1)
        weights = (positions >= length).astype(float)
        context_stats = []
        if not is_highest_order:
            self.longer = self.longer or _open_level_table(self.model, length + 1)
            higher_order_stats = self.longer.lookup(
                ngrams[length], positions >= length, width=COUNT + 1
            )
            weights /= np.maximum(higher_order_stats[:, OCCURRENCES], 1)
            next_weight = np.roll(weights, -1)
            next_count = np.roll(higher_order_stats[:, COUNT], -1)
            context_stats = [
                next_weight * stat
                for stat in (
                    next_count,
                    next_count == 1,
                    next_count == 2,
                    next_count > 2,
                )
            ]
        is_text_start = (positions == length - 1) & (positions > 0)
        values = np.stack(
            [np.ones(len(tokens)), weights + is_text_start, *context_stats], axis=1
        )
        return KeyedValues(
            ngrams[length - 1][positions >= length - 1], values[positions >= length - 1]
        )


def _write_level_shard(
    level_uri: str, tail_type: type, shard: int, sums: KeyedValues
) -> pa.Table:
    np.rint(sums.values, out=sums.values)
    write_shard(level_uri, shard, sums, tail_type)
    counts = sums.values[:, COUNT]
    stats = [
        counts > 0,
        sums.values[counts > 0, OCCURRENCES],
        counts,
        *(counts == k for k in (1, 2, 3, 4)),
    ]
    return pa.table(
        {"shard": [shard]}
        | {name: [int(stat.sum())] for name, stat in zip(_SUM_COLUMNS, stats)}
    )


def _score_batches(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = {length: _open_level_table(model, length) for length in model.levels}
    discounts = {
        length: np.array(level.discounts) for length, level in model.levels.items()
    }
    unigrams = model.levels[1]

    def apply_discount(stats: np.ndarray, length: int) -> np.ndarray:
        return (
            stats[:, COUNT]
            - discounts[length][np.minimum(stats[:, COUNT], 3).astype(int)]
        )

    for chunk in split_batches(batches):
        tokens, lengths = _tokenise_texts(chunk["text"])
        positions, ngrams = runs(0, lengths), ngram_hashes(tokens, model.order)
        vocabulary = pa.array(tokens).dictionary_encode()
        stats = (
            tables[1]
            .lookup(vocabulary.dictionary.to_numpy())
            .take(vocabulary.indices.to_numpy(), axis=0)
        )
        occurrences = stats[:, OCCURRENCES]
        # Distribute the unigram backoff mass uniformly over the vocabulary plus one out-of-vocabulary token.
        probability = np.full(len(tokens), 1 / (unigrams.grams + 1))
        if unigrams.total:
            probability = (
                apply_discount(stats, 1) + unigrams.discounted * probability
            ) / unigrams.total
        for length in range(2, model.order + 1):
            total = np.roll(stats[:, TOTAL], 1)
            backoff_mass = np.roll(stats[:, FOLLOWERS] @ discounts[length][1:], 1)
            has_context = (positions >= length - 1) & (total > 0)
            stats = tables[length].lookup(ngrams[length - 1], has_context)
            np.divide(
                apply_discount(stats, length) + backoff_mass * probability,
                total,
                out=probability,
                where=has_context,
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(parent_indices(lengths), values * (positions > 0))

        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths - 1,
                "n_known": sum_per_text(occurrences > 0).astype(np.int64),
                "base_score": sum_per_text(
                    np.log10(
                        (occurrences + 1) / (unigrams.occurrences + unigrams.grams + 1)
                    )
                ),
                "score": sum_per_text(np.log10(probability)),
            }
        )
