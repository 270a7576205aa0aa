"""Benchmark decontamination: find exact and approximate matches of benchmark passages in documents.

Items are split into overlapping segments, which are grouped into blocks of bounded size. Tasks build each block's
q-gram index once and write it to a file that workers memory-map. The corpus is then scanned once regardless of the
number of blocks and is never shuffled. Tasks emit only the matches.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.qgram_filter import PassageIndex
from termgrid.llm.steps import map_batches, stored, anti_join_ids
from termgrid.llm.task_files import (
    get_local_folder,
    create_output_folder,
    share,
    whole_file,
)
from termgrid.llm.text_arrays import (
    GAP,
    NormalisedTexts,
    split_batches,
    normalise_texts,
)
from termgrid.operators.skew import repartition_by_keys
from termgrid.sources.scratch import materialise_with_metric, scratch_folder

logger = logging.getLogger(__name__)

SEGMENTS_PER_BLOCK = 16_000
# Segments overlap by the longest passage length, so the stride affects performance but not which matches are found.
SEGMENT_SPACING = 128
_MATCH_SCHEMA = (
    "doc_id long, segment string, offsets array<long>, edits long, start long, end long"
)


class Matching(NamedTuple):
    """Contamination thresholds: a match is at least `passage_chars` item characters with at most `edit_percent` edits.

    Only letters and digits are compared, case-insensitively, and anything between them collapses to one space. A
    passage can start at any character of the item. A shorter passage also matches if it is the whole item, or if its
    length minus its edits is at least `intact_chars`, so edits cannot pad a common phrase into a false positive. The
    q-gram lemma requires one intact q-gram, so m characters allow at most m / q - 1 edits.

    An item like "yes" would match everywhere, so items are searched only if they have at least `q` characters and
    `min_bytes` UTF-8 bytes. Counting bytes weights eight Chinese characters like 24 Latin ones. See `unsearched_items`.
    """

    passage_chars: int = 80
    edit_percent: int = 10
    q: int = 8
    min_bytes: int = 24
    intact_chars: int = 60

    def budgets(
        self, sizes: np.ndarray, is_whole: np.ndarray | bool = False
    ) -> np.ndarray:
        budget = np.minimum(sizes * self.edit_percent // 100, sizes // self.q - 1)
        return np.where(
            is_whole | (sizes >= self.passage_chars),
            budget,
            np.minimum(budget, sizes - self.intact_chars),
        )

    def sizes(self) -> np.ndarray:
        """Return the shortest passage length per edit budget. Any longer match has a half that also matches."""
        full_budget_size = min(
            self.passage_chars,
            math.ceil(100 * self.intact_chars / max(100 - self.edit_percent, 1)),
        )
        sizes = np.arange(
            min(self.passage_chars, self.intact_chars), 2 * full_budget_size
        )
        return sizes[np.unique(self.budgets(sizes), return_index=True)[1]]


def unsearched_items(
    benchmark_df: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return the `item_id` and normalised `text` of items too short to search. Lower `q` to search more items."""
    return _normalise_benchmark(benchmark_df).filter(_is_too_short(config))


def segment_benchmark(
    benchmark_df: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Split items into rows of `item_id`, the item's `n_passages`, a normalised `segment` and its offset (`place`).

    Logs a warning with the number of `unsearched_items`, if any.
    """
    if not 1 <= config.q <= min(config.passage_chars, config.intact_chars):
        raise ValueError("q must be from 1 to passage_chars and intact_chars")
    min_length, max_length = config.sizes()[[0, -1]]
    items_df, n_skipped = materialise_with_metric(
        _normalise_benchmark(benchmark_df), F.count_if(_is_too_short(config))
    )
    if n_skipped:
        logger.warning(
            "%d benchmark items are too short to be searched; unsearched_items lists them",
            n_skipped,
        )
    return (
        items_df.filter(~_is_too_short(config))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length(text) - {max_length}, 0), {SEGMENT_SPACING})) AS place",
        )
        .selectExpr(
            "item_id",
            f"bigint(greatest(length(text) - {min_length} + 1, 1)) AS n_passages",
            f"substring(text, place + 1, {SEGMENT_SPACING + max_length - 1}) AS segment",
            "place",
        )
        .distinct()
    )


def find_passages(
    docs_df: DataFrame,
    segments_df: DataFrame,
    config: Matching,
    block_size: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, matched passage `offsets`, minimum `edits`, `start` and `end` per text and `segment`."""
    spark = docs_df.sparkSession
    distinct_df = stored(segments_df.select("segment").distinct())
    n_blocks = max(math.ceil(distinct_df.count() / block_size), 1)
    blocks_df = repartition_by_keys(
        distinct_df.withColumn("block", F.pmod(F.xxhash64("segment"), n_blocks)),
        "block",
    )
    folder_uri = create_output_folder(spark, scratch_folder(spark, "passage-index"))

    def write_index(block: pa.Table) -> pa.Table:
        lengths = pc.utf8_length(block["segment"]).to_numpy()[:, None]
        name = f"block-{block['block'][0]}.arrow"
        sizes = np.minimum(config.sizes(), lengths)
        index = PassageIndex(
            block["segment"].to_pylist(),
            config.budgets(sizes, sizes == lengths),
            config.q,
            sizes,
        )
        with whole_file(folder_uri, name) as file:
            index.write(file)
        return pa.table({"name": [name], "span": [index.span]})

    spans = dict(
        blocks_df.groupBy("block")
        .applyInArrow(write_index, "name string, span long")
        .collect()
    )
    share(spark, folder_uri)
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text").filter(
        F.lit(bool(spans))
    )
    return stored(
        map_batches(texts_df, partial(_search, folder_uri, spans), _MATCH_SCHEMA)
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: Matching = Matching(),
    block_size: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per contaminated `doc_id` and matching `item_id`. Clean documents are omitted.

    `n_passages` is the number of passage start offsets in the item, `passages_found` is how many of them match the
    document, and `min_edits` is the lowest edit distance. Each passage's first best match lies between the code point
    offsets `start` and `end`. The filter has no false negatives, and texts are searched in full regardless of length.

    Null and empty texts in either input match nothing. Duplicate rows count once, and null ids are treated as one
    distinct id. A passage shared by several items is reported for each. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    segments_df = stored(segment_benchmark(benchmark_df, config))
    item_offsets = F.flatten(
        F.collect_set(F.transform("offsets", lambda offset: F.col("place") + offset))
    )
    return (
        find_passages(docs_df, segments_df, config, block_size)
        .join(segments_df, "segment")
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(item_offsets)).cast("long").alias("passages_found"),
            F.max("n_passages").alias("n_passages"),
            F.min("edits").alias("min_edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop rows whose `doc_id` would be reported by `find_contamination`, preserving all columns."""
    return anti_join_ids(
        docs_df, find_passages(docs_df, segment_benchmark(benchmark_df, config), config)
    )


def _normalise_benchmark(benchmark_df: DataFrame) -> DataFrame:
    items_df = benchmark_df.select("item_id", "text")
    return map_batches(items_df, _normalise_batches, items_df.schema)


def _is_too_short(config: Matching) -> Column:
    return (F.length("text") < config.q) | (F.octet_length("text") < config.min_bytes)


def _normalise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        concatenated = (
            normalise_texts(chunk["text"], str.isalnum, gap=1)
            .symbols.tobytes()
            .decode("utf-32-le")
        )
        texts = [text.strip(" ") for text in concatenated.split(chr(GAP))[1:-1]]
        yield pa.record_batch({"item_id": chunk["item_id"], "text": texts})


def _search(
    folder_uri: str, spans: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexes = [
        PassageIndex.mapped(f"{get_local_folder(folder_uri)}/{name}") for name in spans
    ]
    for chunk in split_batches(batches):
        # An alignment band cannot cross a gap of one span, so matches never cross document boundaries.
        normalised = normalise_texts(
            chunk["text"], str.isalnum, gap=max(spans.values())
        )
        yield from (_match_chunk(index, chunk, normalised) for index in indexes)


def _match_chunk(
    index: PassageIndex, chunk: pa.RecordBatch, normalised: NormalisedTexts
) -> pa.RecordBatch:
    matches = index.search(normalised.symbols)
    n_segments = len(index.lengths)
    match_segments = np.searchsorted(index.first_passages, matches[:, 0], "right") - 1
    matches[:, 0] -= index.first_passages[match_segments]
    pair_keys = (
        np.searchsorted(normalised.text_starts, matches[:, 3]) - 1
    ) * n_segments + match_segments
    offsets, edits, starts, ends = matches[np.argsort(pair_keys, kind="stable")].T
    pair_keys, group_starts = np.unique(np.sort(pair_keys), return_index=True)
    row_indices, segment_ids = np.divmod(pair_keys, n_segments)
    starts = np.minimum.reduceat(starts, group_starts)
    ends = np.maximum.reduceat(ends, group_starts)
    doc_starts = normalised.origins[normalised.text_starts[row_indices]] + 1
    lengths = pc.utf8_length(chunk["text"]).take(row_indices).to_numpy()
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_indices),
            "segment": pa.array(map(index.segment, segment_ids), pa.string()),
            "offsets": pa.ListArray.from_arrays(
                np.append(group_starts, len(offsets)), offsets
            ),
            "edits": np.minimum.reduceat(edits, group_starts),
            "start": np.clip(
                normalised.origins.take(starts, mode="clip") - doc_starts, 0, lengths
            ),
            "end": np.clip(
                normalised.origins.take(ends - 1, mode="clip") + 1 - doc_starts,
                0,
                lengths,
            ),
        }
    )
