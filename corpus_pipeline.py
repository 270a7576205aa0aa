"""Pipeline that turns raw documents into packed training sequences. Part of the `termgrid.llm` subpackage.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Its result is
checkpointed as Parquet in the shared checkpoint directory and read back, so losing an executor only causes
recomputation within the current stage.

No stage truncates long texts, and empty input produces empty output. The filtering stages preserve all input columns
regardless of their names, and only the third stage deduplicates rows.
"""

from pyspark.sql import DataFrame, SparkSession

from termgrid.llm.decontamination import decontaminate
from termgrid.llm.jaccard_join import drop_near_duplicates
from termgrid.llm.language_id import keep_languages, train_calibrated_model
from termgrid.llm.packing import pack_documents
from termgrid.llm.quality import filter_by_quality
from termgrid.llm.queries import load, default_packing_config
from termgrid.llm.steps import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are dropped. A null language is filled with the prediction, with
    ties resolved to the first language in sort order.
    """
    return keep_languages(docs, train_calibrated_model(docs))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality thresholds for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and thresholds are inclusive.
    Rows that share an id, including a null id, are kept or dropped together.
    """
    return filter_by_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Null and empty texts and rows with a null id are never matched, and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a passage from a benchmark item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows that share an id, including a null id,
    are kept or dropped together.
    """
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences of 4096 tokens.

    A null or empty text yields a single EOS token. Duplicate rows are each packed, and identical texts are ordered
    by id.
    """
    return pack_documents(docs, default_packing_config())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
