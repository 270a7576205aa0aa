"""Entry points that run the corpus operators with default arguments, as functions of `(spark, data_dir)`.

`data_dir` contains each table in `TABLE_SCHEMAS` as `<name>.parquet`. The `.sql` files next to this module are simple
DuckDB reference queries, covering as much of each result as SQL can express; the tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    jaccard_join,
    kneser_ney,
    language_id,
    packing,
    quality,
    ranked_search,
    token_alignment,
    warc,
)
from termgrid.llm.steps import stored
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def default_packing_config(tokenizer_dir: str | None = None) -> packing.Packing:
    """Configure 4096-token packing with the word-level tokenizer in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return packing.Packing(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id=2,
        by_word=True,
    )


def default_tokenizer_config(
    tokenizer_dir: str | None = None,
) -> token_alignment.Tokenizers:
    """Configure the byte-level and SentencePiece tokenizers in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.Tokenizers(
        f"{base_dir}/byte_bpe_50k.json", f"{base_dir}/piece_bpe_32k.model", by_word=True
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    sequences = packing.pack_documents(
        load(spark, data_dir, "documents"), default_packing_config()
    )
    return packing.explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out of training to measure accuracy."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a passage from a benchmark item, with the item and match position."""
    return decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.assess_quality(load(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus. One seventh is held out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = kneser_ney.train_ngram_model(
        docs.filter(~held_out), new_folder(spark, "ngram-model")
    )
    return kneser_ney.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.levels[1].occurrences).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_join.near_duplicate_classes(load(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index the records."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    return warc.index_archived_pages(warc.read_archives(spark, archive_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_extraction.extract_main_text(load(spark, data_dir, "pages"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = stored(ranked_search.build_index(load(spark, data_dir, "documents")))
    return ranked_search.search(index, load(spark, data_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and return, for each document, the id retained from its duplicate group."""
    dedup_dir = new_folder(spark, "deduplication")
    exact_dedup.deduplicate_stream(
        spark, table_path(data_dir, "documents"), dedup_dir
    ).awaitTermination()
    decisions = exact_dedup.read_dedup_decisions(spark, dedup_dir)
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers, including the corpus frequency of the links."""
    alignment = token_alignment.align_corpus(
        load(spark, data_dir, "documents"), default_tokenizer_config()
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return token_alignment.compute_document_scores(alignment).select(
        "doc_id", *count_cols, "groups_sha256"
    )
