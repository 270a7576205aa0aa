"""Exact deduplication of a document directory with stateful streaming, using only DataFrame functions.

Spark's RocksDB state store retains every digest indefinitely, along with the id and *locator* (file and row) of the
first document seen with it, the *original*. The state holds no text. When a later document matches a known digest, both
texts are fetched by locator and compared byte by byte, so a hash collision never produces a false duplicate.

Each micro-batch appends its documents and their originals to a ledger that `read_dedup_decisions` can read at any time.
Source files must not be moved or deleted. A hash match whose original is missing is not treated as its duplicate.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termgrid.llm.steps import MAX_BROADCAST_IDS, broadcast_if_small, stored
from termgrid.operators.skew import join_summary, repartition_by_keys
from termgrid.sources.tables import stream_table
from termgrid.streaming.batches import append_to_log, read_log, start

# Files are pruned by the hash bucket of their path, which caps the filter's IN list at this size.
FILE_BUCKETS = 1 << 18

_TEXT_SCHEMA = "doc_id long, text string"
_DOCUMENT_TYPE = "struct<doc_id: long, file: string, row: long>"

# `variant` holds the full text when a document shares its original's digest but differs in content, and is else null.
_LEDGER_SCHEMA = f"digest string, document {_DOCUMENT_TYPE}, original {_DOCUMENT_TYPE}, variant string"


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters only, and replace null with an empty string."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    normalise: Callable[[Column], Column] = fold_ascii_case,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Ingest Parquet files of `doc_id` and `text` from `source`, triggering every `interval`, or once if it is unset.

    The state and ledger are stored in `state_dir`. A later run with the same `state_dir`, `normalise` and `digest`
    reads only new files and those containing the originals of their hash matches. Replaying a batch is idempotent.
    """
    stream_df = stream_table(
        spark, source, StructType.fromDDL(_TEXT_SCHEMA), files_per_batch
    )
    # Both branches below reuse this shuffle of small rows, so each text is scanned and hashed only once.
    hashed_df = repartition_by_keys(
        stream_df.select(
            digest(normalise(F.col("text"))).alias("digest"), _document_ref(stream_df)
        ),
        "document",
    )
    state_df = (
        hashed_df.withColumn("arrived", F.current_timestamp())
        .groupBy("digest")
        .agg(
            F.expr("min(struct(arrived, document)).document AS original"),
            F.count("*").alias("seen"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = stored(batch_df)
        new_df = stored_df.filter("seen IS NULL")
        originals_df = stored_df.filter("seen IS NOT NULL").drop("document")
        matched_df = stored(
            join_summary(new_df.select("digest", "document"), originals_df, "digest")
        )
        first_seen_df = matched_df.filter("document = original").drop("seen")
        verified_df = _verify_hash_matches(
            matched_df.filter("document != original"), source, normalise
        )
        append_to_log(
            state_dir,
            "ledger",
            verified_df.unionByName(first_seen_df, allowMissingColumns=True),
            batch_id,
        )

    return start(
        hashed_df.unionByName(state_df, allowMissingColumns=True),
        state_dir,
        process_batch,
        interval,
    )


def read_dedup_decisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return each ingested row's `doc_id`, its group's `keep_id` and `group_size`, `kept`, `digest` and `locator`.

    In each duplicate group, the row with the largest `doc_id` is kept regardless of arrival order. Null texts equal
    empty texts, and long texts are compared in full. Null ids sort lowest. Identical rows are all counted and returned,
    but only the last one can be kept. Other columns are ignored, and an empty source produces no rows.
    """
    ledger_df = read_log(spark, state_dir, "ledger", StructType.fromDDL(_LEDGER_SCHEMA))
    members_df = ledger_df.select(
        "digest", "document", F.struct("original", "variant").alias("group")
    )
    groups_df = members_df.groupBy("group").agg(
        F.max("document").alias("keeper"), F.count("*").alias("group_size")
    )
    return join_summary(members_df, groups_df, "group").selectExpr(
        "document.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "document = keeper AS kept",
        "digest",
        "struct(document.file, document.row) AS locator",
    )


def read_deduplicated(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Return the `source` rows kept by `read_dedup_decisions`, with all columns. Excludes files not yet ingested."""
    retained_df = stored(
        read_dedup_decisions(spark, state_dir)
        .filter("kept")
        .selectExpr("struct(doc_id, locator.*) AS document")
    )
    docs_df = spark.read.parquet(source)
    keys_df = broadcast_if_small(retained_df, MAX_BROADCAST_IDS // 10)
    return docs_df.join(
        keys_df, _document_ref(docs_df) == keys_df["document"], "left_semi"
    )


def _document_ref(scan_df: DataFrame) -> Column:
    """Build a struct of the id and locator for each row of a file scan."""
    meta = scan_df.metadataColumn("_metadata")
    fields = (
        F.col("doc_id").cast("long").alias("doc_id"),
        meta.file_path.alias("file"),
        meta.row_index.alias("row"),
    )
    return F.struct(*fields).alias("document")


def _verify_hash_matches(
    matches_df: DataFrame, source: str, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Compare the full text of each hash match with its original and return the ledger rows.

    To avoid skew, a digest's n matches are salted into about sqrt(n) groups, each with its own copy of the original.
    """
    salted_df = matches_df.withColumn(
        "salt", F.expr("pmod(xxhash64(document), floor(sqrt(seen)))")
    ).drop("seen")
    refs_df = stored(
        salted_df.union(salted_df.withColumn("document", F.col("original")).distinct())
    )
    is_original = F.expr("document = original")
    window = (
        Window.partitionBy("digest", "salt")
        .orderBy(~is_original)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    original_text = F.first(F.when(is_original, F.col("text"))).over(window)
    return (
        refs_df.join(_read_document_texts(refs_df, source), "document")
        .withColumn("text", normalise(F.col("text")))
        .select(
            "digest",
            "document",
            "original",
            F.when(~original_text.eqNullSafe(F.col("text")), F.col("text")),
        )
        .toDF("digest", "document", "original", "variant")
        .filter(~is_original)
    )


def _file_bucket_expr(path_col: str) -> str:
    return f"pmod(xxhash64({path_col}), {FILE_BUCKETS})"


def _read_document_texts(refs_df: DataFrame, source: str) -> DataFrame:
    """Read `document` and `text` for a superset of the referenced rows, scanning only files in their hash buckets."""
    buckets = [
        str(bucket)
        for (bucket,) in refs_df.selectExpr(_file_bucket_expr("document.file"))
        .distinct()
        .collect()
    ]
    file_filter = (
        f"{_file_bucket_expr('_metadata.file_path')} IN ({', '.join(buckets)})"
        if buckets
        else "false"
    )
    scan_df = refs_df.sparkSession.read.schema(_TEXT_SCHEMA).parquet(source)
    texts_df = scan_df.filter(file_filter).select(_document_ref(scan_df), "text")
    if refs_df.count() > MAX_BROADCAST_IDS:
        return texts_df
    keys_df = refs_df.select(F.xxhash64("document").alias("key"))
    return texts_df.join(
        F.broadcast(keys_df), F.xxhash64("document") == F.col("key"), "left_semi"
    )
