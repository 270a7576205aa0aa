"""Compare and merge crawls. Each crawled timetable row carries its crawl's `fetched_at` timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.operators.skew import broadcast_if_small, join_summary

SECTION_KEYS = ["semester", "crn"]
CRAWL_KEYS = ["semester", "fetched_at"]

# Groups of section columns that are compared between crawls to detect changes.
TRACKED_COLUMN_GROUPS = {
    "seats": ("capacity", "actual"),
    "room": ("room",),
    "time": ("weekday", "starthour", "startmin", "endhour", "endmin"),
    "staff": ("instructor",),
}


def merge_sections(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert crawled sections into the stored timetable, keeping the rows from each section's latest crawl.

    Stored rows without a `fetched_at` are treated as older than any crawl. Sections are never deleted. The merge is
    idempotent and independent of the order in which crawls are applied.
    """
    if "fetched_at" not in stored.columns:
        stored = stored.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    candidates = stored.withColumn("_new", F.lit(False)).unionByName(
        crawled.withColumn("_new", F.lit(True))
    )
    latest_versions = candidates.groupBy(*SECTION_KEYS).agg(
        F.max(F.struct("fetched_at", "_new")).alias("_newest")
    )
    latest_rows = join_summary(candidates, latest_versions, SECTION_KEYS).filter(
        "_newest = struct(fetched_at, _new)"
    )
    return latest_rows.selectExpr(*stored.columns)


def detect_crawl_changes(crawled: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the sections "added", "removed" or "changed" between consecutive crawls of a term, with change flags.

    The crawl sequence comes from `pages`, so a crawl that produced no rows marks every section as removed. A column
    group is flagged as changed if any of its values appears in only one of the two crawls.
    """
    crawl_window = Window.partitionBy("semester").orderBy("fetched_at")
    comparisons = (
        pages.select("semester", "fetched_at")
        .distinct()
        .withColumn("previous", F.lag("fetched_at").over(crawl_window))
        .filter("previous IS NOT NULL")
        .selectExpr(
            "semester",
            "fetched_at AS later",
            "stack(2, previous, false, fetched_at, true) AS (crawl, is_new)",
        )
        .withColumnRenamed("crawl", "fetched_at")
    )
    tracked_values = F.array(
        *(F.to_json(F.struct(*columns)) for columns in TRACKED_COLUMN_GROUPS.values())
    )
    change_flags = [f"{group}_changed" for group in TRACKED_COLUMN_GROUPS]
    return (
        crawled.join(broadcast_if_small(comparisons), ["semester", "fetched_at"])
        .select(
            *SECTION_KEYS,
            "later",
            "is_new",
            F.posexplode(tracked_values).alias("aspect", "value"),
        )
        .groupBy(*SECTION_KEYS, "later", "aspect", "value")
        .agg(
            F.expr("bool_or(NOT is_new) AS before"), F.expr("bool_or(is_new) AS after")
        )
        .groupBy(*SECTION_KEYS, "later")
        .agg(
            F.expr("bool_or(before) AS was_listed"),
            F.expr("bool_or(after) AS is_listed"),
            *(
                F.expr(f"bool_or(aspect = {i} AND before != after) AS {flag}")
                for i, flag in enumerate(change_flags)
            ),
        )
        .filter(" OR ".join(change_flags))
        .selectExpr(
            "semester",
            "later AS fetched_at",
            "crn",
            "CASE WHEN NOT was_listed THEN 'added' WHEN NOT is_listed THEN 'removed' ELSE 'changed' END AS change_type",
            *(
                f"if(was_listed AND is_listed, {flag}, NULL) AS {flag}"
                for flag in change_flags
            ),
        )
    )


def page_deliveries(pages: DataFrame) -> DataFrame:
    """Replace the `html` of each page delivery with its size in bytes, `n_bytes`."""
    return pages.withColumn("n_bytes", F.expr("coalesce(octet_length(html), 0)")).drop(
        "html"
    )


def summarise_crawls(deliveries: DataFrame) -> DataFrame:
    """Return each crawl's delivery count, distinct and empty page counts, size, and first and last landing times.

    Supports both batch and streaming input.
    """
    pages = deliveries.select(*CRAWL_KEYS, "page_id", "n_bytes").distinct()
    return (
        pages.unionByName(
            deliveries.select(*CRAWL_KEYS, "landed_at"), allowMissingColumns=True
        )
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.count("landed_at").alias("deliveries"),
            F.count("page_id").alias("n_pages"),
            F.expr("count_if(n_bytes = 0) AS empty_pages"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def with_staleness(totals: DataFrame) -> DataFrame:
    """Add `arrived_stale` to flag out-of-order crawls, where a newer crawl of the same term started landing first."""
    newer_crawls_window = (
        Window.partitionBy("semester")
        .orderBy(F.desc("fetched_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stale = F.min("first_landed").over(newer_crawls_window) < F.col("first_landed")
    return totals.withColumn("arrived_stale", F.coalesce(is_stale, F.lit(False)))
