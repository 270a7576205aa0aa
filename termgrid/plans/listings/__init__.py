"""Queries over the crawled listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid import schemas
from termgrid.jobs import ingest, lookups, merges
from termgrid.operators import audit, crawls, listings
from termgrid.sources import landing
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "listing_pages")


def _sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.listed(listings.parse_sections(_load_pages(spark, data_dir)))


def ingest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each term's latest crawl into the typed timetable, quarantining records that cannot be parsed."""
    return ingest.ingest_schedule(
        _load_pages(spark, data_dir), new_folder(spark, "ingest")
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the standard terms' timetable and lookup tables, and return each table's size."""
    snapshot = ingest.publish_snapshot(
        _load_pages(spark, data_dir), new_folder(spark, "store")
    )
    tables = {
        name: snapshot.read(name) for name in ("schedule", *lookups.LOOKUP_TABLES)
    }
    return lookups.table_sizes(tables).withColumn("version", F.lit(snapshot.version))


def landed_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a landing directory partitioned by term, then read back the standard terms."""
    landing_dir = new_folder(spark, "landing")
    landing.land_pages(_load_pages(spark, data_dir), landing_dir)
    return landing.scan_pages(spark, landing_dir).drop("landed_at")


def bundled_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the pages into a few large files per term, then read back the standard terms."""
    compacted_dir = new_folder(spark, "bundles")
    landing.compact_pages(_load_pages(spark, data_dir), compacted_dir)
    return landing.scan_compacted_pages(spark, compacted_dir)


def page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's sections, with their header, detail text, notes and nested tables."""
    sections = listings.page_sections(_load_pages(spark, data_dir))
    return sections.select(
        "page_id", "pos", "semester", "header", "detail", "notes", "captioned"
    )


def section_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed section's title, registration number, code, campus, credits and levels."""
    header_cols = ("title", "crn", "code", "section", "inherited")
    return _sections(spark, data_dir).select(
        "page_id", "pos", "semester", *header_cols, "campus", "credits", "levels"
    )


def section_requisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed section's normalised prerequisites and corequisites."""
    sections = listings.page_sections(_load_pages(spark, data_dir))
    return listings.with_requisites(sections).select(
        "page_id", "pos", "prereq", "coreq"
    )


def section_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat counts from each section's own listing, including remaining seats, which the timetable omits."""
    return listings.with_seats(
        listings.page_sections(_load_pages(spark, data_dir))
    ).select("page_id", "pos", "seats.*")


def section_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed section's meetings with parsed times, instructors and effective seat counts."""
    time_cols = ("starthour", "startmin", "endhour", "endmin", "days")
    detail_cols = ("room", "datestart", "dateend", "schtype", "instructors")
    meetings = listings.meetings(_sections(spark, data_dir))
    return meetings.select(
        "page_id", "pos", "meeting", "capacity", "actual", *time_cols, *detail_cols
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and sections from all crawls, each with its rejection reason."""
    return ingest.quarantine(
        _load_pages(spark, data_dir), new_folder(spark, "quarantine")
    )


def upsert_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sections from all crawls into a stored copy of the timetable."""
    schedule = load_schedule(spark, data_dir)
    merged = merges.upsert_sections(
        schedule, _load_pages(spark, data_dir), new_folder(spark, "store")
    )
    return merged.selectExpr(*schemas.SCHEDULE.names, "fetched_at")


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sections added, removed or changed between consecutive crawls of a term."""
    pages = _load_pages(spark, data_dir)
    return crawls.detect_crawl_changes(
        listings.build_timetable_rows(listings.parse_sections(pages), "fetched_at"),
        pages,
    )


def term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each term is stored, crawled or missing, and the freshness of its latest crawl."""
    return audit.term_coverage(
        load_schedule(spark, data_dir), _load_pages(spark, data_dir)
    )
