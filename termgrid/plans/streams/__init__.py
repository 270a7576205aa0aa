"""Streaming jobs, run once over all available input. Each returns the table it maintains."""

from pyspark.sql import DataFrame, SparkSession

from termgrid import schemas
from termgrid.jobs import ingest
from termgrid.sources.scratch import new_folder
from termgrid.sources.snapshots import current_snapshot
from termgrid.sources.tables import load_schedule, stream_table, table_path
from termgrid.streaming import intake, refresh, room_replies, seats
from termgrid.streaming.batches import LiveTable


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def _run_live_table(table: LiveTable, stream: DataFrame) -> DataFrame:
    root = new_folder(stream.sparkSession, table.name)
    table.keep(stream, root).awaitTermination()
    return table.read(stream.sparkSession, root)


def _read_refreshed_table(
    spark: SparkSession, data_dir: str, root: str, name: str
) -> DataFrame:
    pages = _read_stream(spark, data_dir, "listing_pages")
    refresh.keep_timetable_current(
        pages, load_schedule(spark, data_dir), root
    ).awaitTermination()
    return current_snapshot(spark, root).read(name)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all crawls and return the published schedule. Each term is overwritten by its latest crawl."""
    return _read_refreshed_table(
        spark, data_dir, new_folder(spark, "store"), "schedule"
    )


def stream_room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the schedule, refresh it from the crawl stream and return the room availability grid."""
    published = ingest.publish_timetable(
        load_schedule(spark, data_dir), new_folder(spark, "store")
    )
    return _read_refreshed_table(spark, data_dir, published.root, "availability")


def stream_page_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion metrics per crawl: deliveries, duplicates, empty pages and late arrival."""
    return _run_live_table(
        intake.PAGE_INTAKE, _read_stream(spark, data_dir, "listing_pages")
    )


def stream_latest_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest seat counts for each section."""
    return _run_live_table(
        seats.LATEST_SEATS, _read_stream(spark, data_dir, "seat_polls")
    )


def stream_seat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a section filled up or reopened."""
    return _run_live_table(
        seats.SEAT_ALERTS, _read_stream(spark, data_dir, "seat_polls")
    )


def stream_daily_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per subject of polled sections, full sections, failed polls and late polls."""
    return _run_live_table(
        seats.DAILY_REGISTRATION, _read_stream(spark, data_dir, "seat_polls")
    )


def stream_room_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reply per room request with its earliest available time window."""
    requests = _read_stream(spark, data_dir, "room_requests")
    root = new_folder(spark, "room_replies")
    room_replies.keep_replying(
        requests, load_schedule(spark, data_dir), root
    ).awaitTermination()
    return room_replies.read_replies(spark, root).drop("error")
