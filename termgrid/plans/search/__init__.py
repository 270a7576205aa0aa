"""Keyword search queries."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.jobs import replies
from termgrid.operators import search
from termgrid.sources.scratch import new_folder
from termgrid.sources.tables import load, load_schedule


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable text for each schedule row."""
    return search.search_text(load_schedule(spark, data_dir))


def search_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search autumn 2016 for computing labs in a hall, or for systems or theory, and write the meetings as JSON."""
    keywords = "+Lab +HALL csci, Systems/theory"
    return replies.write_search_results(
        load_schedule(spark, data_dir), "201609", keywords, new_folder(spark, "search")
    )


def search_request_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON reply for each search request and return its status, courses and meeting count."""
    requests = load(spark, data_dir, "search_requests")
    schedule = load_schedule(spark, data_dir)
    return replies.reply_to_searches(
        requests, schedule, new_folder(spark, "replies")
    ).drop("semester")


def search_hits_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching courses for each search, applying its required keywords to all alternatives."""
    requests = load(spark, data_dir, "search_requests")
    schedule = load_schedule(spark, data_dir)
    return search.request_hits(requests, schedule, strict=True)


def frequent_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur in at least 1% of searches."""
    return search.frequent_words(load(spark, data_dir, "search_requests"))
