"""Queries on the graph of instructors who have taught the same course since autumn 2011."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.operators import centrality, graph, triangles
from termgrid.sources.tables import load_schedule


def instructor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in descending order of weight. A blank name counts as an instructor here."""
    return graph.instructor_edges(
        graph.get_teaching_assignments(load_schedule(spark, data_dir), keep_blank=True)
    )


def connected_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct instructors in `instructor_edges`."""
    return graph.connected_instructors(
        graph.get_teaching_assignments(load_schedule(spark, data_dir), keep_blank=True)
    )


def instructor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of instructors linked by shared courses."""
    return graph.instructor_components(
        graph.get_teaching_assignments(load_schedule(spark, data_dir))
    )


def instructor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instructor's centrality using weighted PageRank."""
    return centrality.instructor_centrality(
        graph.get_teaching_assignments(load_schedule(spark, data_dir))
    )


def instructor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle counts and clustering coefficients. Instructors with a low coefficient connect separate groups."""
    return triangles.instructor_triangles(
        graph.get_teaching_assignments(load_schedule(spark, data_dir))
    )
