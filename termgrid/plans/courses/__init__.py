"""Course history and prerequisite queries."""

from pyspark.sql import DataFrame, SparkSession

from termgrid.operators import courses, prerequisite_graph
from termgrid.sources.tables import load_schedule


def course_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's title and prerequisite history, with the terms in which each version was valid."""
    return courses.build_course_history(load_schedule(spark, data_dir))


def prerequisite_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current course-to-prerequisite edges and when each prerequisite was last offered."""
    return courses.prerequisite_edges(load_schedule(spark, data_dir))


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every course's direct and transitive prerequisites, with their distances."""
    return prerequisite_graph.prerequisite_closure(prerequisite_edges(spark, data_dir))


def prerequisite_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's maximum prerequisite depth and flag courses affected by dependency cycles."""
    return prerequisite_graph.prerequisite_depth(
        load_schedule(spark, data_dir), prerequisite_edges(spark, data_dir)
    )


def unmeetable_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each prerequisite rule against the courses offered in earlier terms."""
    return courses.check_prerequisites(load_schedule(spark, data_dir))
