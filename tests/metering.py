"""Collect Spark operator row counts from the session's in-memory SQL metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


@contextmanager
def rows_made(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the "read", "joined" and "wrote" row counts of the block's queries.

    Jobs are tagged with a unique job description, so multiple blocks can run concurrently.
    """
    row_counts = Counter()
    description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(description)
    try:
        yield row_counts
    finally:
        spark.sparkContext.setJobDescription(None)
    row_counts.update(get_query_row_counts(spark, description))


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[list[tuple[str, int]]]]:
    """Yield a list that is populated on exit with each query's (operator name, shuffle records written) pairs."""
    plans, description = [], uuid.uuid4().hex
    spark.sparkContext.setJobDescription(description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()

    def count_shuffle_records(node, metric_values) -> int:
        ids = [
            metric.accumulatorId()
            for metric in _scala_seq_to_list(node.metrics())
            if metric.name() == "shuffle records written"
        ]
        return sum(
            int(metric_values.get(str(accumulator_id), "0").replace(",", ""))
            for accumulator_id in ids
        )

    for query in _scala_seq_to_list(store.executionsList()):
        if query.description().endswith(description):
            metric_values = (
                store.executionMetrics(query.executionId())
                .toSeq()
                .mkString("\0")
                .split("\0")
            )
            metric_values = dict(
                entry[1:-1].split(",", 1) for entry in metric_values if entry
            )
            nodes = _scala_seq_to_list(store.planGraph(query.executionId()).allNodes())
            plans.append(
                [
                    (node.name(), count_shuffle_records(node, metric_values))
                    for node in nodes
                ]
            )


def get_query_row_counts(spark: SparkSession, description: str) -> Counter:
    """Return "read", "joined" and "wrote" row counts for retained queries whose description ends with `description`."""
    categories = {"Scan parquet": "read", "Join": "joined", "InsertInto": "wrote"}
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    row_counts = Counter()
    for query in _scala_seq_to_list(store.executionsList()):
        if query.description().endswith(description):
            metric_values = (
                store.executionMetrics(query.executionId())
                .toSeq()
                .mkString("\0")
                .split("\0")
            )
            metric_values = dict(
                entry[1:-1].split(",", 1) for entry in metric_values if entry
            )
            for node in _scala_seq_to_list(
                store.planGraph(query.executionId()).allNodes()
            ):
                name = node.name()
                for category in (
                    category
                    for substring, category in categories.items()
                    if substring in name
                ):
                    row_metrics = (
                        metric
                        for metric in _scala_seq_to_list(node.metrics())
                        if metric.name() == "number of output rows"
                    )
                    row_counts[category] += sum(
                        int(
                            metric_values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
                        for metric in row_metrics
                    )
    return row_counts
