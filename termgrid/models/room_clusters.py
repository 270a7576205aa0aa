"""Cluster rooms by their time-of-day usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.functions.labels import is_named_physical_room
from termgrid.functions.slots import SLOTS_PER_DAY, occupied_slots_mask
from termgrid.sources.scratch import materialise_with_count


def build_usage_profiles(schedule: DataFrame) -> DataFrame:
    """Build a usage profile for each physical room with at least one occupied slot.

    `busy_slots` counts occupied slots across all terms and weekdays. `profile` holds the fraction of that count at
    each time of day.
    """
    slot_counts_sql = ", ".join(
        f"sum(bit_get(taken, {slot}))" for slot in range(SLOTS_PER_DAY)
    )
    return (
        schedule.filter(is_named_physical_room())
        .groupBy("room", "semester", "weekday")
        .agg(F.bit_or(occupied_slots_mask()).alias("taken"))
        .groupBy("room")
        .agg(
            F.expr("sum(bit_count(taken)) AS busy_slots"),
            F.expr(f"array({slot_counts_sql}) AS days"),
        )
        .filter("busy_slots > 0")
        .selectExpr(
            "room", "busy_slots", "transform(days, n -> n / busy_slots) AS profile"
        )
    )


def cluster_rooms_by_usage(
    schedule: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each room's k-means `cluster_id` and the Euclidean `distance` from its profile to the cluster centroid."""
    profiles, room_count = materialise_with_count(build_usage_profiles(schedule))
    features = profiles.withColumn("features", array_to_vector("profile"))
    if room_count:
        # The default solver fails when there are fewer distinct profiles than clusters.
        clustered = (
            KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id")
            .fit(features)
            .transform(features)
        )
    else:
        clustered = features.withColumn("cluster_id", F.lit(0))
    centroid_sql = ", ".join(f"avg(profile[{slot}])" for slot in range(SLOTS_PER_DAY))
    centroids = clustered.groupBy("cluster_id").agg(
        F.expr(f"array({centroid_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    )
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "room",
        "busy_slots",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, x) -> total + x)) AS distance",
    )
