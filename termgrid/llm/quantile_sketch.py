"""Mergeable quantile sketches represented as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts non-negative values in geometrically growing buckets, so every quantile estimate is accurate to within
`RELATIVE_ERROR`. It has about 100 rows per factor of e between its minimum and maximum value, regardless of the input
size. Merging sums bucket counts, so it is exact and independent of order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build one sketch of `column` per `keys` group, as (`bucket`, `weight`) rows. Null values are ignored."""
    value = F.col(column)
    bucket = F.when(
        value > 0, F.ceil(F.ln(value) / math.log(BUCKET_GROWTH_FACTOR))
    ).otherwise(ZERO_BUCKET)
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example across sources or across loads of one source."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge by `keys` and return the total `weight` plus one column per named quantile (between 0 and 1)."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    bucket_value = F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    estimates = (
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    with_cdf = merge(sketches, keys).withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("weight").alias("weight"), *estimates)
