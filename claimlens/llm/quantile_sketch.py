"""A mergeable quantile sketch for non-negative values, stored as DataFrame rows.

It counts values in buckets whose bounds grow geometrically (DDSketch; Masson, Rim and Lee, 2019).
Sketches merge by adding counts, so results do not depend on partitioning or merge order. A sketch
has at most a few hundred rows, regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.02
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``value_col`` per group. Values below ``MIN_VALUE`` are clamped to it."""
    bucket = ceil(
        log(greatest(value_col, lit(MIN_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value count ``n`` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = (
        F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantiles = (
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantiles)
    )
