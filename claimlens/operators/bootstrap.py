"""A Poisson bootstrap of the gain in average precision between two models.

Sampling n rows with replacement is approximated by giving every row an independent Poisson(1)
weight (Hanley and MacGibbon, 2006). Weights come from a hash of the row's id, so resamples need
no coordination, are shared by both models and are deterministic across runs.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from claimlens.functions.values import deterministic_uniform
from claimlens.operators.ranking import average_precision, build_ranking_curve
from claimlens.operators.running import running_totals
from claimlens.schema import LABEL
from claimlens.session import shuffle_partitions
from claimlens.sources.scratch import checkpointed

# Resample 0 is the original data. The probability of a weight above the cap is below 1e-10.
_ORIGINAL_SAMPLE_ID = 0
_MAX_WEIGHT = 13


def bootstrap_gain_interval(
    scored_df: DataFrame, id_column: str, n_resamples: int, seed: int
) -> DataFrame:
    """Return one row with the challenger's gain, its 95% confidence interval and its win rate.

    ``scored_df`` must have a unique ``id_column``, the label and the margin columns ``champion``
    and ``challenger``.
    """
    roles = ["champion", "challenger"]
    margins = checkpointed(scored_df).unpivot(
        [id_column, LABEL], roles, "role", "score"
    )
    # Precision matters only at scores with a claim. Rows from just below one claim's score down to
    # the next claim's are grouped into one step, which shrinks each resampled curve about tenfold.
    steps = build_ranking_curve(margins, ["role"]).selectExpr(
        "role", "score", "cum_claims - claims AS step"
    )
    margins_with_steps = margins.join(steps, ["role", "score"]).repartitionByRange(
        shuffle_partitions(scored_df.sparkSession), "role", "step", id_column
    )
    resampled_df = margins_with_steps.withColumn(
        "resample", explode(sequence(lit(_ORIGINAL_SAMPLE_ID), lit(n_resamples)))
    ).withColumn("chance", deterministic_uniform(id_column, "resample", lit(seed)))
    counts = (
        resampled_df.withColumn("weight", _resample_weight())
        .groupBy("role", "resample", "step")
        .agg(
            F.sum(col("weight") * col(LABEL)).alias("claims"),
            F.sum(col("weight") * (1 - col(LABEL))).alias("others"),
        )
    )
    average_precisions = (
        running_totals(counts, ["role", "resample"], ["step"], ["claims", "others"])
        .groupBy("role", "resample")
        .agg(
            average_precision().alias("ap"),
            F.sum(col("claims") + col("others")).alias("n"),
        )
    )

    def ap_for_role(role: str) -> Column:
        return F.max(when(col("role") == role, col("ap")))

    gains = average_precisions.groupBy("resample").agg(
        (ap_for_role("challenger") - ap_for_role("champion")).alias("gain"),
        F.max("n").alias("n"),
    )
    is_original = col("resample") == _ORIGINAL_SAMPLE_ID
    resampled_gain = when(~is_original, col("gain"))
    return gains.agg(
        zeroifnull(F.max(when(is_original, col("n")))).alias("n_rows"),
        F.max(when(is_original, col("gain"))).alias("ap_gain"),
        percentile(resampled_gain, 0.025).alias("gain_low"),
        percentile(resampled_gain, 0.975).alias("gain_high"),
        avg((resampled_gain > 0).cast("double")).alias("win_share"),
    )


def _resample_weight() -> Column:
    weight = when(col("resample") == _ORIGINAL_SAMPLE_ID, 1)
    poisson_pmf = (math.exp(-1) / math.factorial(k) for k in range(_MAX_WEIGHT))
    for k, cumulative_prob in enumerate(accumulate(poisson_pmf)):
        weight = weight.when(col("chance") < cumulative_prob, k)
    return weight.otherwise(_MAX_WEIGHT)
