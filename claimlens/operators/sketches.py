"""Approximate summaries whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expm1,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from claimlens.functions.statistics import MIN_SPREAD
from claimlens.functions.values import logit
from claimlens.operators import ranking
from claimlens.operators.comparison import compare_daily_counts
from claimlens.operators.running import window_totals
from claimlens.operators.value_counts import aggregate_per_column, value_counts
from claimlens.schema import NUMERICS
from claimlens.sources.scratch import checkpointed

# 2^14 registers give a standard error of 0.8 per cent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_DRIFT_BINS_PER_UNIT = 256
_SCORE_BINS_PER_UNIT = 512
_SCORE_CLIP = 1e-12

ROC_TOLERANCE = 0.005
PRECISION_TOLERANCE = 0.01


def approx_distinct_by_day(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's daily and cumulative distinct counts by ``batch_day``."""
    # Hash first so that the sketch supports doubles and empty strings.
    sketch = f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {_HLL_BITS})"
    daily_sketches = aggregate_per_column(
        df, ["batch_day"], columns, {"n_values": "count({0})", "sketch": sketch}
    )
    cumulative_window = Window.partitionBy("feature").orderBy("batch_day")
    return daily_sketches.select(
        "batch_day",
        "feature",
        "n_values",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each numeric feature in normalized ``df``, grouped by ``keys``."""
    quantiles_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    aggregations = {
        "n_values": "count({0})",
        "found": f"percentile_approx({{0}}, array({quantiles_sql}), {_QUANTILE_ACCURACY})",
    }
    return (
        aggregate_per_column(df, keys, NUMERICS, aggregations)
        .select(
            *keys,
            "feature",
            "n_values",
            posexplode("found").alias("at", "quantile_value"),
        )
        .withColumn("pct", lit(list(percentiles))[col("at")])
        .select(*keys, "feature", "pct", "n_values", "quantile_value")
    )


def summarize_reference(reference: DataFrame) -> DataFrame:
    """Compute each numeric feature's histogram, centre and spread from the normalized reference.

    Values are standardized and then binned evenly in log(1 + |z|), so even a trillion rows need
    fewer than 8,000 bins. The binning error is at most (1 + |z|) / 512 per value, which changes a
    normalized Wasserstein distance by at most 0.008 plus 0.2 per cent.
    """
    aggregations = {"mean": "avg({0})", "deviation": "stddev_pop({0})"}
    feature_stats = aggregate_per_column(reference, [], NUMERICS, aggregations)
    scaling_params = checkpointed(
        feature_stats.select(
            "feature",
            zeroifnull("mean").alias("centre"),
            greatest("deviation", lit(MIN_SPREAD)).alias("spread"),
        )
    )
    bins = value_counts(_bin_numerics(reference, scaling_params), [], NUMERICS)
    return bins.join(broadcast(scaling_params), "feature")


def compare_with_summary(summary: DataFrame, current: DataFrame) -> DataFrame:
    """Estimate the daily normalized Wasserstein ``distance`` from a reference summary."""

    def to_bin_centres(counts: DataFrame) -> DataFrame:
        bin_no = col("number")
        centre = signum(bin_no) * expm1(F.abs(bin_no) / _DRIFT_BINS_PER_UNIT)
        return counts.withColumns(
            {"number": centre, "category": lit(None).cast("string")}
        )

    daily_counts = checkpointed(
        value_counts(_bin_numerics(current, summary), ["batch_day"], NUMERICS)
    )
    comparison = compare_daily_counts(
        to_bin_centres(summary), to_bin_centres(daily_counts)
    )
    return comparison.withColumn("distance", col("raw_wasserstein"))


def binned_ranking_metrics(
    scored_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC and average precision from a histogram of the scores' log-odds.

    Only the order within a bin is lost, so the histogram also provides an error bound. Groups
    whose scores are too tightly clustered to meet the tolerances fall back to exact ranking.
    """
    bin_no = rint(logit(col("score"), _SCORE_CLIP) * _SCORE_BINS_PER_UNIT)
    bins = scored_df.groupBy(*group_keys, bin_no.alias("bin_no")).agg(
        *ranking.class_counts(), (F.min("score") < F.max("score")).alias("mixed")
    )
    curve_points = window_totals(
        bins, group_keys, [desc("bin_no")], ["claims", "others"]
    )
    estimates = checkpointed(
        curve_points.groupBy(*group_keys).agg(
            *ranking.metric_columns(), _is_within_tolerance().alias("precise")
        )
    )
    precise_df = estimates.filter("precise").drop("precise")
    imprecise_df = estimates.filter(~col("precise"))
    if imprecise_df.isEmpty():
        return precise_df
    exact_df = ranking.ranking_metrics(
        scored_df.join(imprecise_df, list(group_keys), "left_semi"), group_keys
    )
    return precise_df.unionByName(exact_df.drop("accuracy"))


def _bin_numerics(df: DataFrame, scaling_params: DataFrame) -> DataFrame:
    distinct_params = scaling_params.select("feature", "centre", "spread").distinct()
    params_by_feature = {row.feature: row for row in distinct_params.collect()}
    bins = {}
    for name in NUMERICS:
        _, centre, spread = params_by_feature.get(name, (name, 0.0, 1.0))
        z = f"({name} - double('{centre}')) / double('{spread}')"
        bins[name] = expr(
            f"signum({z}) * rint(log1p(abs({z})) * {_DRIFT_BINS_PER_UNIT})"
        )
    return df.withColumns(bins)


def _is_within_tolerance() -> Column:
    """Build an aggregate that checks the metrics meet the tolerances for any order within bins."""
    claims = when(col("mixed"), col("claims"))
    non_claims = col("others")
    recall_delta = try_divide(claims, "all_claims")
    roc_error = F.sum(recall_delta * try_divide(non_claims, "all_others")) / 2
    min_true_positives = col("cum_claims") - claims + 1
    min_precision = min_true_positives / (min_true_positives + col("cum_others"))
    max_precision = try_divide(
        "cum_claims", col("cum_claims") + col("cum_others") - non_claims
    )
    precision_error = F.sum(recall_delta * (max_precision - min_precision))
    return (zeroifnull(roc_error) <= ROC_TOLERANCE) & (
        zeroifnull(precision_error) <= PRECISION_TOLERANCE
    )
