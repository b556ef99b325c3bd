"""Drift detection from two-sample statistics: method selection, daily metrics and retraining gate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from claimlens.functions import statistics as stats
from claimlens.schema import PREDICTION

# Numeric features with at most this many distinct values are compared as categoricals.
MAX_DISCRETE_VALUES = 5
# Use a hypothesis test instead of a distance when the reference has at most this many values.
SMALL_REFERENCE_ROWS = 1_000
# A p-value below this level indicates drift.
SIGNIFICANCE_LEVEL = 0.05

# P-values for the comparison statistics. Chi-square treats any value unseen in the reference as drift.
KS_P_VALUE = stats.kolmogorov_p_value(
    "ks * sqrt(try_divide(double(n_reference) * n_current, n_reference + n_current))"
)
CHI_SQUARE_P_VALUE = f"""IF(n_unseen > 0 AND n_reference > 0, {stats.MIN_P_VALUE},
    {stats.chi_square_p_value("chi_square", "n_distinct - 1")})"""

_IS_CONTINUOUS = f"(n_numbers > {MAX_DISCRETE_VALUES})"


def meets_threshold(distance_column: str, threshold: float) -> Column:
    """Return true where the distance is at least ``threshold``; a null distance gives false."""
    return coalesce(col(distance_column) >= threshold, lit(False))


def is_significant(p_value_column: str) -> Column:
    """Return true where the p-value is below the significance level; a null p-value gives false."""
    return coalesce(col(p_value_column) < SIGNIFICANCE_LEVEL, lit(False))


def with_distance(comparison: DataFrame, threshold: float) -> DataFrame:
    """Select a distance metric per feature and add ``method``, ``distance`` and ``drifted``."""
    distances = comparison.selectExpr(
        "*",
        f"IF({_IS_CONTINUOUS}, 'wasserstein', 'jensen_shannon') AS method",
        f"IF({_IS_CONTINUOUS}, wasserstein, jensen_shannon) AS distance",
    )
    return distances.withColumn("drifted", meets_threshold("distance", threshold))


def with_distance_or_test(comparison: DataFrame, threshold: float) -> DataFrame:
    """Add ``method``, ``score`` and ``drifted``, using a hypothesis test for small references.

    Sampling noise alone can push a distance over the threshold when the reference is small. A test
    accounts for that noise, and its p-value is used as the score.
    """
    is_large_reference = f"n_reference > {SMALL_REFERENCE_ROWS}"

    def select_by_method(distance: str, z: str, ks: str, chi_square: str) -> Column:
        return F.expr(
            f"CASE WHEN {is_large_reference} THEN {distance} WHEN n_distinct <= 2 THEN {z}"
            f" WHEN {_IS_CONTINUOUS} THEN {ks} ELSE {chi_square} END"
        )

    scored_df = with_distance(comparison, threshold).withColumns(
        {
            "method": select_by_method("method", "'z'", "'ks'", "'chi_square'"),
            "score": select_by_method(
                "distance", stats.normal_p_value("z"), KS_P_VALUE, CHI_SQUARE_P_VALUE
            ),
        }
    )
    has_drift = when(F.expr(is_large_reference), col("drifted")).otherwise(
        is_significant("score")
    )
    return scored_df.withColumn("drifted", has_drift)


def daily_metrics(report: DataFrame) -> DataFrame:
    """Aggregate a per-column report that includes the prediction into one row per day."""

    def prediction_metric(expr: str, alias: str) -> Column:
        return F.expr(f"max({expr}) FILTER (WHERE feature = '{PREDICTION}') AS {alias}")

    n_rows = "current_missing + n_current"
    return report.groupBy(
        col("batch_day").cast("timestamp_ntz").alias("metric_ts")
    ).agg(
        prediction_metric("distance", "prediction_drift"),
        F.expr("int(count_if(drifted)) AS num_drifted_columns"),
        prediction_metric(
            f"try_divide(current_missing, {n_rows})", "share_missing_values"
        ),
        prediction_metric(n_rows, "n_rows"),
        prediction_metric("n_current", "n_scored"),
        prediction_metric("bigint(current_sum)", "n_predicted_claims"),
    )


def prediction_drift(scored_df: DataFrame, reference_rate: float | None) -> DataFrame:
    """Compute drift per ``batch_day`` for the predictions only; ``scored_df`` may be streaming.

    ``reference_rate`` is the proportion of predicted claims in the reference data.
    """
    daily_counts = scored_df.groupBy("batch_day").agg(
        count(PREDICTION).alias("n_scored"),
        F.sum(PREDICTION).alias("n_predicted_claims"),
    )
    rates = {
        "p": lit(reference_rate).cast("double"),
        "q": try_divide("n_predicted_claims", "n_scored"),
    }
    distance = F.expr(stats.binary_jensen_shannon_distance("p", "q"))
    return (
        daily_counts.withColumns(rates)
        .withColumn("prediction_drift", distance)
        .drop(*rates)
    )


def with_retrain_gate(
    daily_drift: DataFrame, day_column: str, threshold: float
) -> DataFrame:
    """Add ``gated`` (the day triggers retraining) and ``kept`` (no earlier day triggered it)."""
    flagged_df = daily_drift.withColumn(
        "gated", meets_threshold("prediction_drift", threshold)
    )
    first_trigger_day = flagged_df.filter("gated").select(F.min(day_column)).scalar()
    return flagged_df.withColumn(
        "kept", coalesce(col(day_column) <= first_trigger_day, lit(True))
    )
