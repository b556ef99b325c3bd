"""Feature drift between incoming applications and the reference snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, try_divide

from claimlens.functions.statistics import normal_p_value, two_proportion_z
from claimlens.operators import comparison, drift
from claimlens.operators.cleaning import normalize_features
from claimlens.operators.profile import count_missing_values
from claimlens.operators.value_counts import aggregate_per_column
from claimlens.schema import CATEGORICALS, FEATURES, FLAGS, NUMERICS
from claimlens.settings import DEFAULTS
from claimlens.sources.inputs import read_table
from claimlens.workspace import Workspace

_DAY_AND_FEATURE = ("batch_day", "feature")


def missing_values_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per day and feature, alongside the reference missing rate."""
    reference, current = _read_reference_and_current(spark, data_dir)
    reference_rates = count_missing_values(reference, []).selectExpr(
        "feature", "missing_share AS reference_share"
    )
    daily_counts = count_missing_values(current, ["batch_day"])
    return daily_counts.join(broadcast(reference_rates), "feature").select(
        *daily_counts.columns, "reference_share"
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Jensen-Shannon distance per categorical feature.

    Also reports the category with the largest change in proportion.
    """
    return _compare_days(spark, data_dir, CATEGORICALS).select(
        *_DAY_AND_FEATURE,
        col("jensen_shannon").alias("distance"),
        drift.meets_threshold("jensen_shannon", DEFAULTS.drift_threshold).alias(
            "drifted"
        ),
        "top_category",
        "top_shift",
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily Wasserstein distance per numeric feature.

    The distance is reported both raw and normalized by the reference standard deviation.
    """
    return _compare_days(spark, data_dir, NUMERICS).select(
        *_DAY_AND_FEATURE,
        "n_reference",
        "n_current",
        col("raw_wasserstein").alias("raw_distance"),
        col("wasserstein").alias("distance"),
        drift.meets_threshold("wasserstein", DEFAULTS.drift_threshold).alias("drifted"),
    )


def ks_drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per day and numeric feature."""
    test_results = _compare_days(spark, data_dir, NUMERICS).select(
        *_DAY_AND_FEATURE,
        "n_reference",
        "n_current",
        col("ks").alias("statistic"),
        expr(drift.KS_P_VALUE).alias("p_value"),
    )
    return _with_drift_flag(test_results)


def chi_square_drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test against the reference proportions per day and categorical feature."""
    test_results = _compare_days(spark, data_dir, CATEGORICALS).select(
        *_DAY_AND_FEATURE,
        "n_distinct",
        "n_unseen",
        col("chi_square").alias("statistic"),
        expr(drift.CHI_SQUARE_P_VALUE).alias("p_value"),
    )
    return _with_drift_flag(test_results)


def flag_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on the proportion of Yes values per day and flag."""
    reference, current = _read_reference_and_current(spark, data_dir)
    reference_counts = aggregate_per_column(
        reference, [], FLAGS, {"n": "count({0})", "reference_yes": "sum({0})"}
    )
    daily_counts = aggregate_per_column(
        current, ["batch_day"], FLAGS, {"m": "count({0})", "current_yes": "sum({0})"}
    )
    z = expr(two_proportion_z("reference_yes", "n", "current_yes", "m"))
    test_results = daily_counts.join(broadcast(reference_counts), "feature").select(
        *_DAY_AND_FEATURE,
        try_divide("reference_yes", "n").alias("reference_share"),
        try_divide("current_yes", "m").alias("current_share"),
        z.alias("statistic"),
    )
    return _with_drift_flag(
        test_results.withColumn("p_value", expr(normal_p_value("statistic")))
    )


def regional_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per region, choosing a distance or statistical test by reference size."""
    features = [name for name in FEATURES if name != "region_code"]
    inputs_with_region = (
        df.dropna(subset="region_code")
        for df in _read_reference_and_current(spark, data_dir)
    )
    reference, current = comparison.build_count_tables(
        *inputs_with_region, "region_code", features
    )
    shared_region_stats = comparison.compare_distributions(
        reference, current, ["region_code"]
    ).filter("n_reference + reference_missing > 0 AND n_current + current_missing > 0")
    return drift.with_distance_or_test(
        shared_region_stats, DEFAULTS.drift_threshold
    ).select(
        "region_code",
        "feature",
        "n_reference",
        "n_distinct",
        "method",
        "score",
        "drifted",
    )


def trailing_week_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the previous seven; detects sudden changes but not gradual drift."""
    drift_stats = comparison.compare_with_trailing_window(
        _current(spark, data_dir), FEATURES, n_days=7
    )
    return drift.with_distance(drift_stats, DEFAULTS.drift_threshold).select(
        *_DAY_AND_FEATURE, "n_reference", "n_current", "distance", "drifted"
    )


def _read_reference_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return normalize_features(read_table(spark, data_dir, "reference_rows")), _current(
        spark, data_dir
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_features(Workspace.scratch(spark, data_dir).applications())


def _compare_days(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return comparison.compare_days(
        *_read_reference_and_current(spark, data_dir), columns
    )


def _with_drift_flag(test_results: DataFrame) -> DataFrame:
    return test_results.withColumn("drifted", drift.is_significant("p_value"))
