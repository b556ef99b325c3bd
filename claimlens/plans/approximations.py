"""Approximate queries with known error bounds, for when exact queries are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions.values import is_rankable
from claimlens.jobs.monitoring import estimate_numeric_drift
from claimlens.operators import sketches
from claimlens.operators.cleaning import normalize_features
from claimlens.schema import CATEGORICALS, NUMERICS
from claimlens.sources.inputs import read_table
from claimlens.workspace import Workspace


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each numeric application feature by region."""
    applications = normalize_features(read_table(spark, data_dir, "applications"))
    return sketches.approx_quantiles(
        applications, ["region_code"], (1, 5, 25, 50, 75, 95, 99)
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct policy and feature value counts in applications."""
    applications = normalize_features(Workspace.scratch(spark, data_dir).applications())
    estimates = sketches.approx_distinct_by_day(
        applications, ("policy_id", *NUMERICS, *CATEGORICALS)
    )
    return estimates.withColumnRenamed("feature", "column_name")


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily normalized Wasserstein distance per numeric feature.

    Each day is compared with a stored reference summary.
    """
    return estimate_numeric_drift(Workspace.scratch(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC (within 0.005) and average precision (within 0.01) per run and split."""
    scores = read_table(spark, data_dir, "run_scores").filter(is_rankable())
    return sketches.binned_ranking_metrics(scores, ["model_run_id", "split_name"])
