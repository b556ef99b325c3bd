"""Drift monitoring, retraining gate and dashboard panel queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, to_date, when

from claimlens.functions.values import finite
from claimlens.jobs import monitoring
from claimlens.operators.cleaning import normalize_features
from claimlens.operators.drift import with_distance_or_test, with_retrain_gate
from claimlens.schema import INPUT_TABLES
from claimlens.settings import DEFAULTS
from claimlens.sources.inputs import read_table
from claimlens.workspace import Workspace

# Maximum number of timestamps per panel, starting from the earliest.
PANEL_POINTS = 50

_METRICS = tuple(INPUT_TABLES["drift_log"])


def drift_report_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily method, distance and drift flag for each feature and the prediction."""
    return monitoring.write_report(Workspace.scratch(spark, data_dir))


def adaptive_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift, using a statistical test instead of distance for small reference sets."""
    workspace = Workspace.scratch(spark, data_dir)
    model = workspace.production_model()
    scored = model.score(normalize_features(workspace.applications()))
    comparison = monitoring.compare_columns(workspace, model, scored)
    return with_distance_or_test(
        comparison, workspace.settings.drift_threshold
    ).selectExpr(
        "batch_day",
        "feature AS column_name",
        "n_reference",
        "n_distinct",
        "method",
        "score",
        "drifted",
    )


def monitoring_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily drift metrics up to and including the first day that triggers retraining."""
    return monitoring.backfill(Workspace.scratch(spark, data_dir)).select(
        *_METRICS, "retrain"
    )


def sampled_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring backfill on a deterministic sample of each day's applications."""
    metrics = monitoring.backfill(Workspace.scratch(spark, data_dir), sampled=True)
    return metrics.select(*_METRICS, "retrain")


def drift_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metrics for each day with applications and return the updated drift log."""
    origin = when(col("model_run_id").isNull(), "kept").otherwise("computed")
    history = monitoring.update_history(Workspace.scratch(spark, data_dir))
    return history.select(*_METRICS, origin.alias("origin"))


def retrain_gate_days(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULTS.retrain_threshold
) -> DataFrame:
    """Flag logged days that trigger retraining and where a chronological backfill would stop."""
    daily_drift = (
        read_table(spark, data_dir, "drift_log")
        .groupBy(to_date("metric_ts").alias("batch_day"))
        .agg(F.max(finite("prediction_drift")).alias("prediction_drift"))
    )
    return with_retrain_gate(daily_drift, "batch_day", threshold)


def panel_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: mean prediction drift over time."""
    return _build_panel_series(
        spark, data_dir, avg(finite("prediction_drift")).alias("avg_prediction_drift")
    )


def panel_drifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: histogram of drifted column counts."""
    bucket = floor(avg("num_drifted_columns")).cast("int").alias("drifted_columns")
    points = _build_panel_series(spark, data_dir, bucket).dropna()
    return points.groupBy("drifted_columns").agg(count("*").alias("n_timestamps"))


def panel_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: latest non-null share of missing predictions in the panel's time range."""
    share = F.sum(finite("share_missing_values")).alias("share_missing_values")
    return (
        _build_panel_series(spark, data_dir, share)
        .dropna()
        .orderBy(desc("metric_ts"))
        .limit(1)
    )


def _build_panel_series(spark: SparkSession, data_dir: str, value: Column) -> DataFrame:
    points = read_table(spark, data_dir, "drift_log").groupBy("metric_ts").agg(value)
    return points.orderBy("metric_ts").limit(PANEL_POINTS)
