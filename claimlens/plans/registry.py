"""Model version, promotion and prediction lineage queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, count_distinct, lit, struct, zeroifnull

from claimlens.jobs.audit import audit_serving
from claimlens.jobs.promotion import compare_champion_challenger, stage_new_versions
from claimlens.workspace import Workspace


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate new versions by their logged metric and return every version's old and new stage."""
    return stage_new_versions(Workspace.scratch(spark, data_dir)).selectExpr(
        "model_name",
        "model_version",
        "model_run_id",
        "average_precision AS test_aucpr",
        "old_stage",
        "new_stage",
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion and challenger on the same rows and select the model to serve."""
    return compare_champion_challenger(Workspace.scratch(spark, data_dir))


def latest_version_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and its stored tree count for each model name and stage."""
    registry = Workspace.scratch(spark, data_dir).registry
    group_cols = ["model_name", "current_stage"]
    version_cols = ["model_version", "model_run_id", "model_id"]
    latest = (
        registry.versions()
        .groupBy(*group_cols)
        .agg(
            F.max(struct(*version_cols)).alias("latest"), count("*").alias("n_versions")
        )
        .select(*group_cols, "latest.*", "n_versions")
    )
    tree_counts = registry.trees().groupBy("model_id").count()
    return latest.join(tree_counts, "model_id", "left").select(
        *group_cols, *version_cols, "n_versions", zeroifnull("count").alias("n_trees")
    )


def prediction_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each day's predictions to the model version and artifact that produced them."""
    workspace = Workspace.for_query(spark, data_dir, output_dir)
    daily_counts = (
        workspace.scoring_log()
        .groupBy("score_date", "model_run_id")
        .agg(
            count_distinct("log_id").alias("n_predictions"),
            count_distinct("policy_id").alias("n_policies"),
        )
    )
    artifact_path = concat(
        "experiment_id", lit("/models/"), "model_id", lit("/artifacts/")
    )
    return daily_counts.join(
        workspace.registry.versions(), "model_run_id", "left"
    ).select(
        *daily_counts.columns,
        "model_name",
        "model_version",
        "current_stage",
        "model_id",
        artifact_path.alias("artifact_path"),
    )


def serving_model_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each day's predictions came from the expected serving version."""
    return audit_serving(Workspace.for_query(spark, data_dir, output_dir))
