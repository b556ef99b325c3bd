"""The reference snapshot used as the monitoring baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from claimlens.jobs.snapshot import snapshot_production
from claimlens.operators.cleaning import normalize_features
from claimlens.schema import PREDICTION
from claimlens.workspace import Workspace


def reference_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out policies with the production model and return the stored snapshot."""
    return snapshot_production(Workspace.scratch(spark, data_dir))


def reference_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reference row's stored prediction with the production model's prediction."""
    workspace = Workspace.scratch(spark, data_dir)
    reference = workspace.read("reference_rows").withColumnRenamed(
        PREDICTION, "stored_prediction"
    )
    has_changed = coalesce(col(PREDICTION) != col("stored_prediction"), lit(False))
    columns = (
        "row_index",
        "stored_prediction",
        "probability",
        PREDICTION,
        "model_run_id",
    )
    scored = workspace.production_model().score(normalize_features(reference))
    return scored.select(*columns, has_changed.alias("changed"))
