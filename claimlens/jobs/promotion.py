"""Model promotion: select which registered version serves in production."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from claimlens.models.registry import (
    ARCHIVED,
    PRODUCTION,
    PROMOTION_METRIC,
    UNSTAGED,
    should_promote,
)
from claimlens.models.scoring import predict_margin
from claimlens.operators.cleaning import labelled_rows
from claimlens.operators.ranking import margin_metrics
from claimlens.schema import LABEL
from claimlens.sources.inputs import records_to_dataframe
from claimlens.sources.scratch import checkpointed
from claimlens.workspace import Workspace

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = {
    "model_role": "string",
    "model_version": "bigint",
    "model_run_id": "string",
    "n_rows": "bigint",
    "average_precision": "double",
    "new_stage": "string",
}


def stage_new_versions(workspace: Workspace) -> DataFrame:
    """Promote or archive each model's latest unstaged version based on logged average precision.

    A model is skipped with a warning if its candidate or champion never logged the metric.
    Returns every version in the updated registry with its metric, ``old_stage`` and ``new_stage``.
    """
    registry = workspace.registry
    metrics = registry.logged(PROMOTION_METRIC).selectExpr(
        "model_run_id", "metric_value AS average_precision", "true AS has_logged"
    )
    versions = registry.versions().join(metrics, "model_run_id", "left")
    stage = col("current_stage")
    verdict = col("verdict")
    is_candidate = col("model_run_id") == col("candidate_run_id")
    decisions = checkpointed(
        versions.join(_verdicts(versions), "model_name").withColumn(
            "new_stage",
            when(is_candidate, coalesce(verdict, stage))
            .when((verdict == PRODUCTION) & (stage == PRODUCTION), ARCHIVED)
            .otherwise(stage),
        )
    )
    for version in decisions.filter(is_candidate & verdict.isNull()).toLocalIterator():
        log.warning(
            "%s is left undecided: %s was not logged",
            version.model_name,
            PROMOTION_METRIC,
        )

    registry.log_decisions(decisions.filter(col("new_stage") != stage), "logged metric")
    updated = registry.tables.versions.publish(
        decisions.withColumn("current_stage", col("new_stage"))
    )
    old_stages = decisions.selectExpr(
        "model_run_id", "average_precision", "current_stage AS old_stage"
    )
    return updated.withColumnRenamed("current_stage", "new_stage").join(
        old_stages, "model_run_id"
    )


def compare_champion_challenger(workspace: Workspace) -> DataFrame:
    """Evaluate champion and challenger on the same reference rows and record which should serve.

    This is fairer than comparing logged metrics, which come from different test sets. The result
    is written to the decisions table; registry stages are not changed.
    """
    registry = workspace.registry
    model_name = workspace.settings.model_name
    stages = {"champion": PRODUCTION, "challenger": UNSTAGED}
    versions = {
        role: registry.highest(model_name, stage) for role, stage in stages.items()
    }
    models = {
        role: registry.load_version(version)
        for role, version in versions.items()
        if version
    }
    results = {
        role: {
            "model_role": role,
            "model_version": model.version,
            "model_run_id": model.run_id,
            "n_rows": 0,
            "average_precision": None,
            "new_stage": PRODUCTION,
        }
        for role, model in models.items()
    }
    if models:
        holdout = labelled_rows(workspace.read("reference_rows"))
        margins = holdout.select(
            LABEL,
            *(
                predict_margin(holdout, model.trees).alias(role)
                for role, model in models.items()
            )
        ).unpivot(LABEL, list(models), "role", "margin")
        for row in margin_metrics(margins, ["role"]).collect():
            results[row.role].update(
                n_rows=row.n_rows, average_precision=row.average_precision
            )
    if len(models) == len(stages):
        champion = results["champion"]
        challenger = results["challenger"]
        promote_challenger = should_promote(
            challenger["average_precision"], champion["average_precision"]
        )
        (champion if promote_challenger else challenger)["new_stage"] = ARCHIVED

    comparison = records_to_dataframe(
        workspace.spark, results.values(), _COMPARISON_SCHEMA
    )
    registry.log_decisions(
        comparison.withColumn("model_name", lit(model_name)), "shared hold-out"
    )
    return comparison


def _verdicts(versions: DataFrame) -> DataFrame:
    """Return each model's candidate run ID and target stage; the stage is null if undecided."""

    def latest_version(stage: str) -> Column:
        version = struct(
            "model_version", "model_run_id", "has_logged", "average_precision"
        )
        return F.max(when(col("current_stage") == stage, version))

    candidate = latest_version(UNSTAGED)
    champion = latest_version(PRODUCTION)
    verdict = (
        when(candidate.isNotNull() & champion.isNull(), PRODUCTION)
        .when(
            candidate["average_precision"] > champion["average_precision"], PRODUCTION
        )
        .when(candidate["has_logged"] & champion["has_logged"], ARCHIVED)
    )
    return versions.groupBy("model_name").agg(
        candidate["model_run_id"].alias("candidate_run_id"), verdict.alias("verdict")
    )
