"""Audit that every logged prediction came from the expected model version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    lit,
    nullifzero,
    size,
    when,
)

from claimlens.models.registry import PROMOTION_METRIC, should_promote
from claimlens.operators.newest import deduplicate_by_id
from claimlens.workspace import Workspace


def rebuild_serving_periods(workspace: Workspace) -> DataFrame:
    """Replay the promotion rule over the registry, then store and return the serving periods.

    Current stages are ignored, so manual or accidental promotions show up in the audit.
    """
    registry = workspace.registry
    versions = registry.versions().filter(
        col("model_name") == workspace.settings.model_name
    )
    candidates = versions.join(
        registry.logged(PROMOTION_METRIC), "model_run_id", "left"
    ).collect()
    promoted = []
    for version in sorted(
        candidates, key=lambda v: (v.created_at, v.model_version, v.model_run_id)
    ):
        if not promoted or should_promote(
            version.metric_value, promoted[-1].metric_value
        ):
            promoted.append(version)
    end_times = [*(version.created_at for version in promoted[1:]), None]
    periods = (
        {**version.asDict(), "served_from": version.created_at, "served_until": end}
        for version, end in zip(promoted, end_times)
    )
    return registry.tables.terms.publish(registry.tables.terms.frame(*periods))


def audit_serving(workspace: Workspace) -> DataFrame:
    """Count predictions by score date, actual run, expected run and ``verdict``.

    The verdict is ``unregistered``, ``due``, ``superseded`` or ``not_promoted``. All predictions
    not marked ``due`` are stored. The few serving periods are inlined to avoid joining the log.
    """
    sort_cols = ("served_from", "model_version", "model_run_id")
    periods = rebuild_serving_periods(workspace).orderBy(*sort_cols).collect()
    registered_run_ids = [
        row.model_run_id for row in workspace.registry.versions().collect()
    ]
    run_ids = lit([period.model_run_id for period in periods]).cast("array<string>")
    versions = lit([period.model_version for period in periods]).cast("array<bigint>")
    start_times = lit([period.served_from.isoformat() for period in periods]).cast(
        "array<timestamp_ntz>"
    )

    expected_position = size(
        F.filter(start_times, lambda start: start <= col("scored_at"))
    )
    actual_position = nullifzero(array_position(run_ids, col("model_run_id")))
    verdict = (
        when(~col("model_run_id").isin(registered_run_ids), "unregistered")
        .when(actual_position == expected_position, "due")
        .when(actual_position < expected_position, "superseded")
        .otherwise("not_promoted")
    )
    audit_cols = {
        "due_run_id": get(run_ids, expected_position - 1),
        "due_version": get(versions, expected_position - 1),
        "verdict": verdict,
    }
    audited = workspace.scoring_log().withColumns(audit_cols)
    workspace.scoring.undue.publish(
        deduplicate_by_id(audited.filter("verdict != 'due'"), "log_id")
    )
    grouped = audited.groupBy("score_date", "model_run_id", *audit_cols)
    return grouped.agg(count_distinct("log_id").alias("n_predictions")).select(
        "score_date",
        "model_run_id",
        "due_run_id",
        "due_version",
        "n_predictions",
        "verdict",
    )
