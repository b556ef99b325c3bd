"""Training runs, promotion, retraining and the flows that orchestrate them."""

from datetime import date

import pytest
from claimlens.jobs import promotion
from tests.builders import (
    make_precision_metric,
    make_reference_row,
    make_stump,
    version,
)
from tests.by_hand import values
from tests.faults import stopped_at


def get_model_stages(workspace):
    versions_df = workspace.registry.versions()
    return [stage for _, stage in values(versions_df, "model_version", "current_stage")]


def test_staging_records_decisions_and_logs_undecided_models(make_workspace, caplog):
    versions = [version(1, "Production"), version(2, "None")]
    versions_without_metrics = [
        version(3, "Production", "other"),
        version(4, "None", "other"),
    ]
    metrics = [make_precision_metric("run1", 0.2), make_precision_metric("run2", 0.3)]
    workspace = make_workspace(
        {"model_versions": versions + versions_without_metrics, "run_metrics": metrics}
    )
    with stopped_at("registry/versions"):
        promotion.stage_new_versions(workspace)
    assert get_model_stages(workspace) == ["Production", "None", "Production", "None"]
    promotion.stage_new_versions(workspace)
    assert get_model_stages(workspace) == [
        "Archived",
        "Production",
        "Production",
        "None",
    ]
    decisions = values(
        workspace.registry.tables.decisions.read(), "average_precision", "new_stage"
    )
    assert decisions == [(0.2, "Archived"), (0.3, "Production")]
    assert "other is left undecided" in caplog.text


def test_tied_comparison_keeps_champion_and_is_recorded_once(make_workspace):
    tables = {
        "reference_rows": [
            make_reference_row(1),
            make_reference_row(2, vehicle_age=20.0, claim_status=1),
        ],
        "model_versions": [version(1, "Production"), version(2, "None")],
        "model_trees": make_stump(1) + make_stump(2, below=-1.0),
    }
    workspace = make_workspace(tables)
    promotion.compare_champion_challenger(workspace)
    promotion.compare_champion_challenger(workspace)
    decisions = values(
        workspace.registry.tables.decisions.read(), "model_run_id", "new_stage"
    )
    assert decisions == [("run1", "Production"), ("run2", "Archived")]
