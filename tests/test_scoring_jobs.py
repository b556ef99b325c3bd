"""Tests for scoring jobs: date handling, outputs, reruns and failures."""

import csv
from datetime import date
from pathlib import Path

import pytest
from claimlens.jobs.snapshot import snapshot_production
from claimlens.plans.registry import prediction_lineage
from claimlens.plans.scoring import scoring_completeness_check
from claimlens.schema import PREDICTION
from tests.builders import (
    application,
    make_log_entry,
    make_policy,
    make_champion_challenger_tables,
    version,
)
from tests.by_hand import values

JULY_2 = date(2025, 7, 2)
JULY_3 = date(2025, 7, 3)


def read_output_csv(table, output_name):
    files = Path(table.path, f"output_name={output_name}").glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def promote_second_model(workspace):
    workspace.registry.promote(workspace.settings.model_name, "run2")


@pytest.mark.parametrize("job", [snapshot_production])
def test_rerun_overwrites_only_its_own_model_run(make_workspace, job):
    tables = {"applications": [application(1)], "scoring_log": [make_log_entry(1)]}
    workspace = make_workspace(
        {
            **tables,
            "policy_book": [make_policy("A")],
            **make_champion_challenger_tables(),
        }
    )
    first_run_df = job(workspace)
    promote_second_model(workspace)
    job(workspace)
    assert values(job(workspace), "model_run_id", PREDICTION) == [("run2", 1)]
    assert values(first_run_df, "model_run_id", PREDICTION) == [("run1", 0)]
