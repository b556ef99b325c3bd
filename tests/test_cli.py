"""Tests for the CLI and settings file loading."""

import pytest

from claimlens.cli import main
from claimlens.commands import COMMANDS
from claimlens.errors import SettingsError
from claimlens.schema import POLICY_COLUMNS
from claimlens.settings import Settings, TreeSettings
from tests.builders import (
    HEADER,
    make_drift_tables,
    make_learnable_policies,
    make_log_entry,
    write_rows,
)
from tests.by_hand import values


@pytest.fixture
def run(spark, tmp_path):
    dir_args = [
        "--input",
        str(tmp_path / "input"),
        "--output",
        str(tmp_path / "output"),
    ]
    return lambda *arguments: main([*map(str, arguments), *dir_args])


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("tune = false\nsample_size = 7\n[trees]\nn_rounds = 2\n")
    return path


def test_end_to_end_from_csv_to_retraining_request(
    run, settings_file, make_workspace, tmp_path
):
    workspace = make_workspace({"applications": make_drift_tables(2)["applications"]})
    rows = ([row[name] for name in POLICY_COLUMNS] for row in make_learnable_policies())
    lines = (
        ",".join("NA" if value is None else str(value) for value in row) for row in rows
    )
    (tmp_path / "policies.csv").write_text("\n".join([HEADER, *lines]))

    assert run("merge", tmp_path / "policies.csv") == 0
    assert run("train", "--quick", "--settings", settings_file) == 0
    assert run("score-sample", "--settings", settings_file, "--sample-size", 5) == 0
    assert run("score", "--run-date", "2025-07-02", "--last", "2025-07-03") == 0
    assert run("monitor", "--sampled") == 0

    assert workspace.scoring.sampled.read().count() == 5
    assert set(values(workspace.scoring.nightly.read(), "day(score_date)")) == {1, 2}
    assert values(
        workspace.monitoring.retraining_requests.read(), "day(drift_day)"
    ) == [2]


def test_stream_and_query_commands_write_results(run, make_workspace, tmp_path):
    write_rows(tmp_path / "inbox" / "first.parquet", "scoring_log", [make_log_entry(1)])
    workspace = make_workspace({"scoring_log": [make_log_entry(1)]})
    assert run("stream", "prediction-rate", tmp_path / "inbox") == 0
    assert run("query", "latest_prediction_per_policy") == 0
    assert values(workspace.streams.prediction_rates.read(), "n_rows") == [1]
    result = workspace.query_result(
        "latest_prediction_per_policy", {"policy_id": "string"}
    )
    assert values(result.read(), "policy_id") == ["P1"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["snapshot"], "no version in stage Production"),
        (["promote", "unknown"], "no version from run unknown"),
        (["train", "--test-share", "1.5"], "test_share"),
        (["train"], "policy_book.parquet"),
        (["stream", "outcomes", "one folder"], "one inbox for each"),
        (["export-history", "jdbc:example:dashboard"], "no drift metrics"),
    ],
)
def test_failed_command_logs_readable_error(run, caplog, arguments, complaint):
    assert run(*arguments) == 1 and complaint in caplog.text


def test_every_command_has_help_text(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_settings_file_overrides_only_specified_keys(settings_file):
    tree_settings = TreeSettings(n_rounds=2)
    assert Settings.from_file(settings_file) == Settings(
        tune=False, sample_size=7, trees=tree_settings
    )
    settings_file.write_text("sed = 1")
    with pytest.raises(SettingsError, match="'sed'"):
        Settings.from_file(settings_file)
