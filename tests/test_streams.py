"""Streaming queries with late duplicates, mid-batch failures and restarts."""

import gzip
import math
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from claimlens.sources.scratch import ensure_shared_folder
from claimlens.streaming import applications, arrivals, deliveries, drift, outcomes
from claimlens.streaming.arrivals import read_input_stream
from claimlens.streaming.scoring import score_arrivals
from tests.builders import (
    HEADER,
    application,
    make_csv_line,
    make_drift_tables,
    make_log_entry,
    outcome,
    make_production_model_tables,
    make_champion_challenger_tables,
    write_rows,
)
from tests.by_hand import values
from tests.faults import stopped_at


class FileStreamSource:
    def __init__(self, spark, folder, table):
        folder.mkdir()
        self._folder = folder
        self._table = table
        self._numbers = count()
        self.stream = read_input_stream(spark, str(folder), table)

    def receive(self, *rows):
        staging_path = self._folder / ".arriving"
        write_rows(staging_path, self._table, list(rows))
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")
        return self.stream


@pytest.fixture
def make_inbox(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path / table, table)


@pytest.fixture
def inbox(make_inbox):
    return make_inbox("applications")


def run_with_failure_and_restart(table, start_query):
    """Fail a micro-batch just after it writes ``table``, then restart the query."""
    with stopped_at(table.path, once_written=True):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_each_application_is_scored_or_quarantined_once(make_workspace, inbox):
    workspace = make_workspace(make_production_model_tables())
    invalid_row = application(9, is_esc="1")
    score_arrivals(
        workspace, inbox.receive(application(1), invalid_row, invalid_row)
    ).awaitTermination()
    inbox.receive(application(1), invalid_row, application(2), application(3, day=30))
    run_with_failure_and_restart(
        workspace.streams.scored, lambda: score_arrivals(workspace, inbox.stream)
    )
    assert values(workspace.streams.scored.read(), "application_id") == [1, 2, 3]
    assert values(workspace.streams.quarantine.read(), "application_id") == [9]


def test_backlog_is_processed_in_bounded_batches(
    make_workspace, make_inbox, monkeypatch
):
    monkeypatch.setattr(arrivals, "_BATCH_BYTES_PER_TASK", 1)
    workspace = make_workspace(make_production_model_tables())
    inbox = make_inbox("applications")
    inbox.receive(application(1), application(2))
    inbox.receive(application(1), application(3))
    score_arrivals(workspace, inbox.stream).awaitTermination()
    scored_df = workspace.streams.scored.read()
    assert values(scored_df, "application_id") == [1, 2, 3]
    assert set(values(scored_df, "batch_id")) == {0, 1}


def test_running_stream_switches_to_promoted_model(make_workspace, inbox):
    workspace = make_workspace(make_champion_challenger_tables())
    query = score_arrivals(
        workspace, inbox.receive(application(1)), every="50 milliseconds"
    )
    try:
        query.processAllAvailable()
        make_workspace().registry.promote(workspace.settings.model_name, "run2")
        inbox.receive(application(1), application(2))
        query.processAllAvailable()
    finally:
        query.stop()
    scored_df = workspace.streams.scored.read()
    actual = values(
        scored_df, "application_id", "model_run_id", "predicted_claim_status"
    )
    assert actual == [(1, "run1", 0), (2, "run2", 1)]


def test_late_row_updates_drift_for_its_event_date_once(make_workspace, inbox):
    workspace = make_workspace(make_drift_tables())

    def start_query():
        return drift.follow_feature_drift(workspace, inbox.stream)

    inbox.receive(application(1, day=1), application(2, day=2))
    start_query().awaitTermination()
    inbox.receive(
        application(3, day=30, submitted_at=datetime(2025, 7, 1), segment="new")
    )
    run_with_failure_and_restart(workspace.streams.value_counts, start_query)
    segment_drift_df = workspace.streams.daily_drift.read().filter(
        "feature = 'segment'"
    )
    actual = values(segment_drift_df, "day(batch_day)", "n_current", "drifted")
    assert actual == [(1, 2, True), (2, 1, False)]


def test_retraining_request_is_withdrawn_when_full_day_shows_no_drift(
    make_workspace, inbox
):
    tables = make_drift_tables(3)
    workspace = make_workspace(tables)
    requests_table = workspace.monitoring.retraining_requests

    def start_query():
        return drift.raise_retraining_requests(workspace, inbox.stream)

    inbox.receive(application(1, day=1, vehicle_age=20.0))
    start_query().awaitTermination()
    assert values(requests_table.read(), "day(drift_day)") == [1]
    inbox.receive(*tables["applications"])
    run_with_failure_and_restart(requests_table, start_query)
    assert values(requests_table.read(), "day(drift_day)") == [3]
    assert values(workspace.streams.prediction_drift.read(), "n_scored") == [
        12,
        12,
        12,
        13,
    ]


def test_prediction_rates_count_each_log_entry_once(make_workspace, make_inbox):
    workspace = make_workspace()
    log_source = make_inbox("scoring_log")
    rates_table = workspace.streams.prediction_rates
    log_source.receive(make_log_entry(1), make_log_entry(2, day=2))
    drift.follow_prediction_rate(workspace, log_source.stream).awaitTermination()
    log_source.receive(
        make_log_entry(1), make_log_entry(3, predicted_claim_status=None)
    )
    run_with_failure_and_restart(
        rates_table, lambda: drift.follow_prediction_rate(workspace, log_source.stream)
    )
    actual = values(rates_table.read(), "day(window_start)", "n_rows", "missing_share")
    assert actual == [(1, 2, 0.5), (2, 1, 0.0)]


def test_older_submission_does_not_overwrite_newer_one(make_workspace, inbox):
    workspace = make_workspace()

    def start_query():
        return applications.keep_current_applications(workspace, inbox.stream, None, 2)

    inbox.receive(application(1, 5, policy_id="A"), application(2, policy_id=None))
    start_query().awaitTermination()
    inbox.receive(application(3, 5, policy_id="B"))
    run_with_failure_and_restart(workspace.streams.current_base, start_query)
    inbox.receive(application(4, 4, policy_id="A"), application(5, 6, policy_id="B"))
    start_query().awaitTermination()
    current_df = applications.current_applications(workspace)
    assert values(current_df, "policy_id", "application_id") == [("A", 1), ("B", 5)]
    assert values(workspace.streams.without_policy.read(), "application_id") == [2]


@pytest.mark.parametrize(("one_in", "n_scans"), [(500, 1), (5, 2)])
def test_null_policy_ids_trigger_separate_scan_only_when_frequent(
    make_workspace, inbox, one_in, n_scans
):
    rows = [
        application(n, policy_id=f"P{n}" if n % one_in else None) for n in range(20_000)
    ]
    workspace = make_workspace()
    query = applications.keep_current_applications(workspace, inbox.receive(*rows))
    query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) // len(rows)
        == n_scans
    )
    assert workspace.streams.without_policy.read().count() == len(rows) // one_in


@pytest.mark.parametrize(
    "rare_share", [0.0, 1.0], ids=["written apart", "written together"]
)
def test_rows_with_null_policy_id_are_quarantined_unchanged(
    make_workspace, inbox, monkeypatch, rare_share
):
    monkeypatch.setattr(applications, "_RARE_SHARE", rare_share)
    workspace = make_workspace()
    null_key_row = application(1, policy_id=None, vehicle_age=math.inf)
    keyed_rows = [
        application(3, policy_id="", vehicle_age=math.inf),
        application(4, policy_id="0"),
    ]
    for batch in (
        [null_key_row, null_key_row, application(2, policy_id=None)],
        [],
        [*keyed_rows, *keyed_rows, null_key_row],
    ):
        applications.keep_current_applications(
            workspace, inbox.receive(*batch)
        ).awaitTermination()
    quarantine_df = workspace.streams.without_policy.read()
    actual = values(quarantine_df, "batch_id", "application_id", "vehicle_age")
    assert actual == [(0, 1, math.inf), (0, 1, math.inf), (0, 2, 1.0), (2, 1, math.inf)]
    changes_df = workspace.streams.current_changes.read()
    for stored_df in (changes_df, applications.current_applications(workspace)):
        assert stored_df.columns == quarantine_df.columns
        assert values(stored_df, "policy_id", "vehicle_age") == [("", None), ("0", 1.0)]


def test_current_applications_include_legacy_change_files(make_workspace, inbox):
    workspace = make_workspace()
    legacy_path = Path(
        workspace.streams.root, "current/changes/batch_id=0/part.parquet"
    )
    write_rows(legacy_path, "applications", [application(1), application(2)])
    inbox.receive(application(3, day=2, policy_id="P2"))
    applications.keep_current_applications(workspace, inbox.stream).awaitTermination()
    assert values(applications.current_applications(workspace), "application_id") == [
        1,
        3,
    ]


def test_late_application_is_written_to_late_table_once(make_workspace, inbox):
    workspace = make_workspace()
    late_row = application(2, day=20, submitted_at=datetime(2025, 7, 1))

    def start_query():
        return applications.separate_late_applications(workspace, inbox.stream)

    inbox.receive(application(1), late_row, late_row)
    run_with_failure_and_restart(workspace.streams.delays, start_query)
    inbox.receive(late_row)
    start_query().awaitTermination()
    assert values(workspace.streams.late_applications.read(), "application_id") == [2]
    assert values(
        applications.read_delays_by_day(workspace), "n_applications", "n_late"
    ) == [(2, 1)]


def test_prediction_and_outcome_are_joined_once_regardless_of_arrival_order(
    make_workspace, make_inbox
):
    workspace = make_workspace()
    log_source = make_inbox("scoring_log")
    outcome_source = make_inbox("claim_outcomes")
    join_window_end = datetime(2025, 8, 5, 23)

    def start_query():
        return outcomes.label_predictions(
            workspace, log_source.stream, outcome_source.stream
        )

    log_source.receive(make_log_entry(1, day=6))
    outcome_source.receive(outcome(20, "P2", join_window_end))
    start_query().awaitTermination()
    log_source.receive(make_log_entry(1, day=6), make_log_entry(2, day=6))
    outcome_source.receive(
        outcome(10, "P1", join_window_end), outcome(11, "P1", datetime(2025, 8, 6))
    )
    labelled_table = workspace.streams.labelled_predictions
    run_with_failure_and_restart(labelled_table, start_query)
    assert values(labelled_table.read(), "log_id", "outcome_id") == [(1, 10), (2, 20)]


def test_ingestion_loads_files_once_and_cleans_up_staging(make_workspace, tmp_path):
    workspace = make_workspace()
    folder = tmp_path / "deliveries"
    shared_folder = Path(ensure_shared_folder(workspace.spark))
    staged_before = set(shared_folder.glob("temporary-*"))
    folder.mkdir()
    (folder / "week [1].csv").write_text(
        "\n".join([HEADER, make_csv_line("A"), "cut short"])
    )
    deliveries.start_file_ingestion(workspace, str(folder)).awaitTermination()
    (folder / "b.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, make_csv_line("B")]).encode())
    )
    (folder / "c.CSV").write_text(HEADER)
    load_records = workspace.streams.load_records
    run_with_failure_and_restart(
        load_records, lambda: deliveries.start_file_ingestion(workspace, str(folder))
    )
    assert values(workspace.policies.delivered.read(), "policy_id") == ["A", "B"]
    actual = values(load_records.read(), "file_name", "n_accepted", "n_rejected")
    assert actual == [("b.csv.gz", 1, 0), ("c.CSV", 0, 0), ("week [1].csv", 1, 1)]
    assert set(shared_folder.glob("temporary-*")) == staged_before
