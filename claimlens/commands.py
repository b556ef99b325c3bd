"""CLI subcommands.

Each function is a command: its docstring is the help text, and its parameters after the
workspace map to the arguments of the same name in ``cli``. A returned DataFrame is previewed.
"""

import inspect
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from claimlens.errors import OutputError, SettingsError
from claimlens.functions.days import DayRange
from claimlens.jobs import ingest as ingestion
from claimlens.jobs import (
    lifecycle,
    monitoring,
    promotion,
    retraining,
    scoring,
    training,
)
from claimlens.jobs.audit import audit_serving
from claimlens.jobs.reserving import unreported_claims
from claimlens.jobs.snapshot import snapshot_production
from claimlens.jobs.training_data import monthly_training_set
from claimlens.plans.catalogue import all_queries
from claimlens.sources import database
from claimlens.sources.csv_files import read_csv_lines
from claimlens.streaming import applications, deliveries, drift, outcomes
from claimlens.streaming.arrivals import read_input_stream
from claimlens.streaming.scoring import score_arrivals
from claimlens.workspace import Workspace

# Maps each stream name to its start function and input tables, one table per inbox.
STREAMS = {
    "scoring": (score_arrivals, ["applications"]),
    "feature-drift": (drift.follow_feature_drift, ["applications"]),
    "retraining-requests": (drift.raise_retraining_requests, ["applications"]),
    "prediction-rate": (drift.follow_prediction_rate, ["scoring_log"]),
    "current-applications": (applications.keep_current_applications, ["applications"]),
    "late-applications": (applications.separate_late_applications, ["applications"]),
    "outcomes": (outcomes.label_predictions, ["scoring_log", "claim_outcomes"]),
}


def check_headers(workspace: Workspace, folder: str) -> DataFrame:
    """Validate the header of each delivered CSV file against the policy columns."""
    return ingestion.validate_delivery_headers(
        workspace, read_csv_lines(workspace.spark, folder)
    )


def ingest(workspace: Workspace, folder: str) -> DataFrame:
    """Load delivered CSV files into the typed table and quarantine invalid lines."""
    return ingestion.ingest_deliveries(
        workspace, read_csv_lines(workspace.spark, folder)
    )


def merge(workspace: Workspace, folder: str) -> DataFrame:
    """Upsert delivered CSV files into the policy history used for training."""
    merged = ingestion.merge_deliveries(
        workspace, read_csv_lines(workspace.spark, folder)
    )
    return merged.groupBy("change_kind").count()


def freeze_codes(workspace: Workspace) -> DataFrame:
    """Store the dictionary of category codes for the full policy history."""
    return ingestion.store_category_codes(workspace).groupBy("feature").count()


def train(workspace: Workspace, as_of: date | None) -> DataFrame:
    """Tune, fit, evaluate and register a model, and promote it if it is the best so far."""
    run = training.train(workspace, as_of and monthly_training_set(workspace, as_of))
    return workspace.registry.tables.runs.read([run.model.run_id])


def stage(workspace: Workspace) -> DataFrame:
    """Promote or archive each model's latest unstaged version based on its logged metric."""
    return promotion.stage_new_versions(workspace).filter("old_stage != new_stage")


def contest(workspace: Workspace) -> DataFrame:
    """Evaluate the production model and its challenger on the same holdout set."""
    return promotion.compare_champion_challenger(workspace)


def promote(workspace: Workspace, run_id: str) -> DataFrame:
    """Manually promote a registered run to production, for example to roll back."""
    workspace.registry.promote(workspace.settings.model_name, run_id)
    return workspace.registry.versions().filter(col("model_run_id") == run_id)


def snapshot(workspace: Workspace) -> DataFrame:
    """Rebuild the production model's reference snapshot."""
    return snapshot_production(workspace)


def score(workspace: Workspace, run_date: date, last: date | None) -> DataFrame:
    """Score the previous day's applications for the run date, or for each date up to --last."""
    return scoring.score_nights(workspace, DayRange(run_date, last or run_date))


def score_sample(workspace: Workspace, run_date: date) -> DataFrame:
    """Score a deterministic sample of the policy history."""
    return scoring.score_sample(workspace, run_date)


def explain(workspace: Workspace, first: date | None, last: date | None) -> DataFrame:
    """Store the feature contributions to each application's predicted risk."""
    return scoring.explain_predictions(workspace, DayRange(first, last))


def audit(workspace: Workspace) -> DataFrame:
    """Find predictions that were not made by the expected model version."""
    return audit_serving(workspace).filter("verdict != 'due'").orderBy("score_date")


def reserve(workspace: Workspace, run_date: date) -> DataFrame:
    """Estimate unreported claims from the data available before the run date."""
    return unreported_claims(workspace, run_date).orderBy("cohort_week")


def catch_up(workspace: Workspace, first: date | None, last: date | None) -> DataFrame:
    """Score the applications missed by earlier nightly runs."""
    return scoring.catch_up(workspace, DayRange(first, last)).groupBy("origin").count()


def rescore(workspace: Workspace) -> DataFrame:
    """Rescore all logged applications with the production model."""
    return scoring.rescore(workspace)


def monitor(
    workspace: Workspace, first: date | None, last: date | None, sampled: bool
) -> DataFrame:
    """Compute daily drift up to the first day that triggers retraining, and create the request."""
    return monitoring.backfill(workspace, DayRange(first, last), sampled).orderBy(
        "metric_ts"
    )


def report(workspace: Workspace, first: date | None, last: date | None) -> DataFrame:
    """Store daily drift metrics for every column, and show the columns that drifted."""
    return monitoring.write_report(workspace, DayRange(first, last)).filter("drifted")


def estimate_drift(
    workspace: Workspace, first: date | None, last: date | None
) -> DataFrame:
    """Show drifted numeric features, estimated from a compact stored reference summary."""
    return monitoring.estimate_numeric_drift(workspace, DayRange(first, last)).filter(
        "drifted"
    )


def update_history(
    workspace: Workspace, first: date | None, last: date | None
) -> DataFrame:
    """Compute daily drift metrics and merge them into the drift history."""
    return monitoring.update_history(workspace, DayRange(first, last)).orderBy(
        desc("metric_ts")
    )


def export_history(workspace: Workspace, jdbc_url: str) -> DataFrame:
    """Overwrite the dashboard database's drift_metrics table with the drift history."""
    if not workspace.monitoring.history.exists():
        raise OutputError(
            "there are no drift metrics to export; run update-history first"
        )
    return database.export_metrics(workspace.monitoring.history.read(), jdbc_url)


def retrain(workspace: Workspace) -> DataFrame:
    """Train once for every open retraining request."""
    return retraining.serve_requests(workspace)


def cycle(workspace: Workspace, run_date: date) -> DataFrame:
    """Train, score and monitor in order, skipping steps already completed for this run date."""
    return lifecycle.run_cycle(workspace, f"cycle of {run_date}").orderBy("metric_ts")


def backfill(workspace: Workspace, first: date | None, last: date | None) -> DataFrame:
    """Backfill monthly training, nightly scoring, monitoring and retraining."""
    return lifecycle.backfill_lifecycle(workspace, DayRange(first, last)).orderBy(
        "score_date"
    )


def stream(
    workspace: Workspace, stream_name: str, inboxes: list[str], every: str | None
) -> None:
    """Run a streaming query over folders of incoming Parquet files."""
    start_stream, tables = STREAMS[stream_name]
    if len(inboxes) != len(tables):
        raise SettingsError(
            f"{stream_name} needs one inbox for each of: {', '.join(tables)}"
        )
    inputs = (
        read_input_stream(workspace.spark, *source) for source in zip(inboxes, tables)
    )
    start_stream(workspace, *inputs, every).awaitTermination()


def stream_deliveries(workspace: Workspace, folder: str, every: str | None) -> None:
    """Stream delivered CSV files from a folder, ingesting each exactly once."""
    deliveries.start_file_ingestion(workspace, folder, every).awaitTermination()


def query(workspace: Workspace, query_name: str) -> DataFrame:
    """Run a named query with its default parameters and store the result in the output folder."""
    query_fn = all_queries()[query_name]
    accepts_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    kwargs = {"output_dir": workspace.output_dir} if accepts_output_dir else {}
    result = query_fn(workspace.spark, workspace.input_dir, **kwargs)
    return workspace.query_result(query_name, dict(result.dtypes)).publish(result)


COMMANDS = (
    check_headers,
    ingest,
    merge,
    freeze_codes,
    train,
    stage,
    contest,
    promote,
    snapshot,
    score,
    score_sample,
    explain,
    audit,
    reserve,
    catch_up,
    rescore,
    monitor,
    report,
    estimate_drift,
    update_history,
    export_history,
    retrain,
    cycle,
    backfill,
    stream,
    stream_deliveries,
    query,
)
