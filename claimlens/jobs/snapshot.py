"""Reference snapshots: holdout policies used as the baseline for drift monitoring."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from claimlens.models.registry import RegisteredModel
from claimlens.operators.cleaning import labelled_rows, normalize_features
from claimlens.operators.sampling import TEST, side, with_split
from claimlens.sources.inputs import table_signature
from claimlens.workspace import Workspace


class ReferenceDataset(NamedTuple):
    """Typed reference rows, with a cache key for their summaries that changes with the data."""

    name: str
    rows: DataFrame


def write_snapshot(
    workspace: Workspace, model: RegisteredModel, holdout: DataFrame
) -> DataFrame:
    """Score the typed ``holdout`` rows and store them under the model's run ID."""
    table = workspace.monitoring.snapshot(model.run_id, model.features)
    return table.publish(model.score(holdout))


def snapshot_production(workspace: Workspace) -> DataFrame:
    """Rebuild the production model's snapshot from the test split of the policy history."""
    model = workspace.production_model()
    settings = workspace.settings
    split = with_split(
        labelled_rows(workspace.policy_book()), settings.test_share, settings.seed
    )
    return write_snapshot(workspace, model, side(split, TEST))


def load_reference(workspace: Workspace, model: RegisteredModel) -> DataFrame:
    """Return the run's snapshot, or the input reference rows for an externally trained model."""
    snapshot = workspace.monitoring.snapshot(model.run_id, model.features)
    return (
        snapshot.read()
        if snapshot.exists()
        else normalize_features(workspace.read("reference_rows"))
    )


def score_reference(workspace: Workspace, model: RegisteredModel) -> DataFrame:
    """Rescore the reference data with ``model`` so that predictions are comparable."""
    return model.score(load_reference(workspace, model))


def load_serving_reference(workspace: Workspace) -> ReferenceDataset:
    """Return the production model's reference dataset, for jobs that only compare features."""
    if workspace.monitoring.has_snapshots():
        model = workspace.production_model()
        snapshot = workspace.monitoring.snapshot(model.run_id, model.features)
        if snapshot.exists():
            return ReferenceDataset(
                f"{model.run_id}-{snapshot.last_write()}", snapshot.read()
            )
    reference = normalize_features(workspace.read("reference_rows"))
    signature = table_signature(workspace.spark, workspace.input_dir, "reference_rows")
    return ReferenceDataset(f"input-{signature}", reference)
