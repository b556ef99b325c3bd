"""Definitions of all tables that the jobs write under an output directory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from claimlens.schema import (
    INPUT_TABLES,
    LABEL,
    PREDICTION,
    TYPED_POLICY,
    Schema,
    typed_features,
)
from claimlens.sources import folders
from claimlens.sources.tables import (
    AppendTable,
    CsvTable,
    PartitionedTable,
    VersionedTable,
)

_APPLICATION_SCHEMA = INPUT_TABLES["applications"]
_REJECTED_APPLICATION_SCHEMA = {
    **_APPLICATION_SCHEMA,
    "bad_column": "string",
    "score_date": "date",
}
_BATCH_FIELDS = {"batch_id": "bigint"}
_LINE_FIELDS = {"file_name": "string", "line_no": "bigint"}
_LINEAGE_FIELDS = {PREDICTION: "int", "model_run_id": "string"}
_SCORED_FIELDS = {
    "application_id": "bigint",
    "policy_id": "string",
    "score_date": "date",
}
_VALUE_COUNT_FIELDS = {
    "feature": "string",
    "number": "double",
    "category": "string",
    "n": "bigint",
}
_DRIFT_RESULT_FIELDS = {"distance": "double", "drifted": "boolean"}

ACCEPTED, REJECTED = "accepted", "rejected"

TREE_SETTINGS: Schema = {
    "n_rounds": "int",
    "learning_rate": "double",
    "row_share": "double",
    "max_depth": "int",
    "feature_share": "double",
    "min_leaf_weight": "int",
}


@dataclass(frozen=True)
class StorageLocation:
    """A root directory for tables, with a mapping from logical to stored column names."""

    spark: SparkSession
    root: str
    stored_names: Mapping[str, str]


class _TableGroup:
    def __init__(self, location: StorageLocation):
        self.spark = location.spark
        self.root = location.root
        self._stored_names = location.stored_names

    def _table[Table](self, table_cls: type[Table], name: str, *args: object) -> Table:
        return table_cls(
            self.spark, f"{self.root}/{name}", *args, stored_names=self._stored_names
        )

    def _versioned(self, name: str, schema: Schema) -> VersionedTable:
        return self._table(VersionedTable, name, schema)

    def _appended(self, name: str, schema: Schema) -> AppendTable:
        return self._table(AppendTable, name, schema)

    def _partitioned(
        self, name: str, schema: Schema, *partition_cols: str
    ) -> PartitionedTable:
        return self._table(PartitionedTable, name, schema, partition_cols)

    def _dated_csv(self, name: str, schema: Schema) -> CsvTable:
        return self._table(
            CsvTable, name, {**schema, "output_name": "string"}, ("output_name",)
        )


class PolicyTables(_TableGroup):
    """Tables for ingested deliveries, merged policy history and derived training data."""

    def __init__(self, location: StorageLocation, policy_schema: Schema):
        super().__init__(location)
        training_fields = {
            "policy_id": "string",
            "origin": "string",
            **typed_features(policy_schema),
            LABEL: "int",
        }
        source_line_type = (
            "struct<delivered_at:timestamp_ntz,file_name:string,line_no:bigint>"
        )
        rejection_fields = {
            "reason": "string",
            "column_name": "string",
            "line_text": "string",
        }
        self.history = self._versioned(
            "history",
            {**policy_schema, "change_kind": "string", "source_line": source_line_type},
        )
        self.quarantine = self._versioned(
            "quarantine", {**policy_schema, "bad_column": "string"}
        )
        # Accepted and rejected lines share one write; each partition is also exposed as a table.
        accepted_fields = {**_LINE_FIELDS, **TYPED_POLICY}
        rejected_fields = {**_LINE_FIELDS, **rejection_fields}
        partition_fields = {"outcome": "string", "file_key": "string"}
        self.lines = self._partitioned(
            "lines",
            accepted_fields | rejected_fields | partition_fields,
            *partition_fields,
        )
        self.delivered, self.rejected_lines = (
            self._partitioned(
                f"lines/outcome={outcome}", schema | {"file_key": "string"}, "file_key"
            )
            for outcome, schema in (
                (ACCEPTED, accepted_fields),
                (REJECTED, rejected_fields),
            )
        )
        self.category_codes = self._versioned(
            "category_codes",
            {
                "feature": "string",
                "category": "string",
                "code": "int",
                "n_rows": "bigint",
            },
        )
        self.training_sets = self._partitioned(
            "training_sets", {**training_fields, "cutoff": "date"}, "cutoff"
        )


class RegistryTables(_TableGroup):
    """Tables for models, model versions and training run metadata."""

    def __init__(self, location: StorageLocation):
        super().__init__(location)
        version_fields = {
            "model_name": "string",
            "model_version": "bigint",
            "model_run_id": "string",
        }
        self.versions = self._versioned("versions", INPUT_TABLES["model_versions"])
        self.trees = self._partitioned("trees", INPUT_TABLES["model_trees"], "model_id")
        self.inputs = self._partitioned(
            "inputs",
            {
                "model_id": "string",
                "position": "int",
                "feature": "string",
                "role": "string",
                "categories": "array<string>",
            },
            "model_id",
        )
        self.metrics = self._versioned(
            "metrics", {**INPUT_TABLES["run_metrics"], "n_rows": "bigint"}
        )
        self.settings = self._partitioned(
            "settings",
            {"model_run_id": "string", **TREE_SETTINGS, "mean_ap": "double"},
            "model_run_id",
        )
        self.runs = self._partitioned(
            "runs",
            {
                **version_fields,
                "n_train": "bigint",
                "n_test": "bigint",
                "champion_ap": "double",
                "challenger_ap": "double",
                "new_stage": "string",
            },
            "model_run_id",
        )
        self.terms = self._versioned(
            "terms",
            {
                **version_fields,
                **dict.fromkeys(("served_from", "served_until"), "timestamp_ntz"),
            },
        )
        self.decisions = self._appended(
            "decisions",
            {
                "decision_id": "string",
                **version_fields,
                "basis": "string",
                "average_precision": "double",
                "new_stage": "string",
                "decided_at": "timestamp_ntz",
            },
        )


class ScoringTables(_TableGroup):
    """Tables for batch predictions and applications that could not be scored."""

    def __init__(self, location: StorageLocation, get_schema: Callable[[str], Schema]):
        super().__init__(location)
        key_fields = {"application_id": "bigint", "score_date": "date"}
        application_schema = get_schema("applications")
        policy_schema = get_schema("policy_book")
        rejected_schema = {
            **application_schema,
            "bad_column": "string",
            "score_date": "date",
        }
        scored_schema = {
            **_SCORED_FIELDS,
            **typed_features(application_schema),
            "probability": "double",
            **_LINEAGE_FIELDS,
        }
        self.log = self._partitioned(
            "log", {**scored_schema, "scored_at": "timestamp_ntz"}, "score_date"
        )
        self.nightly = self._dated_csv("nightly", scored_schema)
        self.quarantine = self._partitioned("quarantine", rejected_schema, "score_date")
        self.sampled = self._dated_csv(
            "sampled",
            {"policy_id": "string", **typed_features(policy_schema), **_LINEAGE_FIELDS},
        )
        self.caught_up = self._appended(
            "caught_up", {**key_fields, **_LINEAGE_FIELDS, "origin": "string"}
        )
        self.catch_up_quarantine = self._appended(
            "catch_up_quarantine", rejected_schema
        )
        self.contributions = self._partitioned(
            "contributions",
            {
                **key_fields,
                "model_run_id": "string",
                "margin": "double",
                "base_margin": "double",
                "contributions": "map<string,double>",
            },
            "score_date",
        )
        self.undue = self._versioned(
            "undue",
            {
                **INPUT_TABLES["scoring_log"],
                "due_run_id": "string",
                "due_version": "bigint",
                "verdict": "string",
            },
        )
        self.rescored = self._partitioned(
            "rescored",
            {
                **key_fields,
                "old_run_id": "string",
                "old_prediction": "int",
                **_LINEAGE_FIELDS,
            },
            "model_run_id",
            "score_date",
        )


class MonitoringTables(_TableGroup):
    """Tables for drift metrics and the retraining requests they trigger."""

    def __init__(self, location: StorageLocation):
        super().__init__(location)
        metric_fields = INPUT_TABLES["drift_log"]
        report_key_fields = {"batch_day": "date", "column_name": "string"}
        count_fields = dict.fromkeys(
            ("n_rows", "n_scored", "n_predicted_claims"), "bigint"
        )
        daily_schema = {**metric_fields, **count_fields, "retrain": "boolean"}
        self.metrics = self._versioned("metrics", daily_schema)
        self.history = self._versioned(
            "history",
            {**metric_fields, "model_run_id": "string", "unfinished_run": "string"},
        )
        self.report = self._partitioned(
            "report",
            {
                **report_key_fields,
                "n_distinct": "bigint",
                "method": "string",
                **_DRIFT_RESULT_FIELDS,
            },
            "batch_day",
        )
        self.retraining_requests = self._versioned(
            "retraining_requests", {"drift_day": "date", "prediction_drift": "double"}
        )
        self.finished_flows = self._appended(
            "finished_flows", {"cycle": "string", "flow": "string"}
        )
        self.lifecycle = self._appended(
            "lifecycle",
            {**daily_schema, "model_run_id": "string", "model_version": "bigint"},
        )

    def snapshot(self, run_id: str, feature_schema: Schema) -> VersionedTable:
        """Return the table for a run's holdout set, using that run's ``feature_schema``."""
        schema = {
            "policy_id": "string",
            **feature_schema,
            LABEL: "int",
            **_LINEAGE_FIELDS,
        }
        return self._of_run("snapshots", run_id, schema)

    def has_snapshots(self) -> bool:
        """Return whether any run has written a snapshot to this location."""
        return folders.exists(self.spark, f"{self.root}/snapshots")

    def reference_counts(self, reference_name: str) -> VersionedTable:
        """Return the table of exact value counts for a reference dataset."""
        return self._of_run("reference_counts", reference_name, _VALUE_COUNT_FIELDS)

    def reference_summary(self, reference_name: str) -> VersionedTable:
        """Return the table of histograms for a reference dataset."""
        scaling_fields = {"feature": "string", "centre": "double", "spread": "double"}
        return self._of_run(
            "summaries",
            reference_name,
            {**scaling_fields, "number": "double", "n": "bigint"},
        )

    def _of_run(self, name: str, run_id: str, schema: Schema) -> VersionedTable:
        return self._versioned(f"{name}/{quote(run_id, safe='')}", schema)


class StreamTables(_TableGroup):
    """Streaming output tables. A replayed batch overwrites its own ``batch_id`` partitions."""

    def __init__(self, location: StorageLocation):
        super().__init__(location)
        day_field = {"batch_day": "date"}
        week_field = {"week": "date"}
        prediction_fields = {
            "policy_id": "string",
            "model_run_id": "string",
            PREDICTION: "int",
        }
        delay_fields = {"delay_seconds": "bigint", **week_field}

        self.scored = self._batched(
            "scored",
            {**_SCORED_FIELDS, "probability": "double", **_LINEAGE_FIELDS},
            "score_date",
        )
        self.quarantine = self._batched(
            "quarantine", {**_REJECTED_APPLICATION_SCHEMA, **week_field}, "week"
        )

        self.value_counts = self._batched(
            "value_counts", {**day_field, **_VALUE_COUNT_FIELDS}, "batch_day"
        )
        self.daily_drift = self._partitioned(
            "daily_drift",
            {
                **day_field,
                "feature": "string",
                "n_current": "bigint",
                **_DRIFT_RESULT_FIELDS,
            },
            "batch_day",
        )
        self.prediction_drift = self._versioned(
            "prediction_drift",
            {
                "batch_day": "date",
                "n_scored": "bigint",
                "n_predicted_claims": "bigint",
                "prediction_drift": "double",
                "retrain": "boolean",
            },
        )

        self.seen_log_entries = self._batched(
            "seen_log_entries",
            {"log_id": "bigint", PREDICTION: "int", "day": "date"},
            "day",
        )
        self.prediction_rates = self._versioned(
            "prediction_rates",
            {
                "window_start": "timestamp_ntz",
                **dict.fromkeys(
                    ("n_rows", "n_missing", "n_predicted_claims"), "bigint"
                ),
                **dict.fromkeys(("missing_share", "predicted_rate"), "double"),
                **_BATCH_FIELDS,
            },
        )

        self.seen_applications = self._batched(
            "seen_applications",
            {"application_id": "bigint", "submitted_day": "date", **delay_fields},
            "week",
        )
        self.late_applications = self._batched(
            "late_applications", {**_APPLICATION_SCHEMA, **delay_fields}, "week"
        )
        self.delays = self._versioned(
            "delays",
            {
                **_BATCH_FIELDS,
                "submitted_day": "date",
                **dict.fromkeys(("n_applications", "n_late", "n_early"), "bigint"),
                "max_delay_seconds": "bigint",
            },
        )

        self.current_base = self._versioned(
            "current/base", {**_APPLICATION_SCHEMA, **_BATCH_FIELDS}
        )
        # Changes and quarantined rows can share one write; each partition is also its own table.
        self.current_batches = self._batched(
            "current/batches",
            {**_APPLICATION_SCHEMA, "has_policy": "boolean"},
            "has_policy",
        )
        self.current_changes = self._batched(
            "current/batches/has_policy=true", _APPLICATION_SCHEMA
        )
        self.without_policy = self._batched(
            "current/batches/has_policy=false", _APPLICATION_SCHEMA
        )
        # Legacy table: no longer written, but holds changes from streams started on older versions.
        self.earlier_changes = self._batched("current/changes", _APPLICATION_SCHEMA)

        self.seen_predictions = self._batched(
            "seen_predictions",
            {
                "log_id": "bigint",
                **prediction_fields,
                "scored_at": "timestamp_ntz",
                **week_field,
            },
            "week",
        )
        self.seen_outcomes = self._batched(
            "seen_outcomes", {**INPUT_TABLES["claim_outcomes"], **week_field}, "week"
        )
        self.labelled_predictions = self._batched(
            "labelled_predictions",
            {
                "log_id": "bigint",
                "outcome_id": "bigint",
                **prediction_fields,
                LABEL: "int",
                "correct": "boolean",
            },
        )

        self.load_records = self._batched(
            "load_records",
            {
                "file_name": "string",
                **dict.fromkeys(
                    ("n_accepted", "n_rejected", "n_policies", "n_claims"), "bigint"
                ),
            },
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _batched(
        self, name: str, schema: Schema, *partition_cols: str
    ) -> PartitionedTable:
        return self._partitioned(
            name, {**schema, **_BATCH_FIELDS}, *partition_cols, "batch_id"
        )
