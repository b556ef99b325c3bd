"""Model registry for versions, stages, stored trees and logged metrics."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cache, lru_cache, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat_ws, desc, lit, md5, nanvl, replace, when

from claimlens.errors import ModelNotFoundError, SchemaError
from claimlens.functions.days import utc_now
from claimlens.models.scoring import with_predictions
from claimlens.models.trees import TreeModel
from claimlens.operators.newest import get_latest_per_key
from claimlens.schema import TYPE_BY_ROLE, TYPED_FEATURES, Schema, typed_features
from claimlens.settings import TreeSettings
from claimlens.sources.inputs import read_table_or_empty
from claimlens.sources.outputs import RegistryTables

log = logging.getLogger(__name__)

PRODUCTION = "Production"
ARCHIVED = "Archived"
UNSTAGED = "None"
PROMOTION_METRIC = "test_aucpr"

_URI_PREFIX = "models:/"
_MODEL_CACHE_SIZE = 4


def model_id() -> Column:
    """Extract the model id, which keys a version's stored trees, from ``source_uri``."""
    return replace("source_uri", lit(_URI_PREFIX), lit(""))


def should_promote(challenger: float | None, champion: float | None) -> bool:
    """Return whether the challenger scores strictly higher; False if either score is missing."""
    return challenger is not None and champion is not None and challenger > champion


@dataclass(frozen=True)
class RegisteredModel:
    """A registered model version and its loaded trees."""

    run_id: str
    version: int
    trees: TreeModel

    @property
    def features(self) -> Schema:
        """The training feature schema, defaulting to the built-in one if none was recorded."""
        return {
            spec.feature: TYPE_BY_ROLE[spec.role] for spec in self.trees.inputs
        } or TYPED_FEATURES

    def score(self, df: DataFrame) -> DataFrame:
        """Add the margin, probability, prediction and ``model_run_id`` columns."""
        if mismatched := dict(
            self.features.items() - typed_features(dict(df.dtypes)).items()
        ):
            names = ", ".join(sorted(mismatched))
            raise SchemaError(
                f"features of run {self.run_id} are absent or changed role: {names}"
            )
        return with_predictions(df, self.trees).withColumn(
            "model_run_id", lit(self.run_id)
        )


class Registry:
    """A model registry in an output directory, optionally extending one in an input directory.

    Inherited tables are read-only. Each stage transition publishes the whole versions table
    atomically, so a promotion and the archiving of the previous version become visible together.
    """

    def __init__(self, tables: RegistryTables, inherited_dir: str | None = None):
        self.tables = tables
        self._inherited = cache(
            partial(read_table_or_empty, tables.spark, inherited_dir)
        )
        self._load_remembered = lru_cache(_MODEL_CACHE_SIZE)(self.load_model)

    def versions(self) -> DataFrame:
        """Return all versions, each with its ``model_id``."""
        table = self.tables.versions
        versions_df = (
            table.read() if table.exists() else self._inherited("model_versions")
        )
        return versions_df.withColumn("model_id", model_id())

    def trees(self) -> DataFrame:
        """Return the trees of all stored models."""
        return self._inherited("model_trees").unionByName(self.tables.trees.read())

    def logged(self, metric_name: str) -> DataFrame:
        """Return each run's latest ``metric_value`` for ``metric_name``, converting NaN to null."""
        metrics_df = self._inherited("run_metrics").unionByName(
            self.tables.metrics.read().drop("n_rows")
        )
        metrics_df = metrics_df.filter(col("metric_name") == metric_name).withColumn(
            "metric_value", nanvl("metric_value", lit(None).cast("double"))
        )
        latest_df = get_latest_per_key(
            metrics_df, ["model_run_id"], ["logged_at", "metric_value"]
        )
        return latest_df.select("model_run_id", "metric_value")

    def highest(self, name: str, stage: str | None = None) -> Row | None:
        """Return the latest version of ``name``, optionally filtered by ``stage``."""
        versions_df = self.versions().filter(col("model_name") == name)
        if stage is not None:
            versions_df = versions_df.filter(col("current_stage") == stage)
        return versions_df.orderBy(desc("model_version"), desc("model_run_id")).first()

    def has_run(self, run_id: str) -> bool:
        """Return whether a training run has a registered model version."""
        return not self.versions().filter(col("model_run_id") == run_id).isEmpty()

    def production(self, name: str) -> RegisteredModel:
        """Load the Production version of ``name``."""
        return self._load_highest(name, PRODUCTION)

    def challenger(self, name: str) -> RegisteredModel:
        """Load the latest unstaged version of ``name``."""
        return self._load_highest(name, UNSTAGED)

    def load_version(self, version: Row) -> RegisteredModel:
        """Load the model for a ``versions`` row; cached because registered models are immutable."""
        trees = self._load_remembered(version.model_id)
        return RegisteredModel(version.model_run_id, version.model_version, trees)

    def load_model(self, stored_id: str) -> TreeModel:
        """Load a model directly from storage, bypassing the model cache."""
        if self.tables.trees.has(stored_id):
            tables = (self.tables.trees, self.tables.inputs)
            return TreeModel.from_rows(
                *(table.read([stored_id]).collect() for table in tables)
            )
        tree_rows = (
            self._inherited("model_trees")
            .filter(col("model_id") == stored_id)
            .collect()
        )
        if not tree_rows:
            raise ModelNotFoundError(f"model {stored_id} has no stored trees")
        return TreeModel.from_rows(tree_rows)

    def save_model(self, run_id: str, model: TreeModel) -> str:
        """Save a run's model with its features, roles and categories; return its model id."""
        stored_id = f"m-{run_id}"
        inputs_table = self.tables.inputs
        trees_table = self.tables.trees
        inputs_table.replace(
            inputs_table.frame(*model.input_records(stored_id)).coalesce(1)
        )
        trees_table.replace(
            trees_table.frame(*model.tree_records(stored_id)).coalesce(1)
        )
        return stored_id

    def log_settings(
        self, run_id: str, params: TreeSettings, mean_ap: float | None
    ) -> None:
        """Log a run's selected hyperparameters and their cross-validation score."""
        table = self.tables.settings
        table.replace(
            table.frame({"model_run_id": run_id, **asdict(params), "mean_ap": mean_ap})
        )

    def log_metrics(self, df: DataFrame) -> DataFrame:
        """Upsert metrics by run id and metric name, and return the upserted rows as stored."""
        table, now = self.tables.metrics, utc_now()
        combined_df = table.read().union(
            df.withColumn("logged_at", now).select(*table.schema)
        )
        is_new = col("logged_at") == now
        stored_df = table.publish(
            get_latest_per_key(combined_df, ["model_run_id", "metric_name"], [is_new])
        )
        return stored_df.filter(is_new)

    def log_decisions(self, df: DataFrame, basis: str) -> None:
        """Append stage decisions with their ``basis``, skipping any that are already logged."""
        decisions_df = df.withColumns({"basis": lit(basis), "decided_at": utc_now()})
        decision_id = md5(concat_ws("|", "model_run_id", "basis", "new_stage"))
        self.tables.decisions.append_new(
            decisions_df.withColumn("decision_id", decision_id), "decision_id"
        )

    def next_version(self, name: str, experiment_id: str) -> dict:
        """Return the model name, version number and experiment id for the next version."""
        latest = self.highest(name)
        return {
            "model_name": name,
            "model_version": latest.model_version + 1 if latest else 1,
            "experiment_id": latest.experiment_id if latest else experiment_id,
        }

    def register(
        self, version: Mapping, run_id: str, stored_id: str, stage: str
    ) -> None:
        """Register a ``next_version`` in ``stage``; archive any Production version it replaces."""
        record = {
            **version,
            "model_run_id": run_id,
            "current_stage": stage,
            "source_uri": _URI_PREFIX + stored_id,
        }
        new_version_df = self.tables.versions.frame(record).withColumn(
            "created_at", utc_now()
        )
        versions_df = self.versions().drop("model_id").unionByName(new_version_df)
        if stage == PRODUCTION:
            versions_df = _promote_and_archive_previous(
                versions_df, version["model_name"], run_id
            )
        self.tables.versions.publish(versions_df)
        log.info("registered version %s as %s", version["model_version"], stage)

    def promote(self, name: str, run_id: str) -> None:
        """Manually promote a registered run to Production and archive the version it replaces."""
        versions_df = self.versions()
        is_target = (col("model_name") == name) & (col("model_run_id") == run_id)
        if versions_df.filter(is_target).isEmpty():
            raise ModelNotFoundError(f"{name} has no version from run {run_id}")
        self.tables.versions.publish(
            _promote_and_archive_previous(versions_df, name, run_id)
        )

    def _load_highest(self, name: str, stage: str) -> RegisteredModel:
        version = self.highest(name, stage)
        if version is None:
            raise ModelNotFoundError(f"{name} has no version in stage {stage}")
        return self.load_version(version)


def _promote_and_archive_previous(
    versions_df: DataFrame, name: str, run_id: str
) -> DataFrame:
    stage = col("current_stage")
    return versions_df.withColumn(
        "current_stage",
        when(col("model_run_id") == run_id, PRODUCTION)
        .when((col("model_name") == name) & (stage == PRODUCTION), ARCHIVED)
        .otherwise(stage),
    )
