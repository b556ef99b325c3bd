"""Input locations, output tables and settings for a job."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from claimlens.functions.days import ALL_DAYS, DayRange
from claimlens.models.registry import RegisteredModel, Registry
from claimlens.schema import INPUT_TABLES, Schema
from claimlens.settings import DEFAULTS, Settings
from claimlens.sources import outputs
from claimlens.sources.inputs import read_table, read_table_or_empty
from claimlens.sources.scratch import new_scratch_path
from claimlens.sources.tables import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A read-only input directory, a job-managed output directory, and settings.

    Both directories may be any URI Spark can read, so the same code runs locally and on a cluster.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    settings: Settings = DEFAULTS

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULTS,
        **overrides: object,
    ) -> "Workspace":
        """Return a workspace with a new output directory in shared scratch storage."""
        return cls(
            spark,
            input_dir,
            new_scratch_path(spark, "run"),
            replace(settings, **overrides),
        )

    @classmethod
    def for_query(
        cls, spark: SparkSession, input_dir: str, output_dir: str | None
    ) -> "Workspace":
        """Return a workspace over the job outputs in ``output_dir``, or a scratch one if unset."""
        return (
            cls(spark, input_dir, output_dir)
            if output_dir
            else cls.scratch(spark, input_dir)
        )

    @cached_property
    def policies(self) -> outputs.PolicyTables:
        return outputs.PolicyTables(
            self._place("policies"), self._columns_of("policy_book")
        )

    @cached_property
    def scoring(self) -> outputs.ScoringTables:
        return outputs.ScoringTables(self._place("scoring"), self._columns_of)

    @cached_property
    def monitoring(self) -> outputs.MonitoringTables:
        return outputs.MonitoringTables(self._place("monitoring"))

    @cached_property
    def streams(self) -> outputs.StreamTables:
        return outputs.StreamTables(self._place("streams"))

    @cached_property
    def registry(self) -> Registry:
        tables = outputs.RegistryTables(self._place("registry"))
        return Registry(
            tables, self.input_dir if self.settings.inherit_registry else None
        )

    def query_result(self, name: str, schema: Schema) -> VersionedTable:
        """Return the table that stores the results of a named query."""
        return VersionedTable(self.spark, f"{self.output_dir}/queries/{name}", schema)

    def read(self, table: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.input_dir, table, self.settings)

    def read_or_empty(self, table: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it does not exist."""
        return read_table_or_empty(self.spark, self.input_dir, table, self.settings)

    def policy_book(self) -> DataFrame:
        """Read the policy history, including any deliveries that have been merged into it."""
        if self.policies.history.exists():
            return self.policies.history.read().selectExpr(
                *self._columns_of("policy_book")
            )
        return self.read("policy_book")

    def applications(
        self, days: DayRange = ALL_DAYS, day_column: str = "batch_day"
    ) -> DataFrame:
        """Read applications received on ``days``, adding the received date as ``day_column``."""
        applications_df = self.read("applications").filter(days.covers("received_at"))
        return applications_df.withColumn(day_column, to_date("received_at"))

    def scoring_log(self) -> DataFrame:
        """Union the input scoring log, if any, with this workspace's nightly predictions.

        A nightly run stores one prediction per application, so ``log_id`` is derived from
        ``application_id``. The sign bit is flipped to avoid collisions with the input log's IDs.
        """
        log_id = col("application_id").bitwiseXOR(lit(-(2**63)))
        nightly_df = self.scoring.log.read().withColumn("log_id", log_id)
        return self.read_or_empty("scoring_log").union(
            nightly_df.select(*INPUT_TABLES["scoring_log"])
        )

    def production_model(self) -> RegisteredModel:
        """Load the production model from the registry; raise if there is none."""
        return self.registry.production(self.settings.model_name)

    def _place(self, subdir: str) -> outputs.StorageLocation:
        root = f"{str(self.output_dir).rstrip('/')}/{subdir}"
        return outputs.StorageLocation(self.spark, root, self.settings.stored_names)

    def _columns_of(self, table: str) -> Schema:
        if self.settings.infer_features:
            return dict(self.read_or_empty(table).dtypes)
        return INPUT_TABLES[table]
