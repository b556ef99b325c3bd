"""Policy ingestion, validation and upsert queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimlens.jobs import ingest
from claimlens.jobs.training_data import monthly_training_set
from claimlens.operators.cleaning import normalize_features
from claimlens.operators.csv_lines import infer_roles
from claimlens.operators.profile import count_invalid_values, profile_features
from claimlens.sources.inputs import read_table
from claimlens.workspace import Workspace


def typed_policies(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return policies with only Yes/No flags, encoded as 1/0, with columns in feature order."""
    return ingest.load_policies(Workspace.scratch(spark, data_dir, strict=strict))


def policy_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values in each column of the training and scoring inputs."""
    book_counts, application_counts = (
        count_invalid_values(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("policy_book", "applications")
    )
    return book_counts.unionByName(application_counts)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each policy history feature: role, missing and distinct counts, and summary stats."""
    return profile_features(
        normalize_features(read_table(spark, data_dir, "policy_book"))
    )


def csv_header_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report missing, unexpected and duplicate columns in each CSV file's header."""
    workspace = Workspace.scratch(spark, data_dir, strict=strict)
    return ingest.validate_delivery_headers(
        workspace, workspace.read("policy_csv_lines")
    )


def csv_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column roles from their values to reveal text in numeric columns."""
    return infer_roles(read_table(spark, data_dir, "policy_csv_lines"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV deliveries and return the quarantined lines with their rejection reasons."""
    workspace = Workspace.scratch(spark, data_dir)
    ingest.validate_deliveries(workspace, workspace.read("policy_csv_lines"))
    return workspace.policies.rejected_lines.read().drop("file_key")


def policy_csv_ingest_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest valid CSV lines and return them as typed policies from the target table."""
    workspace = Workspace.scratch(spark, data_dir, strict=strict)
    ingest.ingest_deliveries(workspace, workspace.read("policy_csv_lines"))
    return workspace.policies.delivered.read().drop("file_key")


def policy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the policy history and return each policy with its change type."""
    workspace = Workspace.scratch(spark, data_dir)
    merged = ingest.merge_deliveries(workspace, workspace.read("policy_csv_lines"))
    return merged.drop("source_line")


def training_set_as_of(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 8, 2)
) -> DataFrame:
    """Build the training set from history and late-arriving labels through the previous month."""
    return monthly_training_set(Workspace.scratch(spark, data_dir), run_date)
