"""Queries for categorical encoding, unseen categories and claim rates by category."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.jobs.ingest import get_or_create_category_codes, store_category_codes
from claimlens.operators import categories
from claimlens.operators.cleaning import labelled_rows
from claimlens.schema import CATEGORICALS
from claimlens.sources.inputs import read_table
from claimlens.workspace import Workspace


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the code and row count of every category in the historical data."""
    return store_category_codes(Workspace.scratch(spark, data_dir))


def encode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each application's categorical features with fixed codes from the historical data."""
    workspace = Workspace.scratch(spark, data_dir)
    columns = ("application_id", *CATEGORICALS)
    applications = workspace.read("applications").select(*columns)
    encoded_df = categories.encode(
        applications, get_or_create_category_codes(workspace)
    )
    return encoded_df.select(*columns).distinct()


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application categories absent from the historical data, and when they appeared."""
    workspace = Workspace.scratch(spark, data_dir)
    return categories.find_unseen_categories(
        workspace.applications(), get_or_create_category_codes(workspace)
    )


def claim_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical claim rates per category and flag value, relative to the overall rate."""
    return categories.claim_rates(
        labelled_rows(read_table(spark, data_dir, "policy_book"))
    )
