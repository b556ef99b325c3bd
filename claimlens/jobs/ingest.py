"""Policy ingestion: typed reads, CSV delivery loads and upserts into the policy history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, md5, struct, when

from claimlens.operators import csv_lines
from claimlens.operators.categories import build_dictionary
from claimlens.operators.cleaning import (
    fail_on_invalid_rows,
    labelled_rows,
    rejected_rows,
    normalize_features,
    valid_rows,
    with_finite_numerics,
)
from claimlens.operators.newest import get_latest_per_key
from claimlens.schema import POLICY_COLUMNS, policy_columns
from claimlens.sources.outputs import ACCEPTED, REJECTED
from claimlens.sources.scratch import staged
from claimlens.workspace import Workspace


def load_policies(workspace: Workspace, require_label: bool = False) -> DataFrame:
    """Return valid, typed policies. Invalid rows are quarantined and raise in strict mode."""
    policies = workspace.policy_book()
    quarantined = workspace.policies.quarantine.publish(
        rejected_rows(policies, require_label)
    )
    if workspace.settings.strict:
        fail_on_invalid_rows(
            quarantined.select("policy_id", "bad_column"), "policies have a bad value"
        )
    return (labelled_rows if require_label else valid_rows)(policies).selectExpr(
        *policy_columns(policies)
    )


def store_category_codes(workspace: Workspace) -> DataFrame:
    """Build, store and return the category dictionary for the full policy history."""
    return workspace.policies.category_codes.publish(
        build_dictionary(workspace.policy_book())
    )


def get_or_create_category_codes(workspace: Workspace) -> DataFrame:
    """Return the stored category dictionary, building it if it does not exist."""
    table = workspace.policies.category_codes
    return table.read_or_publish(lambda: build_dictionary(workspace.policy_book()))


def validate_delivery_headers(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Validate every file's header before loading; in strict mode, raise if any is invalid."""
    header_checks = csv_lines.check_headers(lines)
    if workspace.settings.strict:
        invalid_files = (
            header_checks.filter(~col("header_ok"))
            .select("file_name")
            .orderBy("file_name")
        )
        fail_on_invalid_rows(invalid_files, "files have a wrong header")
    return header_checks


def validate_deliveries(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Parse delivered lines and quarantine the rejected ones.

    Strict mode then raises on any rejected line, or on a header-only file with an invalid header.
    """
    parsed = staged(csv_lines.parse_lines(lines))
    rejected = csv_lines.rejected(parsed)
    quarantine = workspace.policies.rejected_lines
    quarantine.replace(
        rejected.select("*", _file_key()), redone=lines.select(_file_key())
    )
    if workspace.settings.strict:
        fail_on_invalid_rows(
            rejected.select("file_name", "line_no", "reason"), "lines were rejected"
        )
        validate_delivery_headers(workspace, lines)
    return parsed


def ingest_deliveries(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Load delivered lines into the typed table and return a load summary for each file.

    Accepted and rejected lines are parsed and written in one pass. A file's lines overwrite those
    of its previous delivery, so reruns are idempotent.
    """
    tables = workspace.policies
    strict = workspace.settings.strict
    parsed = (
        validate_deliveries(workspace, lines)
        if strict
        else csv_lines.parse_lines(lines)
    )
    outcome = (
        when(col("reason").isNull(), ACCEPTED).otherwise(REJECTED).alias("outcome")
    )
    files = lines.select("file_name").distinct().select(_file_key())
    partitions = files.withColumn("outcome", explode(lit([ACCEPTED, REJECTED])))
    tables.lines.replace(
        normalize_features(parsed).select("*", outcome, _file_key()), redone=partitions
    )

    # Safe to collect: the write above already had to track these same partitions.
    file_keys = [row.file_key for row in files.collect()]
    accepted = tables.delivered.read(file_keys)
    rejected = tables.rejected_lines.read(file_keys)
    return csv_lines.summarize_load(
        accepted.unionByName(rejected, allowMissingColumns=True), lines
    )


def merge_deliveries(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Upsert each policy's latest accepted line into the history and return the new version.

    The history tracks each row's source line, so merges are order-independent and idempotent.
    Changes are computed against IDs and dates only; as long as they are small enough to
    broadcast, unchanged rows are copied to the new version without a shuffle.
    """
    history = workspace.policies.history
    if history.exists():
        existing = history.read()
    else:
        policies = with_finite_numerics(workspace.read_or_empty("policy_book"))
        existing = history.padded(policies.withColumn("change_kind", lit("kept")))

    incoming = csv_lines.accepted(validate_deliveries(workspace, lines)).select(
        *POLICY_COLUMNS,
        struct("delivered_at", "file_name", "line_no").alias("source_line")
    )
    existing_metadata = existing.selectExpr(
        "policy_id", "policy_date", "change_kind", "source_line AS replaced"
    )
    is_new_policy = coalesce(col("change_kind") == "inserted", lit(True))
    changes = staged(
        get_latest_per_key(incoming, ["policy_id"], ["source_line"])
        .join(existing_metadata, "policy_id", "left")
        .filter(col("replaced").isNull() | (col("source_line") > col("replaced")))
        .withColumn(
            "change_kind", when(is_new_policy, "inserted").otherwise("replaced")
        )
        .drop("replaced")
    )
    return history.publish(
        existing.join(changes, "policy_id", "left_anti").unionByName(changes)
    )


def _file_key() -> Column:
    """Hash the file name so that it is always safe to use as a partition directory name."""
    return md5("file_name").alias("file_key")
