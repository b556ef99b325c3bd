"""Streaming jobs that track the latest application per policy and late-arriving applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.days import start_of_week
from claimlens.operators.cleaning import with_finite_numerics
from claimlens.operators.newest import get_latest_per_key
from claimlens.session import run_concurrently
from claimlens.streaming.arrivals import insert_new_records, with_batch_id, start_stream
from claimlens.workspace import Workspace

LATE_AFTER_SECONDS = 24 * 60 * 60

_ROWS_PEEKED_AT = 2_000
_RARE_SHARE = 0.01


def keep_current_applications(
    workspace: Workspace,
    applications: DataFrame,
    every: str | None = None,
    batches_per_rewrite: int = 20,
) -> StreamingQuery:
    """Upsert each policy's latest application into a table; see ``current_applications``.

    To avoid a full table rewrite per batch, each batch writes only its own latest rows. These
    changes are compacted into the base table every ``batches_per_rewrite`` batches.

    Rows with a null ``policy_id`` are quarantined unchanged. When rare, they share the same write
    so the batch is scanned once. Otherwise they are scanned separately to keep the sort small.
    """
    tables = workspace.streams
    has_policy = col("policy_id").isNotNull()

    def write_single_pass(df: DataFrame) -> None:
        # A surrogate key preserves all null-policy rows, including duplicates, and avoids skew.
        surrogate_key = when(~has_policy, monotonically_increasing_id())
        keyed_df = df.withColumns({"has_policy": has_policy, "own_key": surrogate_key})
        # Put the table's partition column first to avoid a second sort on write.
        latest_df = _get_latest_applications(
            keyed_df, ["has_policy", "policy_id", "own_key"]
        )
        tables.current_batches.replace(
            with_finite_numerics(latest_df, where="has_policy")
        )

    def write_separately(df: DataFrame) -> None:
        changes_df = _get_latest_applications(
            with_finite_numerics(df.filter(has_policy)), ["policy_id"]
        )
        run_concurrently(
            workspace.spark,
            lambda: tables.current_changes.replace(changes_df),
            lambda: tables.without_policy.replace(
                df.filter(~has_policy).hint("rebalance")
            ),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write = (
            write_separately
            if _has_many_missing_policy_ids(batch_df)
            else write_single_pass
        )
        write(with_batch_id(batch_df, batch_id))
        if (batch_id + 1) % batches_per_rewrite == 0:
            tables.current_base.publish(current_applications(workspace))

    return start_stream(
        workspace, "current_applications", applications, write_batch, every
    )


def current_applications(workspace: Workspace) -> DataFrame:
    """Read the latest application per policy, with the ``batch_id`` that ingested it."""
    tables = workspace.streams
    base_df = tables.current_base.read()
    last_compacted_batch_id = base_df.select(
        coalesce(F.max("batch_id"), lit(-1))
    ).first()[0]
    changes_df = tables.current_changes.read().unionByName(
        tables.earlier_changes.read()
    )
    return _get_latest_applications(
        base_df.unionByName(
            changes_df.filter(col("batch_id") > last_compacted_batch_id)
        ),
        ["policy_id"],
    )


def separate_late_applications(
    workspace: Workspace, applications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store applications over a day late separately; see ``read_delays_by_day`` for counts."""
    tables = workspace.streams
    delay = col("delay_seconds")
    is_late = delay > LATE_AFTER_SECONDS

    def update_delay_stats(batch_df: DataFrame, batch_id: int) -> None:
        weeks = insert_new_records(tables.seen_applications, batch_df, batch_id)
        daily_stats_df = (
            tables.seen_applications.read(weeks)
            .filter(col("batch_id") == batch_id)
            .groupBy("batch_id", "submitted_day")
            .agg(
                count("*").alias("n_applications"),
                count_if(is_late).alias("n_late"),
                count_if(delay < 0).alias("n_early"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )
        tables.delays.replace_where(col("batch_id") == batch_id, daily_stats_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            workspace.spark,
            lambda: insert_new_records(
                tables.late_applications, batch_df.filter(is_late), batch_id
            ),
            lambda: update_delay_stats(batch_df, batch_id),
        )

    elapsed_seconds = (col("received_at") - col("submitted_at")).cast("decimal(20,6)")
    with_delay_df = applications.withColumns(
        {
            "delay_seconds": floor(elapsed_seconds).cast("bigint"),
            "submitted_day": to_date("submitted_at"),
            "week": start_of_week("received_at"),
        }
    )
    return start_stream(
        workspace, "late_applications", with_delay_df, write_batch, every
    )


def read_delays_by_day(workspace: Workspace) -> DataFrame:
    """Read total, late and early application counts and the maximum delay per submission day."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_applications", "n_late", "n_early")
    )
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return (
        workspace.streams.delays.read()
        .groupBy("submitted_day")
        .agg(*sum_exprs, max_delay)
    )


def _has_many_missing_policy_ids(batch_df: DataFrame) -> bool:
    """Check the null rate in the first rows. Affects only the write strategy, not the output."""
    sample_rows = batch_df.select("policy_id").take(_ROWS_PEEKED_AT)
    return sum(row.policy_id is None for row in sample_rows) > _RARE_SHARE * len(
        sample_rows
    )


def _get_latest_applications(applications: DataFrame, key: list[str]) -> DataFrame:
    order_cols = ["submitted_at", "received_at", "application_id"]
    return get_latest_per_key(applications, key, order_cols)
