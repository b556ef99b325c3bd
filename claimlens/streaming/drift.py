"""Streaming jobs that incrementally update daily drift metrics and prediction rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from claimlens.jobs.retraining import gate_days, update_requests
from claimlens.jobs.snapshot import load_serving_reference
from claimlens.operators.cleaning import normalize_features
from claimlens.operators.comparison import compare_daily_counts
from claimlens.operators.drift import with_distance
from claimlens.operators.value_counts import count_rows_per_day, value_counts
from claimlens.schema import FEATURES, PREDICTION, get_feature_names
from claimlens.session import run_concurrently
from claimlens.sources.scratch import checkpointed
from claimlens.streaming.arrivals import insert_new_records, with_batch_id, start_stream
from claimlens.workspace import Workspace


def follow_feature_drift(
    workspace: Workspace, applications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update feature drift for each submission day, including arbitrarily late data.

    The stream stores value counts rather than rows: each batch writes its own daily counts, and
    only the affected days are re-aggregated and compared. Reference counts are computed once.
    """
    tables = workspace.streams
    reference = load_serving_reference(workspace)
    reference_counts_df = workspace.monitoring.reference_counts(
        reference.name
    ).read_or_publish(
        lambda: value_counts(reference.rows, [], get_feature_names(reference.rows))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = with_batch_id(
            checkpointed(value_counts(batch_df, ["batch_day"], FEATURES)), batch_id
        )
        previous_counts_df = tables.value_counts.read(
            count_rows_per_day(counts_df)
        ).filter(col("batch_id") < batch_id)
        comparison_df = compare_daily_counts(
            reference_counts_df, previous_counts_df.unionByName(counts_df)
        )
        report_df = with_distance(comparison_df, workspace.settings.drift_threshold)
        run_concurrently(
            workspace.spark,
            lambda: tables.value_counts.replace(
                counts_df.hint("rebalance", "batch_day")
            ),
            lambda: tables.daily_drift.replace(
                report_df.hint("rebalance", "batch_day")
            ),
        )

    submitted_df = normalize_features(
        applications.filter(col("submitted_at").isNotNull())
    )
    features_df = submitted_df.select(
        to_date("submitted_at").alias("batch_day"), *FEATURES
    )
    return start_stream(workspace, "feature_drift", features_df, write_batch, every)


def raise_retraining_requests(
    workspace: Workspace, applications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one retraining request for each day whose prediction drift reaches the threshold.

    The streaming state holds two counts per day. Requests are keyed by day, so restarts create no
    duplicates. A day's first rows may reach the threshold by chance; the request is withdrawn if
    later rows bring the drift back below it.
    """

    def write_daily_drift(batch_df: DataFrame, _batch_id: int) -> None:
        update_requests(
            workspace, workspace.streams.prediction_drift.publish(batch_df), "batch_day"
        )

    with_day_df = applications.withColumn("batch_day", to_date("received_at"))
    daily_drift_df = gate_days(workspace, workspace.production_model(), with_day_df)
    return start_stream(
        workspace,
        "retraining_requests",
        daily_drift_df,
        write_daily_drift,
        every,
        "complete",
    )


def follow_prediction_rate(
    workspace: Workspace, scoring_log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of daily predicted claim rates and missing prediction rates.

    Each batch adds the counts of its own entries to the running totals. Each day records the last
    ``batch_id`` applied, so replaying a batch is idempotent.
    """
    tables = workspace.streams
    prediction = col(PREDICTION)
    count_exprs = {
        "n_rows": lit(1),
        "n_missing": prediction.isNull().cast("int"),
        "n_predicted_claims": prediction.eqNullSafe(1).cast("int"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = tables.prediction_rates.read().select(
            "window_start", "batch_id", *count_exprs
        )
        is_current_batch = col("batch_id") == batch_id
        if not existing_df.filter(is_current_batch).isEmpty():
            return
        days = insert_new_records(tables.seen_log_entries, batch_df, batch_id)
        new_entries_df = tables.seen_log_entries.read(days).filter(is_current_batch)
        increments_df = new_entries_df.select(
            col("day").cast("timestamp_ntz"), "batch_id", *count_exprs.values()
        )
        sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
        grouped_by_day = existing_df.union(increments_df).groupBy("window_start")
        rates_df = grouped_by_day.agg(
            F.max("batch_id").alias("batch_id"), *sum_exprs
        ).selectExpr(
            "*",
            "n_missing / n_rows AS missing_share",
            "try_divide(n_predicted_claims, n_rows - n_missing) AS predicted_rate",
        )
        tables.prediction_rates.publish(rates_df)

    entries_df = scoring_log.select(
        "log_id", PREDICTION, to_date("scored_at").alias("day")
    )
    return start_stream(workspace, "prediction_rate", entries_df, write_batch, every)
