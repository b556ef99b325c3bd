"""Label predictions by joining them to subsequent claim outcomes."""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.days import start_of_week
from claimlens.functions.values import is_binary
from claimlens.schema import LABEL, PREDICTION
from claimlens.session import shuffle_partitions, run_concurrently
from claimlens.streaming.arrivals import insert_new_records, with_batch_id, start_stream
from claimlens.workspace import Workspace

OUTCOME_WINDOW = timedelta(days=30)

_WEEK = timedelta(weeks=1)
# Salt the join key for the policies with the most outcomes, if they exceed the skew threshold.
_MAX_SALTED_POLICIES = 1_000
_OUTCOME_SKEW_THRESHOLD = 20


def label_predictions(
    workspace: Workspace,
    scoring_log: DataFrame,
    outcomes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join each prediction to its policy's outcomes reported within 30 days and append the pairs.

    A stream-stream join would need either a watermark, which drops matches when one side is late,
    or unbounded state, in which a skewed key cannot be split. Instead, both sides are stored
    partitioned by week. Each batch is joined to its candidate weeks with a regular skew-aware
    join, and each pair is written by the batch containing whichever side arrives last.
    """
    tables = workspace.streams
    predictions_table = tables.seen_predictions
    outcomes_table = tables.seen_outcomes
    is_prediction = col("log_id").isNotNull()
    batch_id_col = col("batch_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_weeks, outcome_weeks = run_concurrently(
            workspace.spark,
            lambda: insert_new_records(
                predictions_table, batch_df.filter(is_prediction), batch_id
            ),
            lambda: insert_new_records(
                outcomes_table, batch_df.filter(~is_prediction), batch_id
            ),
        )
        candidate_outcomes_df = outcomes_table.read(
            {*outcome_weeks, *_get_candidate_weeks(prediction_weeks, _WEEK)}
        )
        skewed_policy_ids = _find_skewed_policies(candidate_outcomes_df)
        new_prediction_matches_df = _join_predictions_to_outcomes(
            predictions_table.read(prediction_weeks).filter(batch_id_col == batch_id),
            candidate_outcomes_df.filter(batch_id_col <= batch_id),
            skewed_policy_ids,
        )
        new_outcome_matches_df = _join_predictions_to_outcomes(
            predictions_table.read(_get_candidate_weeks(outcome_weeks, -_WEEK)).filter(
                batch_id_col < batch_id
            ),
            candidate_outcomes_df.filter(batch_id_col == batch_id),
            skewed_policy_ids,
        )
        labelled_df = new_prediction_matches_df.unionByName(new_outcome_matches_df)
        tables.labelled_predictions.replace(with_batch_id(labelled_df, batch_id))

    predictions_df = scoring_log.filter(is_binary(PREDICTION)).drop(
        "application_id", "score_date"
    )
    events_df = (
        predictions_df.unionByName(
            outcomes.filter(is_binary(LABEL)), allowMissingColumns=True
        )
        .filter(col("policy_id").isNotNull())
        .withColumn("week", start_of_week(coalesce("scored_at", "reported_at")))
    )
    return start_stream(
        workspace, "labelled_predictions", events_df, write_batch, every
    )


def _get_candidate_weeks(weeks: Iterable[date], step: timedelta) -> set[date]:
    """Return the weeks that may contain matches for ``weeks``, in the direction of ``step``."""
    offsets = range(math.ceil(OUTCOME_WINDOW / _WEEK) + 1)
    return {week + offset * step for week in weeks for offset in offsets}


def _find_skewed_policies(outcomes: DataFrame) -> list[str]:
    counts_df = (
        outcomes.groupBy("policy_id")
        .count()
        .filter(col("count") > _OUTCOME_SKEW_THRESHOLD)
    )
    return [
        row.policy_id
        for row in counts_df.orderBy(desc("count")).take(_MAX_SALTED_POLICIES)
    ]


def _join_predictions_to_outcomes(
    predictions_df: DataFrame, outcomes: DataFrame, skewed_policy_ids: list[str]
) -> DataFrame:
    """Join on policy ID and time bucket, so that only rows close in time are compared.

    Spark splits skewed tasks by input size, but a skewed policy's join output far exceeds its
    input. Its predictions are therefore salted across tasks, and its outcomes replicated per salt.
    """

    def to_time_bucket(timestamp_col: str) -> Column:
        return floor(unix_date(to_date(timestamp_col)) / OUTCOME_WINDOW.days)

    n_tasks = shuffle_partitions(predictions_df.sparkSession)
    n_salts = when(col("policy_id").isin(skewed_policy_ids), n_tasks).otherwise(1)
    candidate_buckets = array(
        to_time_bucket("reported_at") - 1, to_time_bucket("reported_at")
    )
    salted_outcomes_df = (
        outcomes.drop("week", "batch_id")
        .withColumn("span", explode(candidate_buckets))
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    )
    return (
        predictions_df.drop("week", "batch_id")
        .withColumns(
            {
                "span": to_time_bucket("scored_at"),
                "salt": pmod(F.hash("log_id"), n_salts),
            }
        )
        .join(salted_outcomes_df, ["policy_id", "span", "salt"])
        .filter(
            (col("reported_at") - col("scored_at")).between(timedelta(), OUTCOME_WINDOW)
        )
        .withColumn("correct", col(PREDICTION) == col(LABEL))
    )
