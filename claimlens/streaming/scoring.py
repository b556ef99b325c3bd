"""Streaming job that scores incoming applications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.days import start_of_week
from claimlens.operators.cleaning import rejected_rows, valid_rows
from claimlens.session import run_concurrently
from claimlens.streaming.arrivals import insert_new_records, start_stream
from claimlens.workspace import Workspace


def score_arrivals(
    workspace: Workspace, applications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that scores each application once with the current production model.

    The registry is queried before every micro-batch, so a promotion takes effect without a restart.
    Each row records the model run that scored it. Rows with an invalid flag are quarantined.
    """
    tables = workspace.streams

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = workspace.production_model().score(valid_rows(batch_df))
        rejected_df = rejected_rows(batch_df).withColumn(
            "week", start_of_week("received_at")
        )
        run_concurrently(
            workspace.spark,
            lambda: insert_new_records(tables.scored, scored_df, batch_id),
            lambda: insert_new_records(tables.quarantine, rejected_df, batch_id),
        )

    stream_df = applications.withColumn("score_date", to_date("received_at"))
    return start_stream(workspace, "scoring", stream_df, write_batch, every)
