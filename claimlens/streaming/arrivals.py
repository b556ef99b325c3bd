"""Helpers for reading file streams, starting queries and deduplicating across micro-batches."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators.newest import deduplicate_by_id
from claimlens.schema import INPUT_TABLES, to_ddl
from claimlens.session import shuffle_partitions
from claimlens.sources.scratch import cached
from claimlens.sources.tables import PartitionedTable
from claimlens.workspace import Workspace

# Applications expand to roughly 20x their on-disk size when a task sorts them.
_BATCH_BYTES_PER_TASK = 32 * 2**20


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``inbox`` using an input table's schema.

    Unless ``files_per_batch`` is set, application batches are sized to the cluster's parallelism,
    so that the amount of data each task sorts does not grow with the backlog.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif table == "applications":
        n_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
        reader = reader.option("maxBytesPerTrigger", n_tasks * _BATCH_BYTES_PER_TASK)
    return reader.parquet(inbox)


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query on ``stream_df``, resuming from its checkpoint.

    ``every`` is the trigger interval, e.g. ``"1 hour"``. If unset, the query processes all available
    data and stops. After a failure, Spark replays the batch to ``write_batch`` with the same ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", workspace.streams.checkpoint_path(name)
    ).start()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``batch_id`` column, which determines the partitions that ``df`` overwrites."""
    return df.withColumn("batch_id", lit(batch_id))


def insert_new_records(
    table: PartitionedTable, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Deduplicate ``batch_df``, insert rows not seen in earlier batches, and return its periods.

    ``table`` must have the ID as its first column and be partitioned by period (day or week) and
    batch ID. A duplicate falls in the same period as its original however late it arrives, so the
    lookup is limited to the batch's periods and ID range.

    Streaming ``dropDuplicates`` would keep every ID in state indefinitely, since a watermark must
    not drop any rows here, and would shuffle all duplicates of an ID to a single task.
    """
    id_col = next(iter(table.schema))
    period_col = table.by[0]
    with cached(
        deduplicate_by_id(
            with_batch_id(batch_df, batch_id).select(*table.schema), id_col
        )
    ) as deduped_df:
        agg_exprs = sort_array(collect_set(period_col)), F.min(id_col), F.max(id_col)
        periods, min_id, max_id = deduped_df.agg(*agg_exprs).first()
        is_candidate = (col("batch_id") < batch_id) & col(id_col).between(
            min_id, max_id
        )
        existing_ids_df = table.read(periods).filter(is_candidate).select(id_col)
        table.replace(
            deduped_df.join(existing_ids_df, id_col, "left_anti").hint(
                "rebalance", period_col
            )
        )
    return periods
