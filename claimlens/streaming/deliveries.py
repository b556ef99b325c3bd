"""Streaming ingestion of policy CSV files."""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.jobs.ingest import ingest_deliveries
from claimlens.sources.csv_files import read_csv_lines
from claimlens.sources.scratch import short_lived_staging
from claimlens.streaming.arrivals import with_batch_id, start_stream
from claimlens.workspace import Workspace

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_file_ingestion(
    workspace: Workspace,
    input_dir: str,
    every: str | None = None,
    files_per_batch: int = 1_000,
) -> StreamingQuery:
    """Ingest each file that arrives under ``input_dir`` exactly once.

    The stream contains only file paths. File contents are read by the batch reader, which
    splits large files across tasks.
    """

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = [_escape_glob(row.path) for row in files_df.collect()]
        if paths:
            with short_lived_staging(workspace.spark):
                _load(
                    workspace,
                    read_csv_lines(workspace.spark, input_dir, paths),
                    batch_id,
                )

    file_stream_df = (
        workspace.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .load(input_dir)
    )
    return start_stream(
        workspace, "delivered_files", file_stream_df.select("path"), write_batch, every
    )


def start_line_ingestion(
    workspace: Workspace, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest files from a stream of lines. All lines of a file must arrive in the same batch."""
    return start_stream(
        workspace, "delivered_lines", lines, partial(_load, workspace), every
    )


def _load(workspace: Workspace, lines: DataFrame, batch_id: int) -> None:
    with short_lived_staging(workspace.spark):
        load_records_df = ingest_deliveries(workspace, lines)
        workspace.streams.load_records.replace(with_batch_id(load_records_df, batch_id))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
