"""A globally sorted capture index, built with a distributed external merge sort.

Each task sorts its captures into bounded runs and splits them at shared boundary keys. The slices
between two boundaries form a shard, which one task merges with a loser tree. A boundary may fall
within one URL's captures, so a skewed URL with a third of all captures spans many shards.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from claimlens.llm.loser_tree import merge_runs
from claimlens.llm.workers import value_offsets
from claimlens.operators.joins import lookup_join
from claimlens.sources.inputs import records_to_dataframe
from claimlens.sources.scratch import staged
from claimlens.sources.shipping import ship_library

SHARD_ROWS = 200_000

ENTRY_COLUMNS = (
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "archive",
    "offset",
    "length",
)

_SAMPLES_PER_SHARD = 64


def build_capture_index(
    records_df: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Index the records from ``read_archives`` by ``url_key`` and ``timestamp``.

    ``position`` is the global row number and ``capture_no`` is the row number within a URL key,
    both 1-based. Ties are broken by record id, then by storage location. A null URL or date sorts
    as an empty string. Each task holds about ``shard_rows`` entries at a time.
    """
    ship_library(records_df.sparkSession)
    entries_df = staged(_build_index_entries(records_df))
    runs_df = _build_sorted_runs(
        entries_df, _compute_shard_boundaries(entries_df, shard_rows), shard_rows
    )
    schema = StructType(entries_df.drop("sort_key").schema.fields[:])
    for name in ("shard", "position", "capture_no"):
        schema.add(name, "long")
    merged_df = staged(runs_df.groupBy("shard").applyInArrow(_merge_shard, schema))

    continues_prev_url = col("url_key") == col("open_key")
    return lookup_join(merged_df, _compute_shard_offsets(merged_df), "shard").select(
        (col("position") + col("n_before")).alias("position"),
        "url_key",
        "timestamp",
        (
            col("capture_no") + when(continues_prev_url, col("n_open")).otherwise(0)
        ).alias("capture_no"),
        *ENTRY_COLUMNS,
    )


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style sort key, such as ``com,example)/a?x=1&y=2``.

    Lowercases the URL, reverses the host labels and sorts the query parameters. Strips the scheme,
    user info, ``www``, default port, trailing slash and fragment.
    """
    normalized_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)"
        r"(?::(?:80|443)(?=[/?#]|$))?([^/?#]*)([^?#]*)\??([^#]*)"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, pattern, group) for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        btrim(path, lit("/")),
        when(query != "", concat(lit("?"), sorted_query)).otherwise(""),
    )


def _build_index_entries(records_df: DataFrame) -> DataFrame:
    timestamp = regexp_replace(coalesce("date", lit("")), r"\D", "")
    keyed_df = records_df.withColumns(
        {"url_key": url_key(col("url")), "timestamp": timestamp}
    )
    # A space sorts before every key character, so the composite key sorts field by field.
    location_hash = F.hex(xxhash64("archive", "offset"))
    sort_key = concat_ws(" ", "url_key", "timestamp", "record_id", location_hash)
    return keyed_df.select(
        sort_key.alias("sort_key"), "url_key", "timestamp", *ENTRY_COLUMNS
    )


def _compute_shard_boundaries(entries_df: DataFrame, shard_rows: int) -> list[str]:
    """Return the lower bound of every shard except the first, from a uniform sample of keys."""
    n_entries = entries_df.count()
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_entries / shard_rows), parallelism)
    stride = max(1, n_entries // (n_shards * _SAMPLES_PER_SHARD))
    sample_df = entries_df.select("sort_key").filter(
        pmod(xxhash64("sort_key"), lit(stride)) == 0
    )
    by_partition = sample_df.repartitionByRange(n_shards, "sort_key").groupBy(
        spark_partition_id()
    )
    return sorted(
        min_key for _, min_key in by_partition.agg(F.min("sort_key")).collect()
    )[1:]


def _build_sorted_runs(
    entries_df: DataFrame, boundaries: list[str], rows_per_run: int
) -> DataFrame:
    """Return one row per sorted run and ``shard``, with the run's slice in the ``piece`` array."""
    boundaries_bc = entries_df.sparkSession.sparkContext.broadcast(
        np.array(boundaries, object)
    )

    def sort_and_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        run = pa.concat_batches(batches).sort_by("sort_key")
        keys = run["sort_key"].to_numpy(zero_copy_only=False)
        shard_ids, starts = np.unique(
            np.searchsorted(boundaries_bc.value, keys, "right"), return_index=True
        )
        offsets = np.append(starts, len(run)).astype(np.int32)
        run_slices = pa.ListArray.from_arrays(offsets, run.to_struct_array())
        return pa.record_batch({"shard": shard_ids, "piece": run_slices})

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_run:
                yield sort_and_partition(buffer)
                buffer = []
        if buffer:
            yield sort_and_partition(buffer)

    schema = (
        StructType().add("shard", "long").add("piece", ArrayType(entries_df.schema))
    )
    return entries_df.mapInArrow(generate_runs, schema)


def _merge_shard(shard: pa.Table) -> pa.Table:
    run_slices = shard["piece"].combine_chunks()
    entries = pa.Table.from_struct_array(run_slices.values)
    keys = entries["sort_key"].to_numpy()
    runs = [
        zip(keys[start:end], count(start))
        for start, end in pairwise(value_offsets(run_slices).tolist())
    ]
    merged = entries.drop_columns("sort_key").take(
        [row_index for _, row_index in merge_runs(runs)]
    )

    url_keys = merged["url_key"].to_numpy()
    indices = np.arange(len(merged))
    group_starts = np.maximum.accumulate(
        indices * np.append(True, url_keys[1:] != url_keys[:-1])
    )
    merged = merged.append_column("shard", pa.repeat(shard["shard"][0], len(merged)))
    merged = merged.append_column("position", pa.array(indices + 1))
    return merged.append_column("capture_no", pa.array(indices - group_starts + 1))


def _compute_shard_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each shard's row offset, plus the preceding URL key and its running capture count."""
    last_entry = F.max(struct("position", "url_key", "capture_no"))
    rows = []
    row_offset = 0
    prev_key = None
    capture_offset = 0
    for shard, (n_rows, last_key, last_capture_no) in sorted(
        merged_df.groupBy("shard").agg(last_entry).collect()
    ):
        rows.append(
            {
                "shard": shard,
                "n_before": row_offset,
                "open_key": prev_key,
                "n_open": capture_offset,
            }
        )
        capture_offset = last_capture_no + (
            capture_offset if last_key == prev_key else 0
        )
        row_offset = row_offset + n_rows
        prev_key = last_key
    schema = {
        "shard": "bigint",
        "n_before": "bigint",
        "open_key": "string",
        "n_open": "bigint",
    }
    return records_to_dataframe(merged_df.sparkSession, rows, schema)
