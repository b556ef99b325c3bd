"""Helpers for running vectorised Python functions over Arrow data in bounded chunks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlens.sources.shipping import ship_library

# Intermediate arrays are many times the chunk size, and the worker does not release that memory.
SLICE_SIZE = 512 << 10

_RECORD_BATCH_SIZE = 256


def make_chunked_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to bounded chunks of non-null strings or lists."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    # Marked nondeterministic so Spark does not inline the call into every expression that uses it.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def map_partitions_in_batches(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's records, using bounded Arrow batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _RECORD_BATCH_SIZE):
                yield from batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in func(iter_records(batches)):
            buffer.append(record)
            buffer_bytes += sum(map(sys.getsizeof, record.values()))
            if buffer_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about ``SLICE_SIZE`` bytes or elements, never splitting a string or list."""
    boundaries = np.flatnonzero(np.diff(value_offsets(values)[:-1] // SLICE_SIZE)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(values)]):
        yield values[start:end]


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string or list, followed by the final end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_list(
        values.type
    )
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings and their offsets within that view."""
    offsets = value_offsets(strings)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and ``offsets``, without copying the bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` (0 if empty); ``offsets`` must span the whole array."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.int64
    )
    return sums
