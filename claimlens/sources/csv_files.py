"""Read delivered CSV files into a table with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from claimlens.operators.running import window_totals
from claimlens.schema import INPUT_TABLES
from claimlens.sources import folders
from claimlens.sources.scratch import staged


def read_csv_lines(
    spark: SparkSession, base_path: str, file_paths: Sequence[str] = ()
) -> DataFrame:
    """Read a file, all files under a folder or just the given ``file_paths`` as numbered lines.

    Files are read regardless of extension, unless their names start with ``.`` or ``_``, and are
    decompressed if needed. ``file_name`` is the path relative to the folder and ``delivered_at``
    is the modification time. Large files are read in splits. A line's number is its position in
    its split plus the line counts of the preceding splits, which avoids sorting the lines.
    """
    text_df = spark.read.text(list(file_paths) or base_path, recursiveFileLookup=True)
    raw_lines = staged(
        text_df.select(
            _relative_file_path(spark, base_path).alias("file_name"),
            col("value").alias("line_text"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("delivered_at"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_order"),
        )
    )
    split_keys = ["file_name", "split_start"]
    split_sizes = raw_lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("read_order").alias("last_read")
    )
    offsets = window_totals(split_sizes, ["file_name"], ["split_start"], ["n"])
    lines = raw_lines.join(staged(offsets), split_keys)
    line_no = col("cum_n") - (col("last_read") - col("read_order"))
    return lines.withColumn("line_no", line_no).select(
        *INPUT_TABLES["policy_csv_lines"]
    )


def _relative_file_path(spark: SparkSession, base_path: str) -> Column:
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, base_path)
    depth = file_system.makeQualified(hadoop_path).depth()
    encoded_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?/([^/]+/){{0,{depth}}}", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
