"""Spark session defaults and parallelism utilities."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from claimlens.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")

_MOST_ROWS_TO_SPREAD = 400_000
_MOST_BYTES_TO_SPREAD = 8 * 2**20
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_TABLE_DEFAULTS = {
    # The JVM does not JIT-compile larger methods. Whole-stage codegen over all 39 features can
    # exceed this limit and would then run at a third of the speed of Spark's fallback path.
    _METHOD_LIMIT: "8000",
    # This is also the minimum split size. Rows compress to a few bytes each, so Spark's default
    # of 4 MB would assign a million rows to one task and leave other cores idle.
    "spark.sql.files.openCostInBytes": "512k",
}

_LIMIT_LOCK = threading.Lock()
_LIMITED_BLOCKS: Counter[SparkSession] = Counter()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with this library's defaults; the caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=_TABLE_DEFAULTS)
    )


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit codegen method size so the JVM can JIT-compile stages over wide rows.

    Intended for sessions not created by ``session_builder``. A limit set by the caller is
    preserved; otherwise the option is unset when the last overlapping context exits.
    """
    with _LIMIT_LOCK:
        owns_limit = (
            spark in _LIMITED_BLOCKS or spark.conf.get(_METHOD_LIMIT, None) is None
        )
        if owns_limit:
            spark.conf.set(_METHOD_LIMIT, _TABLE_DEFAULTS[_METHOD_LIMIT])
            _LIMITED_BLOCKS[spark] += 1
    try:
        yield
    finally:
        if owns_limit:
            with _LIMIT_LOCK:
                _LIMITED_BLOCKS[spark] -= 1
                if not _LIMITED_BLOCKS[spark]:
                    del _LIMITED_BLOCKS[spark]
                    spark.conf.unset(_METHOD_LIMIT)


def map_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Apply ``work`` to each item on up to ``at_once`` threads and return results in input order.

    Fitting a model runs a long sequence of short Spark jobs. Running several fits concurrently
    keeps the executors busy while any one fit waits for its next job to be scheduled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results when all finish."""
    return map_in_parallel(spark, lambda step: step(), steps, len(steps))


def spread(
    df: DataFrame, *partition_cols: Column | str, count_rows: bool = True
) -> DataFrame:
    """Repartition a small scan before expensive processing if it would leave most cores idle.

    This happens when the input is only a few Parquet row groups. Larger inputs are unchanged.

    Counting rows requires an extra pass. With ``count_rows=False``, input file sizes are used
    instead, which avoids the scan but cannot detect a selective filter on a large table.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.select().rdd.getNumPartitions() > n_cores:
        return df
    if count_rows:
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        should_repartition = (
            2 * len(partition_sizes) < n_cores
            and sum(partition_sizes) <= _MOST_ROWS_TO_SPREAD
        )
    else:
        files = df.inputFiles()
        file_sizes = (folders.file_size(df.sparkSession, unquote(uri)) for uri in files)
        should_repartition = (
            0 < 2 * len(files) < n_cores and sum(file_sizes) <= _MOST_BYTES_TO_SPREAD
        )
    return df.repartition(n_cores, *partition_cols) if should_repartition else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
