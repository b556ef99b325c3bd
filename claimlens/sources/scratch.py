"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimlens.errors import SettingsError
from claimlens.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()
_TEMP_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived_folders")


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint dir if unset.

    If no directory is configured, only local-mode sessions fall back to a temporary one.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise SettingsError(
                    f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="claimlens-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Best for data that is always read in full."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a Parquet directory that is deleted when the application exits.

    Unlike a checkpoint, this allows column pruning on later reads and gives the planner accurate
    size statistics for choosing broadcast joins.
    """
    path = new_scratch_path(rows.sparkSession, "temporary")
    _TEMP_FOLDERS.get([]).append(path)
    rows.write.parquet(path)
    fs, hadoop_path = folders.resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging directories that this thread created inside the block."""
    staged_paths: list[str] = []
    token = _TEMP_FOLDERS.set(staged_paths)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for fs, hadoop_path in (
            folders.resolve_hadoop_path(spark, path) for path in staged_paths
        ):
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
