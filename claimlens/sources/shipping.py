"""Distribute this package to the Python workers so that executor-side functions can import it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from claimlens.sources import folders
from claimlens.sources.scratch import new_scratch_path

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the session's current and future Python workers."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIPPING_LOCK:
        # A package imported from a zip file was already distributed via --py-files.
        if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        fs, hadoop_path = folders.resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
        )
        output_stream = fs.create(hadoop_path)
        output_stream.write(zip_buffer.getvalue())
        output_stream.close()
        fs.deleteOnExit(hadoop_path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _SHIPPED_CONTEXTS.add(sc)
