"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import (
    approximations,
    categories,
    drift,
    evaluation,
    ingestion,
    lifecycle,
    monitoring,
    registry,
    sampling,
    scoring,
    snapshots,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    categories,
    sampling,
    training,
    evaluation,
    registry,
    snapshots,
    scoring,
    drift,
    approximations,
    monitoring,
    lifecycle,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
