"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimlens.operators.running import WINDOW_ROWS_SETTING
from claimlens.session import session_builder
from claimlens.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.builders import FAST_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("claimlens-tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def make_workspace(spark: SparkSession, tmp_path: Path) -> Callable[..., Workspace]:
    """Build workspaces that share one output directory to simulate successive job runs."""

    def build_workspace(tables: dict | None = None, **overrides) -> Workspace:
        input_dir = write_tables(tmp_path / "input", **(tables or {}))
        return Workspace(
            spark,
            input_dir,
            str(tmp_path / "output"),
            replace(FAST_SETTINGS, **overrides),
        )

    return build_workspace


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-table code paths on small test data."""
    session = spark.newSession()
    session.conf.set(WINDOW_ROWS_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session
