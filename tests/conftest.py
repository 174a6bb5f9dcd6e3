"""Shared fixtures: one Spark session for all tests, and the directories of input tables."""

import os
from pathlib import Path

import pytest

from aislecast.session import build_session
from aislecast.sources.warehouse import Warehouse
from tests import generated

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Small synthetic tables in which most rows are edge cases and one skewed key holds a third of the rows."""
    return generated.write_tables(
        tmp_path_factory.mktemp("messy"), generated.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def one_week_dir(tmp_path_factory):
    """Synthetic tables with a single week, which leaves no holdout set."""
    return generated.write_tables(
        tmp_path_factory.mktemp("one_week"), generated.generate_dirty_tables(weeks=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return generated.write_tables(tmp_path_factory.mktemp("empty"), {})
