"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests import awkward
from tests.building import write_tables

# Disable the optimizing JIT compiler: its overhead outweighs any speedup on tiny test tables.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_tables_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), model_trees=awkward.model_trees()
    )
