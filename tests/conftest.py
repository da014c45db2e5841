"""Shared fixtures: a Spark session, the sample tables under TEST_DATA_DIR, and temporary zones and landing folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from billfold.operators.ordered import HOT_GROUP_ROWS_SETTING
from billfold.session import build_session
from billfold.sources.landing import LandingFolder
from billfold.sources.zones import Zones
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of a sample large enough to measure model accuracy."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=7)
    return str(folder)


@pytest.fixture
def zones(spark: SparkSession, tmp_path: Path) -> Zones:
    return Zones.at(spark, str(tmp_path / "zones"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def tiny_hot_groups(spark: SparkSession) -> Iterator[None]:
    """Treat every group with more than five rows as skewed."""
    spark.conf.set(HOT_GROUP_ROWS_SETTING, "5")
    yield
    spark.conf.unset(HOT_GROUP_ROWS_SETTING)


@pytest.fixture
def far_time_zone(spark: SparkSession) -> Iterator[None]:
    """Set a session time zone whose day and hour boundaries differ from UTC."""
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")
