import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook.operators import skew
from tests.settings import settings
from tests.tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny Spark jobs, so startup overhead dominates the runtime.
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with default join planning and a daylight saving time zone. Neither should affect results.

    Failed tasks are retried, as they are on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=SMALL_DATA_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The folder holding the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    """Path to a realistic dataset with a few thousand orders."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_folder) -> str:
    """Path to a realistic dataset with enough orders to measure model accuracy."""
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with nulls, ties, boundary values, foreign key violations and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(params=["awkward", "sample"])
def either_input(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward", "large_sample"])
def awkward_or_large(request) -> str:
    """Parametrize a test over the edge-case dataset and a sample large enough to saturate a sketch."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path) -> Path:
    """Path for test-specific input tables."""
    return tmp_path / "source"


@pytest.fixture
def target(tmp_path) -> str:
    """A job output path that doesn't exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that groups span partitions even in tiny shuffles, as they do at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def small_keys_are_hot(monkeypatch) -> None:
    """Lower the hot key threshold to 30 rows so that small tables exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 30)
