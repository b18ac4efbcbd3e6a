import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.helpers import LARGE_PLAN_LIMITS, limits


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which the jobs are run",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir: Path, pytestconfig: pytest.Config) -> Path:
    return data_dir / pytestconfig.getoption("--tables")


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default limits, and with low limits that force large-data plans."""
    with limits(spark, LARGE_PLAN_LIMITS if request.param == "large plans" else {}):
        yield


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so tests can check for partition skew."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)
