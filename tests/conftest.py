import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starmart.session import LOCAL_SETTINGS, get_session
from tests import awkward_rows
from tests.support import NO_BROADCAST, setting, write_tables

TEST_SETTINGS = {
    **LOCAL_SETTINGS,
    # Retry a failed task once, to mimic task retries on a cluster.
    "spark.master": "local[*,2]",
    # The suite runs thousands of distinct queries, so it needs a larger JVM code cache than a single job.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_dir = tmp_path_factory.mktemp("catalog")
    session = get_session(
        "starmart-tests",
        {**TEST_SETTINGS, "spark.sql.warehouse.dir": str(warehouse_dir)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample tables, with about 12,000 assignments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, blanks, duplicates, ties and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so that joins use the strategy they would at cluster scale."""
    with setting(spark, *NO_BROADCAST):
        yield
