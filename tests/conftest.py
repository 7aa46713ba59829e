import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from fizzlake import Lake, build_session
from fizzlake.session import scoped_settings
from fizzlake.silver.channels import channel_lookup
from tests.awkward_data import generate_edge_case_tables, write_data_folder
from tests.rows import create_channel_groups_df


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a large UTC offset, since results must not depend on the time zone."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
    }
    session = build_session("fizzlake-tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def channels(spark) -> DataFrame:
    return channel_lookup(create_channel_groups_df(spark))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a data directory with enough rows to measure the accuracy of estimates and models."""
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with one configured feed and no data."""
    tables = {"control_items": [{"table_name": "sales_data"}]}
    return write_data_folder(tmp_path_factory.mktemp("empty"), tables)
