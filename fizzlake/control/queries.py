"""Control and run history reports over a data folder. Jobs write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from fizzlake.control import config, requests, status
from fizzlake.lake import Lake
from fizzlake.sources.inputs import read_input


def control_config_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective silver job settings for each feed, including defaults."""
    return config.describe_items(read_input(spark, data_dir, "control_items"))


def control_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all status updates into a copy of the control table and return each feed's status."""
    updated = status.upsert_status(
        Lake.scratch(spark),
        read_input(spark, data_dir, "control_items"),
        read_input(spark, data_dir, "status_updates"),
    )
    return updated.select("table_name", *status.STATUS_COLUMNS, "is_new")


def layer_request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each processing request, and add job settings to the accepted ones."""
    dispatched = requests.dispatch(
        read_input(spark, data_dir, "load_requests"),
        read_input(spark, data_dir, "control_items"),
    )
    return dispatched.drop("table_name", "target_layer")


def load_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of each feed's requests by size class."""
    return requests.size_profile(read_input(spark, data_dir, "load_requests"))


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job reliability per feed and layer."""
    return status.summarize_runs(read_input(spark, data_dir, "status_updates"))


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages not resolved by a single retry: two or more consecutive failed runs."""
    return status.failure_streaks(read_input(spark, data_dir, "status_updates"))
