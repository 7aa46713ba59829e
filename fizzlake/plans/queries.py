"""End-to-end pipeline runs over a data directory, each in a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.control.requests import LAYER_CHECKS
from fizzlake.lake import Lake
from fizzlake.landing.archive import restore_files
from fizzlake.landing.parsing import is_sales_feed, parse_files
from fizzlake.landing.triggers import run_requests
from fizzlake.plans.all_feeds import run_all_feeds
from fizzlake.plans.medallion import MedallionRun
from fizzlake.plans.requests import OUTCOME_SCHEMA, RequestProcessor
from fizzlake.plans.triggered import TriggeredIngest
from fizzlake.plans.withdrawal import FileWithdrawal
from fizzlake.schemas import SALES_FEED
from fizzlake.silver.channels import channel_lookup
from fizzlake.sources.inputs import read_input
from fizzlake.sources.tables import BATCH_ID, create_literal_df


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived sales files, process them through gold and return each file's outcome."""
    lake = Lake.scratch(spark)
    archive_df = read_input(spark, data_dir, "landing_files").filter(is_sales_feed())
    restore_files(archive_df, lake.path("landing"))
    outcomes_df = MedallionRun(lake).run(
        lake.path("landing"),
        read_input(spark, data_dir, "control_items"),
        channel_lookup(read_input(spark, data_dir, "channel_groups")),
    )
    return outcomes_df.drop("table_name", "message", BATCH_ID)


def layer_request_run(
    spark: SparkSession, data_dir: str, feed: str = SALES_FEED
) -> DataFrame:
    """Process each layer of one feed in order. A failed quality check blocks downstream layers."""
    lake = Lake.scratch(spark)
    archive_df = read_input(spark, data_dir, "landing_files").filter(
        F.col("table_name") == feed
    )
    size_mb = restore_files(archive_df, lake.path("landing")) / 2**20
    processor = RequestProcessor(
        lake,
        lake.path("landing"),
        read_input(spark, data_dir, "control_items"),
        channel_lookup(read_input(spark, data_dir, "channel_groups")),
    )
    outcomes = [processor.process(feed, size_mb, layer) for layer in LAYER_CHECKS]
    return create_literal_df(spark, outcomes, OUTCOME_SCHEMA)


def all_feeds_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed with landed files into its own silver table, and report each outcome."""
    return run_all_feeds(
        Lake.scratch(spark),
        parse_files(read_input(spark, data_dir, "landing_files"), by_feed=True),
        read_input(spark, data_dir, "control_items"),
    )


def triggered_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run request's file version into bronze, and report each outcome."""
    lake = Lake.scratch(spark)
    requests_df = run_requests(read_input(spark, data_dir, "landing_events"))
    requests_table = lake.table("control/run_requests", requests_df.schema)
    requests_table.overwrite(requests_df)
    ingest = TriggeredIngest(lake)
    ingest.run(
        requests_table.read(),
        read_input(spark, data_dir, "landing_files"),
        read_input(spark, data_dir, "control_items"),
    )
    return ingest.outcomes()


def replaced_file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived sales files, withdraw superseded ones and report what remains per file."""
    lake = Lake.scratch(spark)
    MedallionRun(lake).load_unchecked(
        parse_files(
            read_input(spark, data_dir, "landing_files").filter(is_sales_feed())
        ),
        channel_lookup(read_input(spark, data_dir, "channel_groups")),
    )
    withdrawal = FileWithdrawal(lake)
    withdrawal.run()
    return withdrawal.report()
