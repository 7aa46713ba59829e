"""Queries that backfill each streaming job from an input table into a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from fizzlake.lake import Lake
from fizzlake.silver.channels import channel_lookup
from fizzlake.sources.inputs import read_input
from fizzlake.streaming.backfill import backfill
from fizzlake.streaming.landing import LandingStream
from fizzlake.streaming.layers import BronzeStream, GoldStream, SilverStream
from fizzlake.streaming.monitoring import (
    DailyQuality,
    LatestRunStatus,
    RunRequestStream,
)
from fizzlake.streaming.totals import BrandMonthTotals, TopTradeGroups


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales files as they land and return the resulting bronze table."""
    files = read_input(spark, data_dir, "landing_files")
    return backfill(BronzeStream(Lake.scratch(spark)), files)


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived files into watched folders and return the facts from quality-gated runs."""
    lake = Lake.scratch(spark)
    control = read_input(spark, data_dir, "control_items")
    channels = channel_lookup(read_input(spark, data_dir, "channel_groups"))
    job = LandingStream(lake, lake.path("landing"), control, channels)
    return job.replay(read_input(spark, data_dir, "landing_files"))


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sales as they arrive and return the resulting silver table."""
    channels = channel_lookup(read_input(spark, data_dir, "channel_groups"))
    sales = read_input(spark, data_dir, "sales_bronze")
    return backfill(SilverStream(Lake.scratch(spark), channels), sales)


def stream_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver rows into the star schema and return the facts joined to their dimensions."""
    sales = read_input(spark, data_dir, "sales_silver")
    return backfill(GoldStream(Lake.scratch(spark)), sales)


def stream_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of raw sales per brand and month."""
    sales = read_input(spark, data_dir, "sales_bronze")
    return backfill(BrandMonthTotals(Lake.scratch(spark)), sales)


def stream_top_trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top three trade groups per region and month."""
    sales = read_input(spark, data_dir, "sales_silver")
    return backfill(TopTradeGroups(Lake.scratch(spark)), sales)


def stream_landing_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the run requests produced by the landing event stream."""
    events = read_input(spark, data_dir, "landing_events")
    return backfill(RunRequestStream(Lake.scratch(spark)), events)


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run status per feed and layer."""
    updates = read_input(spark, data_dir, "status_updates")
    return backfill(LatestRunStatus(Lake.scratch(spark)), updates)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw data quality metrics per load date."""
    sales = read_input(spark, data_dir, "sales_bronze")
    return backfill(DailyQuality(Lake.scratch(spark)), sales)
