"""Queries that fit each model to the input tables in a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fizzlake.models.forecast import forecast_year
from fizzlake.models.identity import find_identity_groups
from fizzlake.models.imputation import impute_trade_groups
from fizzlake.models.segments import segment_brands
from fizzlake.silver.channels import channel_lookup
from fizzlake.sources.inputs import read_input


def brand_month_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast each brand's next twelve months from historical sales, alongside actuals."""
    return forecast_year(read_input(spark, data_dir, "sales_silver"), start)


def brand_channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brands into four segments that could each share a channel strategy."""
    return segment_brands(read_input(spark, data_dir, "sales_silver"))


def brand_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve brand identities across name and flavour code changes."""
    return find_identity_groups(read_input(spark, data_dir, "sales_bronze"))


def trade_group_imputation(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict trade groups for unmapped sales, and for recent sales to evaluate accuracy."""
    channels_df = channel_lookup(read_input(spark, data_dir, "channel_groups"))
    return impute_trade_groups(
        read_input(spark, data_dir, "sales_bronze"), channels_df, training_cutoff
    )
