"""Streaming aggregations that maintain running sales totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_period, month_start
from fizzlake.functions.conditions import all_not_null
from fizzlake.functions.money import total
from fizzlake.operators.columns import add_pushdown_barrier, cast_columns
from fizzlake.reports.answers import rank_trade_groups
from fizzlake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    REGION,
    SALE_SCHEMA,
    SALES_TEXT_SCHEMA,
    STRING,
    TRADE_GROUP,
    struct,
    select_fields,
)
from fizzlake.silver.sales import countable_sales, aggregate_volume
from fizzlake.streaming.job import ROCKSDB_STATE_SETTINGS, StreamingAggregateTable


class BrandMonthTotals(StreamingAggregateTable):
    """Maintains raw sales totals per brand and month; late rows update the month of the sale."""

    name = "stream_brand_month"
    arrival_schema = select_fields(SALES_TEXT_SCHEMA, "brand_nm", "sale_date", "volume")
    state_settings = ROCKSDB_STATE_SETTINGS
    keys = ("brand_nm", "month_period")
    schema = struct(
        brand_nm=STRING, month_period=STRING, row_count=LONG, total_volume=DOUBLE
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales = cast_columns(stream_df, {"sale_date": "date", "volume": "double"})
        return (
            add_pushdown_barrier(sales, "sale_date", "volume")
            .filter(all_not_null("brand_nm", "sale_date", "volume"))
            .groupBy("brand_nm", month_start("sale_date").alias("month_start"))
            .agg(F.count("*").alias("row_count"), total("volume").alias("total_volume"))
            .withColumn("month_period", month_period("month_start"))
        )


class TopTradeGroups(StreamingAggregateTable):
    """Maintains the top trade groups per region and month.

    A sales return can drop a group from the top ranks, so the state holds totals for all trade
    groups and each batch re-ranks them. State grows with the number of months, not of sales.
    """

    name = "stream_top_trade_groups"
    arrival_schema = select_fields(
        SALE_SCHEMA, "sale_date", REGION, TRADE_GROUP, "volume"
    )
    output_mode = "complete"
    keys = ("region", "month_start", "sales_rank")
    schema = struct(
        region=STRING,
        month_start=DATE,
        sales_rank=INT,
        trade_group=STRING,
        total_volume=DOUBLE,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_volume(
            countable_sales(stream_df), "region", "month_start", "trade_group"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            rank_trade_groups(batch_df, within=("region", "month_start"))
        )
