"""Monthly sales summary for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.money import precise_sum, total
from fizzlake.lake import Lake
from fizzlake.schemas import DATE, DOUBLE, INT, LONG, STRING, struct
from fizzlake.silver.sales import countable_sales

SUMMARY_TABLE = "sales_rollup"
LEVELS = ("region", "trade_group", "brand_nm")
SUMMARY = struct(
    month_start=DATE,
    detail_level=INT,
    **dict.fromkeys(LEVELS, STRING),
    row_count=LONG,
    total_volume=DOUBLE,
)


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Compute monthly subtotals. ``detail_level`` is the number of LEVELS a row is grouped by.

    Pre-aggregates at the finest grain, so the rollup expands groups rather than individual sales.
    """
    keys = ("month_start", *LEVELS)
    return (
        countable_sales(silver, "sale_date")
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), precise_sum("volume").alias("volume"))
        .groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)
        .agg(
            (len(LEVELS) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("row_count").alias("row_count"),
            total("volume").alias("total_volume"),
        )
    )


def refresh_summary(lake: Lake, silver: DataFrame) -> DataFrame:
    """Overwrite and register the summary table."""
    table = lake.table(f"gold/{SUMMARY_TABLE}", SUMMARY)
    table.overwrite(monthly_rollup(silver))
    lake.catalog.register(SUMMARY_TABLE, table)
    return lake.catalog.read(SUMMARY_TABLE)
