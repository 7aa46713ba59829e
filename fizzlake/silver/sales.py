"""Helpers that prepare silver sales for reporting."""

from pyspark.sql import DataFrame

from fizzlake.functions.calendar import month_start
from fizzlake.functions.conditions import all_not_null
from fizzlake.functions.money import is_finite, total
from fizzlake.schemas import REGION, TRADE_GROUP, TRADE_TYPE

REPORT_NAMES = {REGION: "region", TRADE_GROUP: "trade_group", TRADE_TYPE: "trade_type"}


def with_report_names(sales: DataFrame) -> DataFrame:
    return sales.withColumnsRenamed(REPORT_NAMES)


def countable_sales(silver: DataFrame, *required_columns: str) -> DataFrame:
    """Return sales with a finite volume and non-null required columns, using report column names.

    Duplicates and product returns are included. Adds ``month_start``, derived from ``sale_date``.
    """
    sales = with_report_names(silver).filter(
        is_finite("volume") & all_not_null(*required_columns)
    )
    return sales.withColumn("month_start", month_start("sale_date"))


def aggregate_volume(
    sales: DataFrame, *keys: str, keep_null_keys: bool = False
) -> DataFrame:
    """Compute ``total_volume`` per group, to the nearest cent."""
    filtered = sales if keep_null_keys else sales.filter(all_not_null(*keys))
    return filtered.groupBy(*keys).agg(total("volume").alias("total_volume"))
