"""Sales rankings for regions, brands, trade groups and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_period, month_start
from fizzlake.functions.money import precise_sum, total
from fizzlake.operators.columns import explode_variants
from fizzlake.operators.numbering import rank_descending, top_per_group
from fizzlake.reports.answers import TOP_COUNT, pick_lowest_brands, rank_trade_groups
from fizzlake.schemas import CHANNEL, PRODUCT_COLUMNS
from fizzlake.silver.cleaning import get_distinct_valid_sales
from fizzlake.silver.sales import countable_sales, aggregate_volume
from fizzlake.sources.storage import materialize_bounded


def rank_regions(silver: DataFrame) -> DataFrame:
    """Return each region's total volume, rank and share of the grand total."""
    region_totals = aggregate_volume(countable_sales(silver), "region")
    ranked = rank_descending(region_totals, "total_volume", "sales_rank")
    grand_total = ranked.agg(total("total_volume")).scalar()
    return ranked.select(
        "region",
        "total_volume",
        F.col("sales_rank").cast("int"),
        F.try_divide("total_volume", grand_total).alias("volume_share"),
    )


def rank_brands(silver: DataFrame) -> DataFrame:
    """Return each brand's total volume, rank, sale date range, and month and region counts."""
    # Pre-aggregate by month and region so the two distinct counts don't expand every sales row.
    brand_totals = (
        countable_sales(silver, "brand_nm")
        .groupBy("brand_nm", "month_start", "region")
        .agg(
            precise_sum("volume").alias("volume"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
        .groupBy("brand_nm")
        .agg(
            total("volume").alias("total_volume"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.count_distinct("month_start").alias("month_count"),
            F.count_distinct("region").alias("region_count"),
        )
    )
    return rank_descending(brand_totals, "total_volume", "sales_rank").select(
        "brand_nm",
        "total_volume",
        F.col("sales_rank").cast("int"),
        *brand_totals.columns[2:]
    )


def count_trade_group_ranks(silver: DataFrame) -> DataFrame:
    """Count the regions where each trade group holds each of the top ranks."""
    rank_counts = (
        rank_trade_groups(
            aggregate_volume(countable_sales(silver), "region", "trade_group")
        )
        .groupBy("trade_group", "sales_rank")
        .agg(F.count("*").alias("region_count"))
    )
    # Every region has exactly one row at rank 1. The subquery reuses the shuffle of the totals.
    total_regions = (
        rank_counts.filter(F.col("sales_rank") == 1).agg(F.sum("region_count")).scalar()
    )
    return rank_counts.withColumn(
        "in_all_regions", F.col("region_count") == total_regions
    )


def summarize_lowest_brands(silver: DataFrame) -> DataFrame:
    """Count the regions where each brand ranks last, and find its best-selling one among them."""
    best = F.min(F.struct(-F.col("total_volume"), "region"))
    summary = (
        pick_lowest_brands(
            aggregate_volume(countable_sales(silver), "region", "brand_nm")
        )
        .groupBy("brand_nm")
        .agg(
            F.count("*").alias("region_count"),
            best["region"].alias("best_region"),
            F.max("total_volume").alias("best_volume"),
        )
    )
    total_regions = summary.agg(F.sum("region_count")).scalar().alias("all_regions")
    return summary.select(
        "brand_nm", "region_count", total_regions, "best_region", "best_volume"
    )


def product_extremes(bronze: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top and bottom ``count`` products per channel and month from cleaned sales."""
    sales = get_distinct_valid_sales(bronze).withColumn(
        "month_start", month_start("sale_date")
    )
    volume = F.col("total_volume")
    sort_variants = explode_variants(
        {"side": F.lit("best"), "distance": -volume},
        {"side": F.lit("worst"), "distance": volume},
    )
    extremes = top_per_group(
        aggregate_volume(
            sales, CHANNEL, "month_start", *PRODUCT_COLUMNS, keep_null_keys=True
        )
        .filter(F.isnotnull(CHANNEL))
        .select("*", sort_variants),
        [CHANNEL, "month_start", "side"],
        ["distance", *PRODUCT_COLUMNS],
        count,
        "sales_rank",
    )
    period = month_period("month_start").alias("month_period")
    return materialize_bounded(
        extremes.select(CHANNEL, period, "side", "sales_rank", *PRODUCT_COLUMNS, volume)
    )
