"""Regional market reports: channel mix, brand strength and assortment size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_period, month_start
from fizzlake.functions.conditions import all_not_null
from fizzlake.functions.money import cents, precise_sum, total
from fizzlake.functions.parsing import parse_date
from fizzlake.functions.sketches import distinct_sketch
from fizzlake.operators.columns import add_pushdown_barrier
from fizzlake.operators.joins import lookup_join, with_group_aggregates
from fizzlake.operators.numbering import add_row_number
from fizzlake.schemas import CHANNEL, PRODUCT_COLUMNS
from fizzlake.silver.channels import add_trade_group
from fizzlake.silver.cleaning import get_distinct_valid_sales
from fizzlake.silver.sales import countable_sales, with_report_names
from fizzlake.sources.storage import materialize, materialize_bounded

ALL_MONTHS = "all"


def compute_channel_mix(bronze: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate cleaned sales by region and channel, adding channel mapping and regional share."""
    channel_totals = materialize_bounded(
        with_report_names(get_distinct_valid_sales(bronze))
        .groupBy("region", CHANNEL)
        .agg(F.count("*").alias("row_count"), precise_sum("volume").alias("volume"))
    )
    with_totals = with_group_aggregates(
        channel_totals, ["region"], region_volume=total("volume")
    )
    return with_report_names(add_trade_group(with_totals, channels)).select(
        "region",
        CHANNEL,
        "trade_group",
        "trade_type",
        "row_count",
        cents("volume").alias("total_volume"),
        F.try_divide(cents("volume"), "region_volume").alias("region_share"),
    )


def compute_brand_strength(silver: DataFrame) -> DataFrame:
    """Compare each brand's regional share to its overall share, even in regions with no sales.

    The report covers every brand-region pair. Each brand row is exploded into one row per region
    number, so the cross product is built within the existing partitions, at a cost linear in its
    size.
    """
    brand_region_totals = materialize(
        countable_sales(silver, "brand_nm", "region")
        .groupBy("brand_nm", "region")
        .agg(precise_sum("volume").alias("volume"))
    )
    region_totals = brand_region_totals.groupBy("region").agg(
        total("volume").alias("region_volume")
    )
    regions = add_row_number(region_totals, ["region"], "region_no", start=1)
    region_count, grand_total = brand_region_totals.agg(
        F.count_distinct("region"), total("volume")
    ).first()
    brand_region_pairs = (
        brand_region_totals.groupBy("brand_nm")
        .agg(F.try_divide(total("volume"), F.lit(grand_total)).alias("overall_share"))
        .withColumn(
            "region_no",
            F.explode(F.sequence(F.lit(1).cast("long"), F.lit(region_count))),
        )
    )
    volume = F.coalesce(cents("volume"), F.lit(0.0))
    region_share = F.try_divide(volume, "region_volume")
    return (
        lookup_join(brand_region_pairs, regions, ["region_no"], "inner")
        .join(brand_region_totals, ["brand_nm", "region"], "left")
        .select(
            "brand_nm",
            "region",
            F.isnotnull("volume").alias("is_present"),
            volume.alias("total_volume"),
            region_share.alias("region_share"),
            "overall_share",
            F.try_divide(region_share, "overall_share").alias("strength_index"),
        )
    )


def estimate_assortment_sizes(bronze: DataFrame) -> DataFrame:
    """Estimate distinct products per region, by month and overall by merging the HLL sketches."""
    month = month_start(parse_date(F.col("sale_date")))
    sales_with_month = with_report_names(bronze).withColumn("month", month)
    return (
        add_pushdown_barrier(sales_with_month, "month")
        .filter(all_not_null("region", "month"))
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch(*PRODUCT_COLUMNS).alias("products"),
        )
        .withColumn(
            "month_period", F.explode(F.array(month_period("month"), F.lit(ALL_MONTHS)))
        )
        .groupBy("region", "month_period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias(
                "product_estimate"
            ),
        )
    )
