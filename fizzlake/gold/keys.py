"""Deterministic surrogate keys, and checks for unresolved keys and join fan-out."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import utc_month
from fizzlake.functions.conditions import any_of
from fizzlake.functions.money import cents, finite_or_null, total
from fizzlake.gold.dimensions import DIMENSIONS, LABEL_DIMENSIONS, Dimension
from fizzlake.operators.columns import explode_variants
from fizzlake.operators.joins import find_duplicate_keys
from fizzlake.operators.numbering import add_row_number
from fizzlake.schemas import (
    CALENDAR_COLUMNS,
    CHANNEL,
    CHANNEL_COLUMNS,
    PRODUCT_COLUMNS,
    SALE_KEY_COLUMNS,
)
from fizzlake.session import map_concurrently
from fizzlake.silver.channels import filter_complete_mappings
from fizzlake.silver.cleaning import get_distinct_valid_sales, cast_valid_sales
from fizzlake.sources.storage import materialize_bounded


def label_keys(silver: DataFrame) -> DataFrame:
    """Return the surrogate keys the gold job assigns to brands, trade groups and regions."""

    def get_keys(dimension: Dimension) -> DataFrame:
        return dimension.build(silver).select(
            F.lit(dimension.name).alias("dim_name"),
            F.col(dimension.key).alias("member_key"),
            F.col(*dimension.natural_key).alias("label"),
        )

    return reduce(
        DataFrame.union,
        map_concurrently(silver.sparkSession, get_keys, LABEL_DIMENSIONS),
    )


def dense_sales_ids(silver: DataFrame) -> DataFrame:
    """Assign sequential IDs in sale key order. Unlike the gold job's IDs, these require a sort."""
    numbered = add_row_number(
        silver.select(*SALE_KEY_COLUMNS), SALE_KEY_COLUMNS, "sales_id"
    )
    return numbered.select("sales_id", *SALE_KEY_COLUMNS)


def unresolved_facts(silver: DataFrame) -> DataFrame:
    """Summarize sales that reports drop for unresolved keys, by processing month and dimension."""
    conditions = {
        dimension.name: ~dimension.is_resolvable() for dimension in DIMENSIONS
    }
    conditions["any"] = any_of(conditions.values())
    measures = (
        {
            "dim_name": F.lit(name),
            "fact_rows": F.count("*"),
            "unresolved_rows": F.count_if(is_unresolved),
            "unresolved_volume": total(F.when(is_unresolved, F.col("volume"))),
        }
        for name, is_unresolved in conditions.items()
    )
    return (
        silver.withColumn("volume", finite_or_null("volume"))
        .groupBy(utc_month("processed_timestamp").alias("processed_month"))
        .agg(explode_variants(*measures))
    )


def ambiguous_keys(bronze: DataFrame, channel_groups: DataFrame) -> DataFrame:
    """Find partial join keys that match multiple dimension members in the product star schema.

    Dates and products come from one scan. Duplicates add no members, so deduplication is skipped.
    """
    is_product = F.isnull("sale_date")
    date_and_product_keys = (
        cast_valid_sales(bronze)
        .groupingSets(
            [CALENDAR_COLUMNS, PRODUCT_COLUMNS], *CALENDAR_COLUMNS, *PRODUCT_COLUMNS
        )
        .count()
        .select(
            F.when(is_product, "product").otherwise("date").alias("dim_name"),
            F.coalesce(F.col("sale_date").cast("string"), "ce_brand_flvr").alias(
                "key_1"
            ),
            F.col("brand_nm").alias("key_2"),
        )
    )
    mappings = (
        filter_complete_mappings(channel_groups).select(*CHANNEL_COLUMNS).distinct()
    )
    join_keys = date_and_product_keys.union(
        mappings.select(F.lit("channel"), CHANNEL, F.lit(None))
    )
    return find_duplicate_keys(join_keys, join_keys.columns)


def product_fanout(bronze: DataFrame) -> DataFrame:
    """Measure row and dollar inflation from joining products on flavour code and brand alone."""
    fanout = F.col("fanout")
    return materialize_bounded(
        get_distinct_valid_sales(bronze)
        .groupBy("ce_brand_flvr", "brand_nm")
        .agg(
            F.count_distinct(F.struct("pkg_cat", "pkg_cat_desc", "tsr_pckg_nm")).alias(
                "fanout"
            ),
            F.count("*").alias("true_rows"),
            total("volume").alias("true_volume"),
        )
        .withColumn("inflated_rows", F.col("true_rows") * fanout)
        .withColumn("inflated_volume", cents(F.col("true_volume") * fanout))
    )
