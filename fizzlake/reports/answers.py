"""Reports for the three core business questions.

1. Which three trade groups sell most in each region?
2. How much does each brand sell per month?
3. Which brand sells least in each region?

They can be computed from the gold star schema, the product star schema or raw sales. Totals are
compared after rounding to cents, and ties are broken by name in ascending order.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_period
from fizzlake.functions.conditions import all_not_null
from fizzlake.functions.money import cents, total
from fizzlake.gold.dimensions import BRANDS, REGIONS, TIME, TRADE_GROUPS
from fizzlake.gold.product_star import ProductStar
from fizzlake.gold.star import Star
from fizzlake.operators.numbering import first_per_group, top_per_group
from fizzlake.schemas import MONTH_PARTITIONS
from fizzlake.session import map_concurrently
from fizzlake.silver.channels import add_trade_group, channel_lookup
from fizzlake.silver.cleaning import cast_sales
from fizzlake.silver.sales import aggregate_volume, with_report_names
from fizzlake.sources.delimited import read_delimited, write_delimited
from fizzlake.sources.storage import materialize

TOP_COUNT = 3


def rank_trade_groups(
    group_totals: DataFrame, within: Sequence[str] = ("region",)
) -> DataFrame:
    """Return the top trade groups by ``total_volume``, per region by default."""
    order_by = [F.desc("total_volume"), "trade_group"]
    top_groups = top_per_group(group_totals, within, order_by, TOP_COUNT, "sales_rank")
    return top_groups.select(*within, "sales_rank", "trade_group", "total_volume")


def pick_lowest_brands(brand_totals: DataFrame) -> DataFrame:
    """Return the brand with the lowest ``total_volume`` in each region."""
    return first_per_group(brand_totals, ["region"], ["total_volume", "brand_nm"])


def top_trade_groups(star: Star) -> DataFrame:
    """Return the top trade groups (question 1), ordered by region and descending total."""
    totals = _round_totals(
        star.volume_by(REGIONS, TRADE_GROUPS), "region", "trade_group"
    )
    return rank_trade_groups(totals).orderBy("region", "sales_rank")


def get_brand_monthly_totals(star: Star) -> DataFrame:
    """Return brand totals by stored year and month (question 2), ordered by brand and time."""
    keys = ("brand_nm", *MONTH_PARTITIONS)
    sales = star.volume_by(BRANDS, TIME).filter(all_not_null("sale_date", *keys))
    return aggregate_volume(sales, *keys, "month_name", keep_null_keys=True).orderBy(
        *keys
    )


def get_lowest_brands(star: Star) -> DataFrame:
    """Return each region's lowest-selling brand (question 3), ordered by region."""
    totals = _round_totals(star.volume_by(REGIONS, BRANDS), "region", "brand_nm")
    return pick_lowest_brands(totals).orderBy("region")


def answer_all(sales: DataFrame, month_columns: Sequence[str]) -> dict[str, DataFrame]:
    """Compute all three answers, sorted, in a single scan of denormalized sales."""
    grouping_sets = [
        ("region", "trade_group"),
        ("brand_nm", *month_columns),
        ("region", "brand_nm"),
    ]
    totals = materialize(
        with_report_names(sales)
        .groupingSets(
            grouping_sets, "region", "trade_group", "brand_nm", *month_columns
        )
        .agg(total("volume").alias("total_volume"))
    )
    # No grouping set is a subset of another, so filtering on non-null keys isolates its rows.
    by_trade_group, by_month, by_brand = (
        totals.filter(all_not_null(*keys)).select(*keys, "total_volume")
        for keys in grouping_sets
    )
    top_groups = rank_trade_groups(by_trade_group).orderBy("region", "sales_rank")
    return {
        "top_trade_groups": top_groups.drop("sales_rank"),
        "brand_month": by_month.orderBy("brand_nm", *month_columns),
        "lowest_brand": pick_lowest_brands(by_brand).orderBy("region"),
    }


def combine_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Union all answers, tagging each row with its ``question``. Missing columns are null."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.select(F.lit(question).alias("question"), "*")
            for question, df in answers.items()
        ),
    )
    return combined.select(*combined.drop("total_volume").columns, "total_volume")


def save_answers(answers: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each answer as CSV under its name, then read them back and return their union."""
    spark = next(iter(answers.values())).sparkSession

    def save_answer(question: str) -> DataFrame:
        write_delimited(answers[question], f"{output_dir}/{question}")
        return read_delimited(
            spark, f"{output_dir}/{question}", answers[question].schema
        )

    return combine_answers(
        dict(zip(answers, map_concurrently(spark, save_answer, answers)))
    )


def answer_from_product_star(star: ProductStar, output_dir: str) -> DataFrame:
    """Compute and save answers from the star's CSVs, using its date dimension's year and month."""
    return save_answers(answer_all(star.wide(), MONTH_PARTITIONS), output_dir)


def answer_from_raw(
    raw_sales: DataFrame, channel_groups: DataFrame, output_dir: str
) -> DataFrame:
    """Compute and save preliminary answers from uncleaned sales.

    Duplicates are included, and an unparseable volume counts as 0.
    """
    sales = add_trade_group(cast_sales(raw_sales), channel_lookup(channel_groups))
    sales = sales.withColumn("month_period", month_period("sale_date"))
    return save_answers(answer_all(sales, ["month_period"]), output_dir)


def get_monthly_range(answers: DataFrame) -> DataFrame:
    """Return the min and max monthly brand totals and the max month, for scaling chart axes."""
    return answers.filter(F.col("question") == "brand_month").agg(
        F.min("total_volume").alias("min_volume"),
        F.max("total_volume").alias("max_volume"),
        F.max("sale_month").alias("max_month"),
    )


def _round_totals(totals: DataFrame, *label_columns: str) -> DataFrame:
    """Round totals to cents and drop rows with null labels.

    Each label maps to exactly one dimension member, so no second aggregation is needed.
    """
    labelled = with_report_names(totals).filter(all_not_null(*label_columns))
    return labelled.select(*label_columns, cents("volume").alias("total_volume"))
