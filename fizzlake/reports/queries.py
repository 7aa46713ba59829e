"""Business reports over a data directory. Star schemas are built in a scratch lake as needed."""

from pyspark.sql import DataFrame, SparkSession

from fizzlake.gold.queries import build_registered_star, build_product_star
from fizzlake.lake import Lake
from fizzlake.reports import answers, growth, markets, rankings, warehouse
from fizzlake.silver.channels import channel_lookup
from fizzlake.sources.inputs import read_input


def top_trade_groups_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling trade groups per region from the gold star schema."""
    return answers.top_trade_groups(
        build_registered_star(Lake.scratch(spark), data_dir)
    )


def brand_sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's sales by stored year and month from the gold star schema."""
    return answers.get_brand_monthly_totals(
        build_registered_star(Lake.scratch(spark), data_dir)
    )


def lowest_brand_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-selling brand per region from the gold star schema."""
    return answers.get_lowest_brands(
        build_registered_star(Lake.scratch(spark), data_dir)
    )


def warehouse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the three business questions using the SQL views on the gold star schema."""
    lake = Lake.scratch(spark)
    build_registered_star(lake, data_dir)
    return answers.combine_answers(warehouse.register_answer_views(lake.catalog))


def stored_star_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the three business questions from the product star schema CSVs; save the results."""
    lake = Lake.scratch(spark)
    star = build_product_star(lake, data_dir)
    return answers.answer_from_product_star(star, lake.path("answers"))


def monthly_answer_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of the saved monthly brand results across all brands and years."""
    return answers.get_monthly_range(stored_star_answers(spark, data_dir))


def direct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the three business questions from uncleaned raw sales and save the results."""
    return answers.answer_from_raw(
        read_input(spark, data_dir, "sales_bronze"),
        read_input(spark, data_dir, "channel_groups"),
        Lake.scratch(spark).path("answers"),
    )


def region_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total sales."""
    return rankings.rank_regions(read_input(spark, data_dir, "sales_silver"))


def brand_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by total sales, including their sale date range and month and region counts."""
    return rankings.rank_brands(read_input(spark, data_dir, "sales_silver"))


def trade_group_rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions where each trade group ranks first, second or third."""
    return rankings.count_trade_group_ranks(read_input(spark, data_dir, "sales_silver"))


def lowest_brand_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions where each brand has the lowest sales."""
    return rankings.summarize_lowest_brands(read_input(spark, data_dir, "sales_silver"))


def product_extremes_per_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three products per channel and month."""
    return rankings.product_extremes(read_input(spark, data_dir, "sales_bronze"))


def brand_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's month-over-month change in sales."""
    return growth.compute_month_over_month(read_input(spark, data_dir, "sales_silver"))


def brand_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each brand's longest growth streak and whether it grew every month."""
    return growth.summarize_growth(read_input(spark, data_dir, "sales_silver"))


def brand_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's seasonal index by month of the year."""
    return growth.compute_seasonal_indexes(read_input(spark, data_dir, "sales_silver"))


def brand_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear sales trend for each brand and region."""
    return growth.fit_trend_lines(read_input(spark, data_dir, "sales_silver"))


def channel_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales by region and channel."""
    channels = channel_lookup(read_input(spark, data_dir, "channel_groups"))
    return markets.compute_channel_mix(
        read_input(spark, data_dir, "sales_bronze"), channels
    )


def brand_region_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's regional and overall shares, and flag regions where it has no sales."""
    return markets.compute_brand_strength(read_input(spark, data_dir, "sales_silver"))


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold in each region."""
    return markets.estimate_assortment_sizes(
        read_input(spark, data_dir, "sales_bronze")
    )
