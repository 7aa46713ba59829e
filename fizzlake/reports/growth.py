"""Monthly growth, seasonality and trend reports by brand.

Sales are aggregated by month first, so each brand's window partition has one row per calendar
month, regardless of the number of sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_index
from fizzlake.functions.money import cents
from fizzlake.silver.sales import countable_sales, aggregate_volume


def compute_monthly_totals(silver: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_volume`` by ``keys`` and month of ``sale_date``, for months with sales."""
    sales = countable_sales(silver, "sale_date", *keys)
    return aggregate_volume(sales, *keys, "month_start", keep_null_keys=True)


def compute_month_over_month(silver: DataFrame) -> DataFrame:
    """Compute month-over-month change per brand; null if the previous month had no sales."""
    brand_window = Window.partitionBy("brand_nm").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(brand_window) == F.add_months(
        "month_start", -1
    )
    volume_change = F.col("volume_change")
    return (
        compute_monthly_totals(silver, "brand_nm")
        .withColumn(
            "previous_volume",
            F.when(is_consecutive, F.lag("total_volume").over(brand_window)),
        )
        .withColumn(
            "volume_change", cents(F.col("total_volume") - F.col("previous_volume"))
        )
        .withColumn(
            "growth_rate", F.try_divide(volume_change, F.abs("previous_volume"))
        )
        .withColumn("grew", volume_change > 0)
    )


def summarize_growth(silver: DataFrame) -> DataFrame:
    """Return each brand's min and max monthly totals, best month and longest growth streak."""
    brand_window = Window.partitionBy("brand_nm").orderBy("month_start")
    month_idx = month_index("month_start")
    last_reset_idx = F.max(F.when(~F.col("grew").eqNullSafe(True), month_idx)).over(
        brand_window
    )
    month_count = F.col("month_count")
    longest_streak = F.col("longest_streak")
    return (
        compute_month_over_month(silver)
        .withColumn("streak", (month_idx - last_reset_idx).cast("long"))
        .groupBy("brand_nm")
        .agg(
            F.count("*").alias("month_count"),
            F.min("total_volume").alias("min_volume"),
            F.max("total_volume").alias("max_volume"),
            F.min(F.struct(-F.col("total_volume"), "month_start")).month_start.alias(
                "best_month"
            ),
            F.max("streak").alias("longest_streak"),
        )
        .withColumn(
            "steady_growth", (month_count > 1) & (longest_streak == month_count - 1)
        )
    )


def compute_seasonal_indexes(silver: DataFrame) -> DataFrame:
    """Compute each brand's mean total per month of the year relative to its overall mean."""
    brand_window = Window.partitionBy("brand_nm")
    overall_mean = cents(F.sum("volume").over(brand_window)) / F.sum("year_count").over(
        brand_window
    )
    mean_volume = F.col("volume") / F.col("year_count")
    return (
        compute_monthly_totals(silver, "brand_nm")
        .groupBy("brand_nm", F.month("month_start").alias("month_no"))
        .agg(
            F.count("*").alias("year_count"),
            cents(F.sum("total_volume")).alias("volume"),
        )
        .withColumn("mean_volume", mean_volume)
        .withColumn(
            "seasonal_index", F.when(overall_mean > 0, mean_volume / overall_mean)
        )
        .drop("volume")
    )


def fit_trend_lines(silver: DataFrame) -> DataFrame:
    """Fit a least-squares line to the monthly totals of each brand and region.

    ``slope`` is in dollars per month and ``intercept`` is the fitted value for the first month.
    """
    month_idx = month_index("month_start")
    month_count = F.count("*")
    slope = F.regr_slope("total_volume", month_idx)
    mean_month_offset = (
        F.sum(month_idx) - month_count * F.min(month_idx)
    ) / month_count
    return (
        compute_monthly_totals(silver, "brand_nm", "region")
        .groupBy("brand_nm", "region")
        .agg(
            month_count.alias("month_count"),
            slope.alias("slope"),
            (F.avg("total_volume") - slope * mean_month_offset).alias("intercept"),
        )
    )
