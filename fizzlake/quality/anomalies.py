"""Detect volume anomalies in silver. They are reported for review, not excluded from totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.money import cents, total
from fizzlake.operators.joins import lookup_join, with_size_stats
from fizzlake.operators.quantiles import compute_exact_quantiles
from fizzlake.silver.sales import countable_sales

# Tukey's "far out" fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def negative_volumes(silver: DataFrame) -> DataFrame:
    """Summarize returns (negative volumes) against gross and net volume per brand and region."""
    volume = F.col("volume")
    return (
        countable_sales(silver)
        .groupBy("brand_nm", "region")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(volume < 0).alias("negative_rows"),
            total(F.greatest(volume, F.lit(0.0))).alias("gross_volume"),
            total(F.least(volume, F.lit(0.0))).alias("negative_volume"),
            total(volume).alias("net_volume"),
        )
        .withColumn("negative_share", F.col("negative_rows") / F.col("row_count"))
    )


def find_outliers(silver: DataFrame) -> DataFrame:
    """Return sales strictly outside their brand's Tukey fences, based on exact quartiles."""
    sales = countable_sales(silver, "brand_nm").select(
        "brand_nm", "sale_date", "region", "volume"
    )
    iqr_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = compute_exact_quantiles(
        sales, ["brand_nm"], "volume", q1=0.25, q3=0.75
    ).select(
        "brand_nm",
        cents(F.col("q1") - iqr_margin).alias("lower_fence"),
        cents(F.col("q3") + iqr_margin).alias("upper_fence"),
    )
    is_in_range = F.col("volume").between(F.col("lower_fence"), F.col("upper_fence"))
    return lookup_join(sales, with_size_stats(fences), ["brand_nm"], "inner").filter(
        ~is_in_range
    )


def estimate_volume_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of volume per region and trade group."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx(
        "volume", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        countable_sales(silver, "region", "trade_group")
        .groupBy("region", "trade_group")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
