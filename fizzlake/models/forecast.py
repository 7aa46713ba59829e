"""Year-ahead forecast per brand: smoothed seasonality multiplied by damped yearly growth.

The model has a closed form, so all brands are fitted at once by aggregating twelve rows per
year. It uses daily sales rates to avoid bias from differing month lengths.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_index
from fizzlake.functions.money import cents, finite_or_null, precise_sum, total
from fizzlake.operators.joins import lookup_join, with_size_stats
from fizzlake.silver.sales import countable_sales

_MONTH_COLUMNS = ("brand_nm", "month_start", "actual_volume", "baseline_volume")


@dataclass(frozen=True)
class ForecastSettings:
    """Hyperparameters for the forecast model.

    - ``one_off_limit``: outliers are capped at this multiple of the brand's mean absolute sale.
    - ``min_comparable_months``: minimum months with sales for an earlier year to be included.
    - ``growth_limit``, ``growth_damping``: growth is clamped to this factor in either direction,
      then raised to this power.
    - ``yearly_decay``: weight of a year's seasonal pattern relative to the following year's.
    - ``month_weight``: fraction of a month's residual from the harmonic fit expected to recur.
    """

    one_off_limit: float = 20.0
    min_comparable_months: int = 6
    growth_limit: float = 2.0
    growth_damping: float = 0.8
    yearly_decay: float = 0.9
    month_weight: float = 0.3


def forecast_year(
    silver_df: DataFrame, start: date, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast twelve months from ``start`` (first of a month) for each brand with prior sales.

    The output also includes actuals and, as a baseline, the same month of the previous year. The
    forecast is fitted on all sales dated before ``start``, and only on those.
    """
    months_ahead = F.col("months_ahead")
    years_back = F.col("years_back")
    max_years_back = F.greatest(
        F.ceil(-F.col("first_month") / 12).cast("int"), F.lit(2)
    )
    years_df = (
        _build_brand_histories(silver_df, start, settings)
        .withColumn("years_back", F.explode(F.sequence(F.lit(2), max_years_back)))
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .select(
            "brand_nm",
            years_back,
            F.add_months(F.lit(start), months_ahead).alias("month_start"),
            _get_monthly_measure(months_ahead, "volume").alias("actual_volume"),
            _get_monthly_measure(months_ahead - 12, "volume").alias("baseline_volume"),
            _daily_rate(start, months_ahead - 12).alias("last_year"),
            _daily_rate(start, months_ahead - 12 * years_back).alias("earlier"),
        )
    )
    return _project_volume(_blend_years(years_df, settings), settings).select(
        *_MONTH_COLUMNS, "forecast_volume"
    )


def _build_brand_histories(
    silver_df: DataFrame, start: date, settings: ForecastSettings
) -> DataFrame:
    """Return each brand's first sales month and monthly totals up to a year after ``start``."""
    sales_df = countable_sales(silver_df, "brand_nm", "sale_date")
    limits_df = (
        sales_df.filter(F.col("sale_date") < start)
        .groupBy("brand_nm")
        .agg(cents(F.avg(F.abs("volume")) * settings.one_off_limit).alias("limit"))
    )
    month_offset = F.col("month")
    entry = F.when(
        month_offset < 12, F.struct(month_offset, F.struct("volume", "regular_volume"))
    )
    return (
        lookup_join(sales_df, with_size_stats(limits_df), ["brand_nm"], "inner")
        .groupBy(
            "brand_nm",
            (month_index("sale_date") - month_index(F.lit(start))).alias("month"),
        )
        .agg(
            total("volume").alias("volume"),
            precise_sum(_clamp("volume", -F.col("limit"), "limit")).alias(
                "regular_volume"
            ),
        )
        .groupBy("brand_nm")
        .agg(
            F.min(month_offset).alias("first_month"),
            F.map_from_entries(F.collect_list(entry)).alias("history"),
        )
    )


def _blend_years(years_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute ``growth`` and the weighted mean ``rate`` at last year's level per brand-month."""
    year_window = Window.partitionBy("brand_nm", "years_back")
    last_year = F.col("last_year")
    earlier = F.col("earlier")
    scale = F.col("scale")
    last_year_total = F.sum(F.when(earlier.isNotNull(), last_year)).over(year_window)
    earlier_total = F.sum(earlier).over(year_window)
    has_enough_months = (
        F.count_if(earlier != 0).over(year_window) >= settings.min_comparable_months
    )
    scaled_df = years_df.withColumn(
        "scale",
        F.when(
            has_enough_months & (earlier_total > 0),
            F.try_divide(last_year_total, earlier_total),
        ),
    )

    decay_factor = F.pow(settings.yearly_decay, F.col("years_back") - 1)
    weight = F.when((earlier * scale).isNotNull(), decay_factor)
    weighted_sum = last_year + F.zeroifnull(F.sum(weight * earlier * scale))
    return scaled_df.groupBy(*_MONTH_COLUMNS, last_year).agg(
        (weighted_sum / (1 + F.zeroifnull(F.sum(weight)))).alias("rate"),
        F.max(F.when(F.col("years_back") == 2, scale)).alias("growth"),
    )


def _project_volume(monthly_df: DataFrame, settings: ForecastSettings) -> DataFrame:
    brand_window = Window.partitionBy("brand_nm")
    rate = F.col("rate")
    bounds = F.lit(1 / settings.growth_limit), F.lit(settings.growth_limit)
    growth = F.pow(
        _clamp(F.coalesce("growth", F.lit(1.0)), *bounds), settings.growth_damping
    )
    angle = F.month("month_start") * (2 * math.pi / 12)
    harmonic_fit = F.avg(rate).over(brand_window)
    for component in (F.cos(angle), F.sin(angle)):
        harmonic_fit += 2 * F.avg(rate * component).over(brand_window) * component
    forecast_rate = (
        harmonic_fit + settings.month_weight * (rate - harmonic_fit)
    ) * growth
    volume = finite_or_null(forecast_rate * _days_in_month(F.col("month_start")))
    imputed_df = monthly_df.withColumn(
        "rate", F.coalesce(rate, F.avg("last_year").over(brand_window))
    )
    return imputed_df.withColumn(
        "forecast_volume", cents(F.greatest(volume, F.lit(0.0)))
    )


def _get_monthly_measure(month_offset: Column, measure: str) -> Column:
    return F.coalesce(F.col("history")[month_offset][measure], F.lit(0.0))


def _daily_rate(start: date, month_offset: Column) -> Column:
    """Return sales per day, or null before the brand's first sale (no seasonal signal yet)."""
    days = _days_in_month(F.add_months(F.lit(start), month_offset))
    return F.when(
        month_offset >= F.col("first_month"),
        _get_monthly_measure(month_offset, "regular_volume") / days,
    )


def _days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def _clamp(value: Column | str, low: Column | str, high: Column | str) -> Column:
    return F.least(F.greatest(value, low), high)
