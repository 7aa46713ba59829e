"""Tests that evaluate the models on held-out data and synthetic patterns."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fizzlake.models import queries
from fizzlake.models.forecast import forecast_year
from fizzlake.models.identity import find_identity_groups
from fizzlake.models.imputation import impute_trade_groups
from fizzlake.models.segments import segment_brands
from fizzlake.sources.inputs import read_input
from fizzlake.specs import build_spec_sql
from tests.rows import (
    create_bronze_df,
    make_raw_sale,
    create_silver_df,
    make_silver_sale,
    parse_utc,
)
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

START = date(2024, 1, 1)
SALES = f"({build_spec_sql('countable_sales')})"


def test_large_brand_forecasts_beat_prior_year_baseline(spark, large_dir):
    large_brands = run_sql(
        large_dir,
        f"SELECT brand_nm FROM {SALES} WHERE sale_date < '{START}'"
        " GROUP BY 1 HAVING count(*) >= 2000",
    )
    forecasts = (
        queries.brand_month_forecast(spark, large_dir)
        .toPandas()
        .merge(large_brands.to_pandas())
    )
    errors = forecasts[["forecast_volume", "baseline_volume"]].sub(
        forecasts.actual_volume, axis=0
    )
    assert 0 < errors.forecast_volume.abs().sum() < errors.baseline_volume.abs().sum()


def test_forecasts_include_correct_actual_and_baseline_totals(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        f"""
        SELECT brand_nm, make_date(2024, number, 1) AS month,
            round(sum(if(month_start = make_date(2024, number, 1), volume, 0)), 2),
            round(sum(if(month_start = make_date(2023, number, 1), volume, 0)), 2)
        FROM {SALES}, range(1, 13) AS months(number) WHERE brand_nm IS NOT NULL
        GROUP BY 1, 2 HAVING min(sale_date) < '{START}'
        """,
    )
    forecasts = queries.brand_month_forecast(spark, awkward_dir).toArrow()
    assert_rows_equal(
        forecasts.drop_columns("forecast_volume"), collect_sorted_rows(expected)
    )
    assert np.isfinite(forecasts["forecast_volume"].to_numpy()).all()


def test_future_sales_do_not_leak_into_forecast(spark, sample_dir):
    silver_df = read_input(spark, sample_dir, "sales_silver")
    expected_df = forecast_year(
        silver_df.where(F.col("sale_date") < START), START
    ).drop("actual_volume")
    assert_rows_equal(
        forecast_year(silver_df, START).drop("actual_volume"),
        collect_sorted_rows(expected_df),
    )


def test_forecast_uses_seasonality_from_three_years_earlier(spark):
    def forecast_july(july_2021_volume: float) -> float:
        months = [
            date(year, month, 1)
            for year in (2021, 2022, 2023)
            for month in range(1, 13)
        ]
        volumes = dict.fromkeys(months, 100.0) | {date(2021, 7, 1): july_2021_volume}
        sales = (
            make_silver_sale(sale_date=day, volume=volume)
            for day, volume in volumes.items()
        )
        forecast_df = forecast_year(create_silver_df(spark, *sales), START)
        return forecast_df.where("month(month_start) = 7").first().forecast_volume

    assert forecast_july(100.0) == pytest.approx(100, rel=0.03)
    assert forecast_july(400.0) > 120


def test_segments_are_compact_and_assign_brands_to_nearest_centroid(spark, large_dir):
    channel_mix = run_sql(
        large_dir,
        f"SELECT brand_nm, trade_group, sum(volume) AS volume, count(*) AS sales FROM {SALES} "
        "WHERE volume > 0 AND brand_nm IS NOT NULL AND trade_group IS NOT NULL GROUP BY ALL",
    ).to_pandas()
    brands = (
        queries.brand_channel_segments(spark, large_dir)
        .toPandas()
        .set_index("brand_nm")
    )
    assert (
        brands.row_count.to_dict()
        == channel_mix.groupby("brand_nm").sales.sum().to_dict()
    )
    assert (brands.segment_no.isna() == (brands.row_count < 30)).all()

    segments = brands.segment_no.dropna().astype(int)
    volumes = channel_mix.pivot(
        index="brand_nm", columns="trade_group", values="volume"
    ).fillna(0)
    profiles = volumes.div(volumes.sum(axis=1), axis=0).loc[segments.index]
    centroids = profiles.groupby(segments).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[range(len(segments)), segments].sum()
        <= total_sum_of_squares / 2
    )


def test_brands_with_same_channel_mix_share_a_segment(spark):
    channel_mixes = {"SMALL": (0.1, 0.2), "LARGE": (0.7, 1.4), "OTHER": (1.0, 1.0)}
    sales = [
        make_silver_sale(brand_nm=brand, trade_group_desc=group, volume=volume)
        for brand, volumes in channel_mixes.items()
        for group, volume in zip("AB", volumes)
    ]
    segments_df = segment_brands(
        create_silver_df(spark, *sales, make_silver_sale(brand_nm="RARE")), min_rows=2
    )
    segments = {row.brand_nm: row.segment_no for row in segments_df.collect()}
    assert segments["SMALL"] == segments["LARGE"] == 1 - segments["OTHER"]
    assert segments["RARE"] is None


def test_imputation_accuracy_meets_channel_group_mode_baseline(spark, large_dir):
    (baseline,) = run_sql(
        large_dir,
        f"""
        WITH sales AS (
            SELECT chnl_group, trade_group_desc AS known,
                   known IS NOT NULL AND loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' AS learned
            FROM sales_bronze LEFT JOIN ({build_spec_sql("channel_lookup")}) USING (trade_chnl_desc)
        ), usual AS (
            SELECT chnl_group AS class, mode(known) AS guess FROM sales WHERE learned GROUP BY 1
        )
        SELECT count(*) AS row_count, count_if(known = guess) / count(known) AS accuracy
        FROM sales LEFT JOIN usual ON class IS NOT DISTINCT FROM chnl_group WHERE NOT learned
        """,
    ).to_pylist()
    predictions = queries.trade_group_imputation(spark, large_dir).toPandas()
    assert (
        predictions.predicted_group.count() == len(predictions) == baseline["row_count"]
    )
    held_out = predictions.dropna()
    assert (held_out.predicted_group == held_out.known_group).mean() >= baseline[
        "accuracy"
    ] - 0.005


@pytest.mark.parametrize("later_channel", ["KIOSK", "CANTEEN"])
def test_imputation_backs_off_and_ignores_labels_after_cutoff(
    spark, channels, later_channel
):
    training_rows = [make_raw_sale()] * 30 + [
        make_raw_sale(brand_nm="STOUT", trade_chnl_desc="TAVERN")
    ] * 12
    holdout_fields = {
        "loaded_at": parse_utc("2025-12-01"),
        "trade_chnl_desc": later_channel,
    }
    holdout_cases = [{"brand_nm": "STOUT"}, {"brand_nm": "NEW"}, {"chnl_group": None}]
    bronze_df = create_bronze_df(
        spark,
        *(make_raw_sale(**holdout_fields, **sale) for sale in holdout_cases),
        *training_rows,
    )
    predictions_df = impute_trade_groups(
        bronze_df, channels, parse_utc("2025-10-01")
    ).drop("known_group")
    assert_rows_equal(
        predictions_df, [(1, "HOSPITALITY"), (2, "ON THE GO"), (3, "ON THE GO")]
    )


def test_brand_identity_is_resolved_across_name_and_code_changes(spark):
    pairs = [
        ("3", "OLD"),
        ("3", "NEW"),
        ("2", "NEW"),
        ("2", "NEWER"),
        ("1", "NEWER"),
        ("OLD", "3"),
    ]
    sales = (
        make_raw_sale(ce_brand_flvr=code, brand_nm=name)
        for code, name in [*pairs, (" ", "OLD")]
    )
    expected = [(*pair, "1", 5, 1) for pair in pairs[:-1]] + [("OLD", "3", "OLD", 1, 1)]
    assert_rows_equal(find_identity_groups(create_bronze_df(spark, *sales)), expected)
