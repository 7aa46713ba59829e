"""Tests for the sort order and output format of the business reports."""

import csv
from datetime import date
from pathlib import Path

import pytest

from fizzlake import Lake
from fizzlake.gold.job import build_star
from fizzlake.gold.queries import build_registered_star
from fizzlake.reports import answers, growth
from fizzlake.reports.warehouse import register_answer_views
from fizzlake.specs import build_spec_sql
from tests.rows import (
    create_bronze_df,
    create_channel_groups_df,
    make_raw_sale,
    create_silver_df,
    make_silver_sale,
)
from tests.support import assert_matches_sql, assert_rows_equal, list_data_files


@pytest.fixture(scope="module")
def star(spark):
    columns = (
        "btlr_org_lvl_c_desc",
        "trade_group_desc",
        "brand_nm",
        "sale_month",
        "volume",
    )
    sales = [
        ("SOUTH", "RETAIL", "FIG", 4, -1.0),
        ("NORTH", "b", "FIG", 2, 0.1),
        ("NORTH", "b", "FIG", 2, 0.2),
        ("NORTH", "B", "LIME", 12, 0.3),
        ("NORTH", "a", "LIME", 12, 0.3),
        ("NORTH", "z", "LIME", 12, 9.0),
        ("NORTH", None, "APPLE", None, 0.3),
    ]
    silver_df = create_silver_df(
        spark, *(make_silver_sale(**dict(zip(columns, sale))) for sale in sales)
    )
    return build_star(Lake.scratch(spark), silver_df)


def read_csv_rows(directory: Path) -> list[list[str]]:
    files = sorted(list_data_files(directory, "*.csv"))
    return [row for file in files for row in csv.reader(file.read_text().splitlines())]


def test_top_trade_groups_are_sorted_and_tie_on_rounded_totals(star):
    assert answers.top_trade_groups(star).collect() == [
        ("NORTH", 1, "z", 9.0),
        ("NORTH", 2, "B", 0.3),
        ("NORTH", 3, "a", 0.3),
        ("SOUTH", 1, "RETAIL", -1.0),
    ]


def test_brand_monthly_totals_are_sorted_by_month_number(star):
    assert answers.get_brand_monthly_totals(star).collect() == [
        ("FIG", 2023, 2, "February", 0.3),
        ("FIG", 2023, 4, "April", -1.0),
        ("LIME", 2023, 12, "December", 9.6),
    ]


def test_lowest_brands_handles_ties_and_negative_totals(star):
    lowest_brands = answers.get_lowest_brands(star).collect()
    assert lowest_brands == [("NORTH", "APPLE", 0.3), ("SOUTH", "FIG", -1.0)]


def test_null_members_in_null_safe_star_do_not_affect_reports(lake, awkward_dir):
    star = build_registered_star(lake, awkward_dir, null_safe=True)
    reports = {
        "top_trade_groups_per_region": answers.top_trade_groups(star),
        "brand_sales_per_month": answers.get_brand_monthly_totals(star),
        "lowest_brand_per_region": answers.get_lowest_brands(star),
        "warehouse_answers": answers.combine_answers(
            register_answer_views(lake.catalog)
        ),
    }
    for name, report_df in reports.items():
        assert_matches_sql(report_df, awkward_dir, build_spec_sql(name))


def test_raw_reports_include_duplicates_and_are_written_sorted_with_headers(
    spark, tmp_path
):
    bronze_df = create_bronze_df(
        spark,
        make_raw_sale(brand_nm="ZEST", volume="n/a"),
        make_raw_sale(),
        make_raw_sale(),
    )
    answers.answer_from_raw(bronze_df, create_channel_groups_df(spark), str(tmp_path))
    assert read_csv_rows(tmp_path / "brand_month") == [
        ["brand_nm", "month_period", "total_volume"],
        [" QUINCE", "2025-03", "21.0"],
        ["ZEST", "2025-03", "0.0"],
    ]
    assert read_csv_rows(tmp_path / "lowest_brand")[1:] == [["NORTH", "ZEST", "0.0"]]
    assert read_csv_rows(tmp_path / "top_trade_groups")[1:] == [
        ["NORTH", "ON THE GO", "21.0"]
    ]


def test_month_without_sales_ends_growth_streak(spark):
    months = [date(2022, 11, 1), date(2022, 12, 1), date(2023, 1, 1), date(2023, 3, 1)]
    sales = (
        make_silver_sale(sale_date=day, volume=float(n)) for n, day in enumerate(months)
    )
    summary_df = growth.summarize_growth(create_silver_df(spark, *sales))
    assert_rows_equal(
        summary_df, [(" QUINCE", 4, 0.0, 3.0, date(2023, 3, 1), 2, False)]
    )
