"""Compare approximate aggregations with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from fizzlake.quality.queries import approx_bronze_profile, approx_volume_quantiles
from fizzlake.reports.queries import approx_assortment_counts
from fizzlake.schemas import PRODUCT_COLUMNS, SALES_COLUMNS
from fizzlake.specs import build_spec_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, min(exact, 2))


def test_column_profiles_are_within_tolerance(spark, data_dir):
    profiles = {
        column: stats
        for column, *stats in collect_sorted_rows(
            approx_bronze_profile(spark, data_dir)
        )
    }
    assert set(profiles) == set(SALES_COLUMNS)
    for column, (*metrics, approx_distinct) in profiles.items():
        null_count_sql = f"count(*) - count({column})"
        metrics_sql = f"count(*), {null_count_sql}, max(length({column})), count(DISTINCT {column})"
        ((*expected_metrics, exact_distinct),) = collect_sorted_rows(
            run_sql(data_dir, f"SELECT {metrics_sql} FROM sales_bronze")
        )
        assert metrics == expected_metrics and is_within_tolerance(
            approx_distinct, exact_distinct
        ), column


def test_assortment_counts_are_within_tolerance(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""
        SELECT btlr_org_lvl_c_desc, period, count(*), count(DISTINCT ({", ".join(PRODUCT_COLUMNS)}))
        FROM (
            SELECT *, unnest([strftime(day, '%Y-%m'), 'all']) AS period
            FROM ({build_spec_sql("judged_sales")})
        )
        WHERE btlr_org_lvl_c_desc IS NOT NULL AND day IS NOT NULL GROUP BY ALL
        """,
    )
    approx_rows = collect_sorted_rows(approx_assortment_counts(spark, data_dir))
    for actual, expected in zip(
        approx_rows, collect_sorted_rows(exact_table), strict=True
    ):
        assert actual[:3] == expected[:3] and is_within_tolerance(
            actual[3], expected[3]
        )


def test_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        "SELECT region, trade_group, list(volume ORDER BY volume)"
        f" FROM ({build_spec_sql('countable_sales')})"
        " WHERE region IS NOT NULL AND trade_group IS NOT NULL GROUP BY ALL",
    )
    approx_rows = collect_sorted_rows(approx_volume_quantiles(spark, data_dir))
    for actual, (region, trade_group, volumes) in zip(
        approx_rows, collect_sorted_rows(exact_table), strict=True
    ):
        row_count = len(volumes)
        assert actual[:3] == (region, trade_group, row_count)
        for quantile, estimate in zip((0.01, 0.5, 0.99), actual[3:], strict=True):
            min_rank = bisect_left(volumes, estimate) + 1
            max_rank = bisect_right(volumes, estimate)
            tolerance = 1 + 0.002 * row_count
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )
