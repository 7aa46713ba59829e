"""Test each registered query against its SQL specification on sample, edge-case and empty data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fizzlake.registry import discover_queries
from fizzlake.specs import build_spec_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()
# Approximations, models and pipeline runs with no SQL equivalent. Other test modules check their results.
QUERIES_WITHOUT_SQL = {
    "approx_assortment_counts",
    "approx_bronze_profile",
    "approx_volume_quantiles",
    "brand_channel_segments",
    "brand_month_forecast",
    "layer_request_run",
    "quality_rule_recommendation",
    "trade_group_imputation",
}
# Non-deterministic columns, excluded from the comparison.
IGNORED_COLUMNS = {
    "silver_to_gold": ["sales_id"],
    "stream_gold_star": ["sales_id"],
    "stream_landing_to_gold": ["sales_id"],
    "silver_lineage_flags": ["processed_timestamp"],
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases' queries concurrently, since a single query leaves most cores idle."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    if "TEST_DATA_DIR" not in os.environ:
        cases = [case for case in cases if case["folder"] != "sample_dir"]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            lambda query, data_dir: query(spark, data_dir).toArrow(),
            QUERIES[case["name"]],
            request.getfixturevalue(case["folder"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_spec(request, results, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = results[name, folder].result()
    if "sales_id" in actual.column_names:
        assert len(actual["sales_id"].drop_null().unique()) == actual.num_rows
    if name in QUERIES_WITHOUT_SQL:
        assert actual.num_rows > 0 or folder == "empty_dir"
    else:
        deterministic_result = actual.drop_columns(IGNORED_COLUMNS.get(name, []))
        assert_matches_sql(deterministic_result, data_dir, build_spec_sql(name))
