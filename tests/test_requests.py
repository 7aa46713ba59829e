"""Tests for requests that process one feed into one layer. The invalid files are synthetic test data."""

import pytest

from fizzlake.control.config import ConfigurationNotFound, find_item
from fizzlake.plans.queries import layer_request_run
from fizzlake.plans.requests import INPUT_NOT_PASSED, Outcome, RequestProcessor
from fizzlake.quality.gates import QUALITY_FAILURE, rule_results
from fizzlake.schemas import CONTROL_ITEMS_SCHEMA
from fizzlake.sources import storage
from fizzlake.specs import build_spec_sql
from tests.awkward_data import make_column_mapping
from tests.rows import create_df, make_sales_file, make_sales_line, write_files
from tests.support import assert_rows_equal, run_sql

LAYERS = ("Bronze", "Silver", "Gold")
STOCK_CSV = "Depot,Qty\nA,1\nA,1\nB,many\n,3\n"
DEPOT = {
    "table_name": "depot",
    "bronze_path": "b/depot/",
    "silver_path": "s/depot/",
    "gold_path": "s3://g/depot/",
    "partition_columns": ["depot"],
    "quality_rules": {"critical_columns": ["depot"]},
    "schema_mapping": make_column_mapping(("qty", "integer")),
}


@pytest.fixture
def processor(lake, tmp_path, channels):
    def create_processor(control_item: dict) -> RequestProcessor:
        control_df = create_df(lake.spark, [control_item], CONTROL_ITEMS_SCHEMA)
        return RequestProcessor(lake, str(tmp_path), control_df, channels)

    return create_processor


def test_find_item_is_case_sensitive(spark):
    control_df = create_df(spark, [DEPOT], CONTROL_ITEMS_SCHEMA)
    assert find_item(control_df, "depot").bronze_path == "b/depot/"
    with pytest.raises(ConfigurationNotFound):
        find_item(control_df, "Depot")


def test_generic_feed_writes_each_layer_to_configured_path(lake, processor, tmp_path):
    write_files(tmp_path, {"depot/a.csv": STOCK_CSV, "other/a.csv": STOCK_CSV})
    requests = zip((300, 5_000, 15_000), LAYERS)
    assert [processor(DEPOT).process("depot", *request) for request in requests] == [
        ("Bronze", "success", None, "small", "Structural and Schema Validation", 4),
        ("Silver", "success", None, "medium", "Completeness and Consistency", 2),
        ("Gold", "success", None, "large", "Accuracy and Business Rules", 1),
    ]
    assert lake.read(lake.path("b/depot")).filter("NOT is_header").count() == 4
    assert_rows_equal(
        lake.read(lake.path("s/depot")).select("depot", "qty"), [("A", 1), ("B", None)]
    )
    for path_or_table in (lake.path("g/depot"), "depot_gold"):
        assert_rows_equal(lake.read(path_or_table), [("A", 1)])


@pytest.mark.parametrize("failing", range(3), ids=LAYERS)
def test_failed_check_blocks_publishing_and_downstream_layers(
    lake, processor, tmp_path, failing
):
    write_files(tmp_path, {"depot/a.csv": STOCK_CSV})
    control_item = DEPOT | {
        "data_quality_rules": {LAYERS[failing].lower(): ['IsComplete "Fill"', None]}
    }
    messages = [
        processor(control_item).process("depot", 1, layer).message for layer in LAYERS
    ]
    assert messages == [None] * failing + [QUALITY_FAILURE] + [INPUT_NOT_PASSED] * (
        2 - failing
    )
    published = [
        storage.exists(lake.spark, lake.path(f"{folder}/depot")) for folder in "bsg"
    ]
    assert published == [layer < failing for layer in range(3)]
    failed_rules_df = rule_results(lake).read().filter("NOT passed").select("rule_text")
    assert_rows_equal(failed_rules_df, [('IsComplete "fill"',)])


def test_sales_feed_respects_config_and_invalid_file_leaves_gold_unchanged(
    lake, processor, tmp_path
):
    sales_processor = processor(
        {"table_name": "sales_eu", "quality_rules": {"remove_duplicates": False}}
    )
    write_files(
        tmp_path,
        {"sales_eu/a.tsv": make_sales_file(make_sales_line(), make_sales_line())},
    )
    assert [
        sales_processor.process("sales_eu", 1, layer).message for layer in LAYERS
    ] == [None] * 3

    write_files(
        tmp_path,
        {"sales_eu/b.tsv": make_sales_file(make_sales_line(trade_chnl_desc="YACHT"))},
    )
    outcomes = [sales_processor.process("sales_eu", 1, layer) for layer in LAYERS]
    assert [(outcome.message, outcome.record_count) for outcome in outcomes] == [
        (None, 3),
        (QUALITY_FAILURE, 3),
        (INPUT_NOT_PASSED, 0),
    ]
    assert lake.catalog.read("sales_eu_silver").count() == 2
    assert lake.of_feed("sales_eu").catalog.read("fact_sales").count() == 2


@pytest.mark.parametrize(
    ("feed", "layer", "message"),
    [
        ("sales_new", "Bronze", "No configuration found"),
        ("depot", "Platinum", "Unknown layer"),
        ("depot", "Gold", INPUT_NOT_PASSED),
    ],
)
def test_rejected_request_runs_no_jobs_or_checks(lake, processor, feed, layer, message):
    assert processor(DEPOT).process(feed, 100, layer) == Outcome(
        layer, "failed", message
    )
    assert not storage.exists(lake.spark, lake.root)


def test_bronze_check_covers_all_lines_of_requested_feed(spark, sample_dir):
    (expected,) = run_sql(
        sample_dir,
        f"SELECT count(*) AS lines FROM ({build_spec_sql('landing_to_bronze')}) "
        "JOIN landing_files USING (file_id) WHERE table_name = 'sales_data'",
    ).to_pylist()
    bronze, silver, gold = layer_request_run(spark, sample_dir).collect()
    assert (
        expected["lines"]
        == bronze.record_count
        >= silver.record_count
        >= gold.record_count
    )
    for upstream, downstream in ((bronze, silver), (silver, gold)):
        assert (downstream.message == INPUT_NOT_PASSED) == (upstream.status == "failed")
