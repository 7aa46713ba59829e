"""Tests for data quality rules, quality gates and quarantine."""

import pytest
from pyspark.sql import functions as F

from fizzlake.gold.dimensions import BRANDS
from fizzlake.gold.job import build_star
from fizzlake.gold.star import Star
from fizzlake.quality import gates, rules
from fizzlake.quality.accounting import find_discarded_duplicates
from fizzlake.quality.profiling import recommend_rules
from fizzlake.quality.quarantine import QUARANTINED_SALES_SCHEMA, split_sales
from fizzlake.schemas import SALE_SCHEMA, SALES_BRONZE_SCHEMA, SALES_COLUMNS
from fizzlake.sources.inputs import read_input
from tests.rows import (
    create_bronze_df,
    create_df,
    make_raw_sale,
    create_silver_df,
    make_silver_sale,
)
from tests.support import (
    assert_rows_equal,
    get_logged_runs,
    get_physical_plan,
    collect_sorted_rows,
)


def get_failed_rules(gate_result: gates.GateResult):
    return gate_result.results.filter("NOT passed").select(
        "rule_set", "rule_text", "failing_rows"
    )


@pytest.mark.parametrize(
    ("text", "rule"),
    [
        ("ColumnCount > 12", rules.Rule("ColumnCount", "*", "12")),
        (' IsComplete "DATE" ', rules.Rule("IsComplete", "sale_date")),
        (
            'ColumnDataType "$ Volume" = "double"',
            rules.Rule("ColumnDataType", "volume", "double"),
        ),
        ("ColumnCount >= 1", rules.Rule("unknown", "*", "ColumnCount >= 1")),
    ],
)
def test_rule_text_parses_and_round_trips(text, rule):
    assert rules.Rule.from_text(text) == rules.Rule.from_text(rule.text) == rule


def test_rules_are_evaluated_in_single_scan_with_column_pruning(spark, sample_dir):
    results_df = rules.evaluate(
        read_input(spark, sample_dir, "sales_bronze"), rules.BRONZE_RULES
    )
    plan = get_physical_plan(results_df)
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<sale_date:string,brand_nm:string>" in plan


def test_raw_strings_are_validated_by_value_and_unevaluable_rules_fail(spark):
    expected_failures = {
        'ColumnDataType "qty" = "integer"': 2,
        'ColumnDataType "qty" = "double"': 1,
        'IsComplete "qty"': 1,
        'IsComplete "absent"': 4,
        "ColumnCount > 0": 0,
        "ColumnCount > 1": 4,
        'IsUnique "qty"': 4,
    }
    raw_df = create_df(spark, [("1",), ("1.5",), ("",), (None,)], "qty string")
    rule_set = rules.RuleSet(
        "bronze", "own", tuple(map(rules.Rule.from_text, expected_failures))
    )
    results_df = rules.evaluate(raw_df, rule_set).select("rule_text", "failing_rows")
    assert_rows_equal(results_df, list(expected_failures.items()))


def test_every_check_is_stored_and_logged(lake):
    def passes_bronze_check(brand: str | None) -> bool:
        bronze_df = create_bronze_df(
            lake.spark, make_raw_sale(), make_raw_sale(brand_nm=brand)
        )
        return gates.check_bronze(lake, "sales_eu", bronze_df).passed

    assert [passes_bronze_check(" "), passes_bronze_check(None)] == [True, False]
    assert gates.rule_results(lake).read().count() == 2 * len(rules.BRONZE_RULES.rules)
    assert get_logged_runs(lake) == [
        ("bronze", "completed", 2, None),
        ("bronze", "failed", 0, "Data Quality check failed"),
    ]


def test_silver_check_detects_schema_drift(lake):
    silver_df = create_silver_df(lake.spark, make_silver_sale(volume=None))
    assert gates.check_silver(lake, "sales_eu", silver_df).passed
    drifted_df = silver_df.withColumn("volume", F.lit("1.5")).drop("sale_day")
    assert_rows_equal(
        get_failed_rules(gates.check_silver(lake, "sales_eu", drifted_df)),
        [
            ("sales", 'ColumnDataType "volume" = "double"', 1),
            ("schema", 'ColumnDataType "volume" = "double"', 1),
            ("schema", 'ColumnDataType "sale_day" = "integer"', 1),
        ],
    )


def test_gold_check_detects_orphaned_foreign_key(lake):
    star = build_star(lake, create_silver_df(lake.spark, make_silver_sale()))
    assert gates.check_gold(lake, "sales_eu", star).passed
    invalid_star = Star(
        star.facts, {**star.dimensions, BRANDS: star.dimensions[BRANDS].limit(0)}
    )
    gate_result = gates.check_gold(lake, "sales_eu", invalid_star)
    assert_rows_equal(
        get_failed_rules(gate_result), [("wide", 'IsComplete "brand_nm"', 1)]
    )


def test_invalid_row_blocks_its_entire_load_but_not_other_loads(lake):
    sales = (
        make_raw_sale(volume="n/a"),
        make_raw_sale(load_id=2),
        make_raw_sale(load_id=2, sale_date=None),
    )
    promoted = lake.table("promoted", SALES_BRONZE_SCHEMA)
    held = lake.table("held", SALES_BRONZE_SCHEMA)
    gates.gate_loads(create_bronze_df(lake.spark, *sales), promoted, held)
    assert_rows_equal(promoted.read().select("row_id"), [(1,)])
    assert_rows_equal(held.read().select("row_id"), [(2,), (3,)])


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    """Spark's hash function skips nulls, so these two distinct rows have the same hash."""
    first = make_raw_sale(pkg_cat="X", pkg_cat_desc=None)
    second = make_raw_sale(pkg_cat=None, pkg_cat_desc="X")
    duplicates_df = find_discarded_duplicates(
        create_bronze_df(spark, first, second, second)
    )
    assert_rows_equal(
        duplicates_df.select("row_id", "kept_row_id", "copy_count"), [(3, 2, 2)]
    )


def test_union_of_valid_and_quarantined_rows_equals_input(lake, awkward_dir):
    bronze_df = read_input(lake.spark, awkward_dir, "sales_bronze")
    valid = lake.table("good", SALES_BRONZE_SCHEMA)
    quarantine = lake.table("bad", QUARANTINED_SALES_SCHEMA)
    split_sales(bronze_df, valid, quarantine)
    assert_rows_equal(
        valid.read().union(quarantine.read().drop("reasons")),
        collect_sorted_rows(bronze_df),
    )


def test_recommends_gate_for_full_support_and_monitor_for_high_support(spark):
    rows = [
        (str(n), f"{n}.5" if n else "n/a", "text" if n % 2 else None)
        for n in range(100)
    ]
    raw_df = create_df(spark, rows, "qty string, price string, note string")
    recommendations_df = recommend_rules(raw_df, "bronze")
    assert_rows_equal(
        recommendations_df.select("rule_text", "support", "enforcement"),
        [
            ("ColumnCount > 2", 1.0, "gate"),
            ('IsComplete "qty"', 1.0, "gate"),
            ('IsComplete "price"', 1.0, "gate"),
            ('ColumnDataType "qty" = "integer"', 1.0, "gate"),
            ('ColumnDataType "price" = "double"', 0.99, "monitor"),
        ],
    )


@pytest.mark.parametrize(
    ("layer", "columns", "is_early"),
    [
        ("bronze", SALES_COLUMNS, "loaded_at < '2025-07-01'"),
        ("silver", SALE_SCHEMA.names, "processed_timestamp < '2024-01-01'"),
    ],
)
def test_recommended_rules_generalize_to_later_data(
    spark, large_dir, layer, columns, is_early
):
    sales_df = read_input(spark, large_dir, f"sales_{layer}")
    recommendations = recommend_rules(
        sales_df.filter(is_early).select(*columns), layer
    ).collect()
    rule_texts = (row.rule_text for row in recommendations)
    rule_set = rules.RuleSet(layer, "own", tuple(map(rules.Rule.from_text, rule_texts)))
    results = rules.evaluate(
        sales_df.filter(f"NOT {is_early}").select(*columns), rule_set
    ).collect()
    assert len(results) > len(columns)
    assert all(result.failing_rows <= 0.06 * result.total_rows for result in results)
