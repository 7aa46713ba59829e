"""Tests for gold star schema tables, surrogate keys and publishing."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fizzlake.gold import keys, product_star
from fizzlake.gold.dimensions import BRANDS, DIMENSIONS, TIME
from fizzlake.gold.incremental import IncrementalStar, IncrementalGold, member_history
from fizzlake.gold.job import GoldLocations, StoredStar, build_star, run_silver_to_gold
from fizzlake.gold.snapshots import GoldSnapshots
from fizzlake.gold.star import FACT_SALES, Star
from fizzlake.schemas import SALES_SILVER_SCHEMA
from fizzlake.sources.bookmark import Bookmark, Source
from fizzlake.sources.inputs import read_input
from fizzlake.sources.journal import Journal
from fizzlake.specs import build_spec_sql
from tests.rows import (
    create_bronze_df,
    create_channel_groups_df,
    make_raw_sale,
    create_silver_df,
    make_silver_sale,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    interrupted_at,
    get_logged_runs,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def run_job(lake):
    def run(*sales: dict, **options):
        create_silver_df(lake.spark, *sales).write.parquet(
            lake.path("silver"), mode="overwrite"
        )
        locations = GoldLocations.under(lake.path("gold"))
        return run_silver_to_gold(lake, lake.path("silver"), locations, **options)

    return run


def create_brand_sales_df(spark, *brands: str, **overrides):
    return create_silver_df(
        spark, *(make_silver_sale(brand_nm=brand, **overrides) for brand in brands)
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_rebuild_overwrites_all_tables_with_declared_schemas(
    lake, run_job, file_format
):
    run_job(make_silver_sale(brand_nm="GONE"), file_format=file_format)
    run_job(
        make_silver_sale(),
        make_silver_sale(),
        make_silver_sale(brand_nm=None),
        file_format=file_format,
    )

    expected_schemas = {"fact_sales": FACT_SALES} | {
        dim.table_name: dim.schema for dim in DIMENSIONS
    }
    for name, schema in expected_schemas.items():
        assert (
            lake.spark.read.load(lake.path(f"gold/{name}"), file_format).schema
            == schema
        )
    assert_rows_equal(
        lake.catalog.read("dim_brand"), [(0, None, None), (1, " QUINCE", None)]
    )
    assert_rows_equal(
        lake.catalog.read("fact_sales").select("brand_key"), [(1,), (1,), (None,)]
    )
    assert get_logged_runs(lake) == [
        ("gold", "completed", 1, None),
        ("gold", "completed", 3, None),
    ]


def test_rebuild_preserves_previous_data_when_fact_write_fails(lake, run_job):
    existing_sales = [
        make_silver_sale(brand_nm="LEMON", volume=1.0),
        make_silver_sale(brand_nm="PEAR", volume=2.0),
    ]
    run_job(*existing_sales)
    with interrupted_at(StoredStar, "write_facts"):
        run_job(make_silver_sale(brand_nm="APPLE"), *existing_sales)
    stored_star = StoredStar(lake.spark, GoldLocations.under(lake.path("gold"))).read()
    for star in (stored_star, Star.registered_in(lake.catalog)):
        assert_rows_equal(
            star.sales().select("brand_nm", "volume"), [("LEMON", 1.0), ("PEAR", 2.0)]
        )


def test_volume_query_scans_facts_once_without_broadcast(lake, no_broadcast):
    star = build_star(lake, create_brand_sales_df(lake.spark, "A"))
    with patch.object(type(star.facts), "freqItems") as mock_freq_items:
        plan = get_physical_plan(star.volume_by(BRANDS, TIME))
    assert not mock_freq_items.called and plan.count("FileScan") == 3


def test_rebuild_does_not_scan_silver_for_hot_keys(lake, no_broadcast):
    silver_df = create_brand_sales_df(lake.spark, "A", "A", "B")
    with patch.object(type(silver_df), "freqItems") as mock_freq_items:
        star = build_star(lake, silver_df)
    assert not mock_freq_items.called
    assert_rows_equal(star.sales().select("brand_nm"), [("A",), ("A",), ("B",)])


def test_time_dimension_derives_attributes_from_stored_month_and_date(spark):
    silver_df = create_silver_df(
        spark, make_silver_sale(sale_month=11), make_silver_sale(sale_month=13)
    )
    assert_rows_equal(
        TIME.build(silver_df),
        [
            (0, date(2023, 3, 8), 2023, 11, 8, 4, "November", 4, "Wednesday"),
            (1, date(2023, 3, 8), 2023, 13, 8, None, None, 4, "Wednesday"),
        ],
    )


def test_null_safe_star_has_no_null_keys(run_job):
    star = run_job(
        make_silver_sale(sale_month=None),
        dict.fromkeys(make_silver_sale()),
        null_safe=True,
    )
    assert star.facts.drop("volume").dropna().count() == 2


def test_star_matches_spec_without_broadcast(lake, awkward_dir, no_broadcast):
    star = build_star(
        lake, read_input(lake.spark, awkward_dir, "sales_silver").repartition(5)
    )
    assert_matches_sql(
        star.sales().drop("sales_id"), awkward_dir, build_spec_sql("silver_to_gold")
    )


@pytest.mark.parametrize("number", [keys.label_keys, keys.dense_sales_ids])
def test_keys_are_independent_of_input_partitioning(spark, awkward_dir, number):
    silver_df = read_input(spark, awkward_dir, "sales_silver")
    assert_rows_equal(
        number(silver_df.repartition(7, "volume")),
        collect_sorted_rows(number(silver_df)),
    )


@pytest.mark.parametrize("stop", [(Journal, "record"), (Bookmark, "advance")])
def test_incremental_load_preserves_keys_and_is_idempotent(lake, stop):
    silver_source = Source(lake.table("silver", SALES_SILVER_SCHEMA))
    silver_source.table.append(create_brand_sales_df(lake.spark, "M", None))
    IncrementalGold(lake).run(silver_source)
    silver_source.table.append(create_brand_sales_df(lake.spark, "A", "M", None))
    with interrupted_at(*stop):
        IncrementalGold(lake).run(silver_source)
    IncrementalGold(lake).run(silver_source)
    assert IncrementalGold(lake).run(silver_source) == 0

    brands_df = lake.catalog.read("dim_brand").select("brand_key", "brand_nm")
    assert_rows_equal(brands_df, [(0, None), (1, "M"), (2, "A")])
    facts_df = lake.catalog.read("fact_sales")
    assert facts_df.count() == facts_df.select("sales_id").distinct().count() == 5


def test_member_history_records_second_run_after_empty_first_run(lake):
    silver_source = Source(lake.table("silver", SALES_SILVER_SCHEMA))
    loader = IncrementalGold(lake)
    loader.run(silver_source)
    silver_source.table.append(create_brand_sales_df(lake.spark, "A"))
    loader.run(silver_source)
    brands_df = member_history(loader.star.read()).filter("dim_name = 'brand'")
    assert_rows_equal(brands_df, [("brand", "A", 0, 2, 0, 1)])


def test_uncommitted_batch_is_rewritten_with_same_keys(lake):
    star = IncrementalStar(lake.spark, lake.path("star"))
    with interrupted_at(Journal, "record"):
        star.append(create_brand_sales_df(lake.spark, "B", "A"), 0)
    assert [
        star.append(create_brand_sales_df(lake.spark, "A", "B"), 0) for _ in range(2)
    ] == [2, 0]
    assert_rows_equal(
        star.read().wide().select("brand_key", "brand_nm"), [(0, "A"), (1, "B")]
    )


def test_uncommitted_dimension_members_do_not_reserve_keys(lake):
    star = IncrementalStar(lake.spark, lake.path("star"))
    with interrupted_at(Journal, "record"):
        star.append(create_brand_sales_df(lake.spark, "ABANDONED"), 0)
    star.append(create_brand_sales_df(lake.spark), 0)
    star.append(create_brand_sales_df(lake.spark, "KEPT"), 1)
    assert_rows_equal(star.read().wide().select("brand_key", "brand_nm"), [(0, "KEPT")])


def test_snapshot_publish_is_atomic_for_readers(lake):
    def read_published_brand_sales():
        return lake.catalog.read("fact_sales").join(
            lake.catalog.read("dim_brand"), "brand_key"
        )

    snapshots = GoldSnapshots(lake)
    with pytest.raises(LookupError):
        snapshots.read()
    snapshots.publish(create_brand_sales_df(lake.spark, "OLD"))
    with interrupted_at(StoredStar, "write_facts"):
        snapshots.publish(create_brand_sales_df(lake.spark, "UNFINISHED"))
    old_snapshot_df = read_published_brand_sales().select("brand_nm")

    assert snapshots.publish(create_brand_sales_df(lake.spark, "NEW", "NEW")) == 2
    assert_rows_equal(old_snapshot_df, [("OLD",)])
    assert_rows_equal(
        read_published_brand_sales().select("brand_nm"), [("NEW",), ("NEW",)]
    )
    assert snapshots.roll_back(1) == 3
    assert_rows_equal(read_published_brand_sales().select("brand_nm"), [("OLD",)])
    assert_rows_equal(
        snapshots.read(2).dimensions[BRANDS].select("brand_nm"), [("NEW",)]
    )


def test_product_star_assigns_ids_in_first_seen_order_without_join_fanout(
    spark, tmp_path
):
    bronze_df = create_bronze_df(
        spark,
        make_raw_sale(tsr_pckg_nm="UNUSABLE", volume=None),
        make_raw_sale(tsr_pckg_nm="Z", trade_chnl_desc="TAVERN"),
        make_raw_sale(tsr_pckg_nm=None, volume="-1"),
        make_raw_sale(tsr_pckg_nm="", trade_chnl_desc="YACHT"),
    )
    star = product_star.ProductStar(spark, str(tmp_path))
    counts = star.build(bronze_df, create_channel_groups_df(spark))

    assert counts == product_star.FactCounts(facts=3, negative_facts=1)
    assert_rows_equal(
        star.wide().select("row_id", "product_id", "tsr_pckg_nm", "trade_group_desc"),
        [(2, 0, "Z", "HOSPITALITY"), (3, 1, None, "ON THE GO"), (4, 2, "", None)],
    )
    tables = {file.parent.name for file in list_data_files(Path(tmp_path), "*.csv")}
    assert tables == {
        "dim_date",
        "dim_product",
        "dim_location",
        "dim_channel",
        "fact_sales",
    }
    sorted_channels_df = star.dimension(product_star.CHANNELS).orderBy("channel_id")
    names = [
        name
        for (name,) in sorted_channels_df.select(F.col("trade_chnl_desc")).collect()
    ]
    assert names == ["KIOSK", "TAVERN", "TAVERN", 'DELI, "FINE"', "CANTEEN", ""]
