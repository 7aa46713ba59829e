"""Tests for silver job output, run logging, idempotency and failure recovery."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fizzlake.control.config import ConfigurationNotFound
from fizzlake.schemas import (
    CHANNEL_MAPPING_SCHEMA,
    CONTROL_ITEMS_SCHEMA,
    LINEAGE_SCHEMA,
    LONG,
    SALES_BRONZE_SCHEMA,
    TIMESTAMP,
    struct,
)
from fizzlake.silver import maintenance
from fizzlake.silver.channels import run_channel_load, get_lookup_table, upsert_lookup
from fizzlake.silver.cleaning import clean_sales, conform_and_deduplicate
from fizzlake.silver.configured import run_configured_load
from fizzlake.silver.job import IncrementalSilver, run_bronze_to_silver, sales_silver
from fizzlake.silver.lineage import stamp_sales
from fizzlake.sources.bookmark import Bookmark, Source
from fizzlake.sources.tables import Table
from tests.awkward_data import make_column_mapping
from tests.rows import (
    create_bronze_df,
    create_df,
    make_raw_sale,
    parse_utc,
    write_files,
)
from tests.support import (
    INTERRUPTION_MESSAGE,
    assert_rows_equal,
    list_data_files,
    interrupted_at,
    get_logged_runs,
)

APRIL = {"sale_date": "2025-04-02", "sale_month": "4"}


@pytest.fixture
def run_job(lake, channels):
    def run(*sales: dict) -> Table:
        bronze_path = lake.path("bronze")
        silver_path = sales_silver(lake).path
        create_bronze_df(lake.spark, *sales).write.parquet(
            bronze_path, mode="overwrite"
        )
        return run_bronze_to_silver(
            lake, "sales_eu", bronze_path, silver_path, channels
        )

    return run


def list_march_partition_files(silver: Table) -> set[Path]:
    return list_data_files(f"{silver.path}/sale_year=2025/sale_month=3")


def test_cleaning_rules(spark, channels):
    bronze_df = create_bronze_df(
        spark,
        make_raw_sale(),
        make_raw_sale(load_id=2),
        make_raw_sale(volume="10.50"),
        make_raw_sale(volume="-3", trade_chnl_desc="TAVERN"),
        make_raw_sale(sale_date="1/9/2025", sale_year="FY25", trade_chnl_desc="kiosk"),
        make_raw_sale(volume="1,227"),
        make_raw_sale(sale_date="2025-02-30"),
        make_raw_sale(brand_nm=None),
    )
    columns = ("row_id", "sale_day", "sale_year", "trade_group_desc", "volume")
    assert_rows_equal(
        clean_sales(bronze_df, channels).select(*columns),
        [
            (1, 8, 2025, "ON THE GO", 10.5),
            (3, 8, 2025, "ON THE GO", 10.5),
            (4, 8, 2025, "HOSPITALITY", -3.0),
            (5, 9, None, None, 10.5),
        ],
    )


def test_conforming_deduplicates_rows_that_differ_only_in_formatting(spark):
    variant = make_raw_sale(
        sale_date="3/8/2025", sale_month="03", brand_nm="quince\u00a0", volume="10.50"
    )
    deduped_df = conform_and_deduplicate(
        create_bronze_df(spark, make_raw_sale(), variant, make_raw_sale(volume="x"))
    )
    assert_rows_equal(
        deduped_df.select("row_id", "volume", "source_rows"),
        [(1, 10.5, 2), (3, None, 1)],
    )


def test_job_partitions_adds_lineage_quarantines_registers_and_logs(lake, run_job):
    sales = (
        make_raw_sale(),
        make_raw_sale(trade_chnl_desc="YACHT"),
        make_raw_sale(brand_nm=None, volume="n/a"),
    )
    run_job(*sales)
    silver = run_job(*sales)

    assert list_march_partition_files(silver) == list_data_files(silver.path)
    stored_df = lake.catalog.read("sales_eu_silver")
    assert_rows_equal(
        stored_df.select("row_id", *LINEAGE_SCHEMA.names[1:]),
        [
            (1, "silver", "bronze_to_silver", True),
            (2, "silver", "bronze_to_silver", False),
        ],
    )
    assert stored_df.select("processed_timestamp").distinct().dropna().count() == 1
    quarantined_df = lake.read(lake.path("quarantine/sales_eu")).select(
        "row_id", "volume", "reasons"
    )
    assert_rows_equal(quarantined_df, [(3, "n/a", "null_brand_nm,bad_volume")])
    assert get_logged_runs(lake) == [("silver", "completed", 2, None)] * 2


def test_failed_job_is_logged_and_leaves_silver_unchanged(lake, channels, run_job):
    silver = run_job(make_raw_sale())
    with pytest.raises(AnalysisException):
        run_bronze_to_silver(
            lake, "sales_eu", lake.path("nowhere"), silver.path, channels
        )
    _, status, count, error = get_logged_runs(lake)[-1]
    assert (status, count) == ("failed", 0) and "nowhere" in error
    assert silver.read().count() == 1


def test_failure_during_write_leaves_silver_unchanged(lake, run_job):
    def fail_on_negative_volume(sales_df, job_name):
        volume = F.when(
            F.col("volume") < 0, F.raise_error(INTERRUPTION_MESSAGE)
        ).otherwise(F.col("volume"))
        return stamp_sales(sales_df, job_name).withColumn("volume", volume)

    run_job(make_raw_sale())
    with patch("fizzlake.silver.job.stamp_sales", fail_on_negative_volume):
        with pytest.raises(Exception, match=INTERRUPTION_MESSAGE):
            run_job(make_raw_sale(volume="1"), make_raw_sale(volume="-1"))
    assert_rows_equal(lake.catalog.read("sales_eu_silver").select("volume"), [(10.5,)])


def test_partition_values_round_trip_and_unknown_partition_columns_are_logged(
    lake, caplog
):
    rows = list(
        zip([None, "", "A", "x" * 3000, "a/../b", "__HIVE_DEFAULT_PARTITION__"])
    )
    control_item = {
        "table_name": "depot",
        "partition_columns": ["pack", "year"],
        "silver_path": "../s/",
    }
    control_df = create_df(lake.spark, [control_item], CONTROL_ITEMS_SCHEMA)
    silver = run_configured_load(
        lake, "depot", create_df(lake.spark, rows, "pack string"), control_df
    )
    assert_rows_equal(lake.catalog.read("depot_silver").select("pack"), rows)
    assert ".." not in silver.path and "no columns ['year']" in caplog.text


def test_control_item_configures_cleaning_types_and_partitioning(lake):
    control_item = {
        "table_name": "depot",
        "partition_columns": ["DEPOT"],
        "quality_rules": {
            "remove_duplicates": False,
            "critical_columns": ["Depot", "absent"],
        },
        "schema_mapping": make_column_mapping(
            ("qty", "varchar"), ("QTY", "integer"), ("seen_at", "timestamp")
        ),
    }
    rows = [("A", "1", "2025-03-08 23:00:00")] * 2 + [
        ("B", "many", None),
        (None, "3", None),
    ]
    raw_df = create_df(lake.spark, rows, "Depot string, Qty string, `Seen-At` string")
    silver = run_configured_load(
        lake,
        "depot",
        raw_df,
        create_df(lake.spark, [control_item], CONTROL_ITEMS_SCHEMA),
    )

    partition_dirs = {file.parent.name for file in list_data_files(silver.path)}
    assert partition_dirs == {f"depot_key_={depot}" for depot in "AB"}
    assert_rows_equal(
        lake.catalog.read("depot_silver").select(
            "depot", "qty", "seen_at", "data_quality_passed"
        ),
        [("A", 1, datetime(2025, 3, 8, 23), True)] * 2 + [("B", None, None, False)],
    )
    assert get_logged_runs(lake) == [("silver", "completed", 3, None)]


def test_feed_without_control_item_fails(lake):
    control_df = create_df(lake.spark, [{"table_name": "Depot"}], CONTROL_ITEMS_SCHEMA)
    with pytest.raises(ConfigurationNotFound):
        run_configured_load(lake, "depot", lake.spark.range(1), control_df)
    error = "Configuration not found for table: depot"
    assert get_logged_runs(lake) == [("silver", "failed", 0, error)]


def test_incremental_retry_does_not_append_duplicates(lake, channels):
    first = make_raw_sale()
    second = make_raw_sale(load_id=2, loaded_at=parse_utc("2025-04-03"), **APRIL)
    bronze = Source(lake.table("bronze", SALES_BRONZE_SCHEMA))
    bronze.table.append(create_bronze_df(lake.spark, first))
    with interrupted_at(Bookmark, "advance"):
        IncrementalSilver(lake).run(bronze, channels)
    bronze.table.append(
        create_bronze_df(lake.spark, first, second, second).filter("row_id > 1")
    )
    counts = [IncrementalSilver(lake).run(bronze, channels) for _ in range(3)]
    assert counts == [(1, 1, 1), (1, 2, 1), (0, 0, 0)]
    assert_rows_equal(
        lake.catalog.read("sales_data_silver").select("row_id"), [(1,), (2,)]
    )
    assert [run[1] for run in get_logged_runs(lake)] == ["failed"] + ["completed"] * 3


def test_reload_overwrites_only_selected_months_with_source_rows(
    spark, channels, run_job
):
    silver = run_job(
        make_raw_sale(), make_raw_sale(**APRIL), make_raw_sale(sale_month="5")
    )
    march_files = list_march_partition_files(silver)
    bronze_df = create_bronze_df(
        spark, make_raw_sale(volume="1"), make_raw_sale(volume="2", **APRIL)
    )
    for _ in range(2):
        assert_rows_equal(
            maintenance.reload_months(
                silver, bronze_df, channels, [(2025, 4), (2025, 5)]
            ),
            [
                (2025, 3, False, 1, 10.5),
                (2025, 4, True, 1, 2.0),
                (2025, 5, False, 1, 10.5),
            ],
        )
    assert list_march_partition_files(silver) == march_files


def test_merge_is_append_only_and_idempotent(spark, channels, run_job):
    existing_sales = (
        make_raw_sale(),
        make_raw_sale(sale_year=None, trade_chnl_desc=None),
    )
    silver = run_job(*existing_sales)
    files_before = list_data_files(silver.path)
    march_files = list_march_partition_files(silver)
    equivalent_sales = (make_raw_sale(**APRIL), make_raw_sale(volume="10.50", **APRIL))
    incoming_df = clean_sales(
        create_bronze_df(spark, *existing_sales, *equivalent_sales), channels
    )

    skipped = [(2025, 3, 1, 0, 1, 10.5), (None, 3, 1, 0, 1, 10.5)]
    assert_rows_equal(
        maintenance.merge_sales(silver, incoming_df),
        [*skipped, (2025, 4, 0, 2, 0, 21.0)],
    )
    assert_rows_equal(
        maintenance.merge_sales(silver, incoming_df),
        [*skipped, (2025, 4, 2, 0, 2, 21.0)],
    )
    assert (
        files_before < list_data_files(silver.path)
        and list_march_partition_files(silver) == march_files
    )


def test_backfill_updates_only_trade_group_and_is_idempotent(spark, run_job):
    silver = run_job(
        make_raw_sale(),
        make_raw_sale(**APRIL),
        make_raw_sale(trade_chnl_desc="YACHT", **APRIL),
    )
    rows_before = silver.read().drop("trade_group_desc").collect()
    march_files = list_march_partition_files(silver)
    lookup_df = create_df(
        spark,
        [("KIOSK", "ON THE GO", "X"), ("YACHT", "LEISURE", "X")],
        CHANNEL_MAPPING_SCHEMA,
    )

    assert_rows_equal(
        maintenance.backfill_trade_groups(silver, lookup_df),
        [(3, None, "LEISURE", 10.5)],
    )
    assert_rows_equal(maintenance.backfill_trade_groups(silver, lookup_df), [])
    assert sorted(silver.read().drop("trade_group_desc").collect()) == sorted(
        rows_before
    )
    assert list_march_partition_files(silver) == march_files


def test_channel_load_registers_table_and_logs_run(lake, tmp_path):
    csv_text = (
        "Trade Chnl Desc,Trade Group Desc,Trade Type Desc\nFERRY,TRAVEL,X\nYACHT,,X\n"
    )
    files = {
        "channel_data/a.csv": csv_text,
        "channel_data/b.csv": csv_text.replace("\n", "\r\n"),
    }
    run_channel_load(lake, write_files(tmp_path, files))
    stored_df = lake.catalog.read("channel_data_silver").drop("first_file_id")
    assert_rows_equal(stored_df, [("FERRY", "TRAVEL", "X", 2)])
    assert get_logged_runs(lake) == [("silver", "completed", 1, None)]


def test_lookup_with_duplicate_join_keys_is_not_published(lake):
    duplicate_keys_df = create_df(
        lake.spark, [("FERRY", "A", "X"), ("FERRY", "B", "X")], CHANNEL_MAPPING_SCHEMA
    )
    empty_updates_df = create_df(
        lake.spark,
        [],
        struct(CHANNEL_MAPPING_SCHEMA, landed_at=TIMESTAMP, file_id=LONG),
    )
    with pytest.raises(ValueError, match="FERRY"):
        upsert_lookup(lake, duplicate_keys_df, empty_updates_df)
    assert get_lookup_table(lake).read().isEmpty()
