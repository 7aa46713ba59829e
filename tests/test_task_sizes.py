"""Tests that per-task memory usage stays bounded as the input grows."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fizzlake.gold.keys import product_fanout
from fizzlake.landing import export
from fizzlake.landing.feed_bronze import FeedBronze
from fizzlake.landing.feeds import crawl
from fizzlake.landing.parsing import parse_files
from fizzlake.operators import sizes
from fizzlake.plans.all_feeds import run_all_feeds
from fizzlake.quality import accounting
from fizzlake.reports import markets, rankings
from fizzlake.schemas import (
    CONTROL_ITEMS_SCHEMA,
    LANDING_FILES_SCHEMA,
    SALES_BRONZE_SCHEMA,
)
from fizzlake.session import scoped_settings, get_shuffle_partitions
from fizzlake.silver import cleaning, configured, job, maintenance
from fizzlake.sources import storage
from fizzlake.sources.bookmark import Source
from fizzlake.sources.tables import Table
from fizzlake.streaming.backfill import backfill
from fizzlake.streaming.layers import SilverStream
from tests.rows import create_arrow_table, create_df, landed, make_raw_sale
from tests.support import assert_rows_equal, list_data_files

SALE_COUNT = 16
SMALL_ROW_LIMIT = 20
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def bronze(spark, tmp_path):
    """Yield sales of 1 to 16 dollars, each twice in its own file, with single-core split planning.

    Spark costs each file as at least 4 MB, so the scan is planned like a 64 MB table.
    """
    (tmp_path / "bronze").mkdir()
    for volume in range(1, SALE_COUNT + 1):
        rows = [
            make_raw_sale(row_id=2 * volume + offset, volume=str(volume))
            for offset in (0, 1)
        ]
        pq.write_table(
            create_arrow_table(rows, SALES_BRONZE_SCHEMA),
            tmp_path / f"bronze/{volume}.parquet",
        )
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield spark.read.schema(SALES_BRONZE_SCHEMA).parquet(str(tmp_path / "bronze"))


@pytest.fixture
def one_row_group(spark, tmp_path, monkeypatch) -> Table:
    """Return sales of 1 to 16 dollars, each twice, in a row group exceeding the task size limit."""
    rows = [
        make_raw_sale(row_id=2 * volume + offset, volume=str(volume))
        for offset in (1, 0)
        for volume in range(1, SALE_COUNT + 1)
    ]
    path = tmp_path / "sales.parquet"
    pq.write_table(create_arrow_table(rows, SALES_BRONZE_SCHEMA), path)
    monkeypatch.setattr(sizes, "TASK_BYTES", path.stat().st_size - 1)
    monkeypatch.setattr(sizes, "TASK_ROWS", SMALL_ROW_LIMIT)
    return Table(spark, str(path), SALES_BRONZE_SCHEMA)


def run_with_task_size_check(bronze: DataFrame, transform):
    """Collect ``transform(bronze)`` as Arrow, asserting no task reads over a quarter of bronze."""
    observation = Observation()
    row_index_in_task = F.monotonically_increasing_id() % 2**33
    observed_df = bronze.withColumn("place", row_index_in_task).observe(
        observation, F.max("place").alias("last")
    )
    result = transform(observed_df.drop("place")).toArrow()
    assert observation.get["last"] < 2 * SALE_COUNT / 4
    return result


def observe_deduplication(monkeypatch, module) -> Observation:
    """Patch the module's deduplication to report its max input rows per task as ``most_rows``."""
    observation = Observation()
    original_deduplicate = module.collapse_copies

    def deduplicate_spy(df: DataFrame, columns, **aggregates) -> DataFrame:
        numbered_df = df.withColumn(
            "place", F.monotonically_increasing_id() % 2**33 + 1
        )
        observed_df = numbered_df.observe(
            observation, F.max("place").alias("most_rows")
        )
        return original_deduplicate(observed_df, columns, **aggregates)

    monkeypatch.setattr(module, "collapse_copies", deduplicate_spy)
    return observation


def require_incremental_write(df: DataFrame, output_dir: str | Path) -> DataFrame:
    """Coalesce to one task that fails unless an output file appears before its input ends."""

    def forward_and_await_output(batches):
        for batch in batches:
            yield batch
        deadline = time.monotonic() + 30
        while not any(Path(output_dir).rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("The rows are being held in memory")
            yield batch.slice(0, 0)

    return df.coalesce(1).mapInArrow(forward_and_await_output, df.schema)


@pytest.fixture
def feed_lines(lake):
    """Return parsed lines for two feeds, one file each."""
    files = [landed(1, "depot\n7\n8\n", "north"), landed(2, "depot\nquay\n", "south")]
    return require_incremental_write(
        parse_files(create_df(lake.spark, files, LANDING_FILES_SCHEMA)), lake.root
    )


@pytest.fixture
def control(spark):
    return create_df(
        spark, [{"table_name": "north"}, {"table_name": "south"}], CONTROL_ITEMS_SCHEMA
    )


def test_task_size_limit_applies_until_last_overlapping_context_exits(spark, bronze):
    original_split_size = spark.conf.get(SPLIT_SIZE_KEY)
    first_context = sizes.limit_task_size(bronze)
    first_context.__enter__()
    with pytest.raises(InterruptedError), sizes.limit_task_size(bronze):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SPLIT_SIZE_KEY) == str(sizes.TASK_BYTES)
        raise InterruptedError
    assert spark.conf.get(SPLIT_SIZE_KEY) == original_split_size


def test_task_size_limit_preserves_smaller_session_split_size(spark, bronze):
    with scoped_settings(spark, {SPLIT_SIZE_KEY: "1m"}), sizes.limit_task_size(bronze):
        assert (spark.conf.get(SPLIT_SIZE_KEY), get_shuffle_partitions(spark)) == (
            "1m",
            8,
        )


def test_shuffle_partitions_scale_with_input_size(spark, bronze, tmp_path, monkeypatch):
    stored_bytes = sum(path.stat().st_size for path in list_data_files(tmp_path))
    monkeypatch.setattr(sizes, "TASK_BYTES", stored_bytes)
    with sizes.limit_task_size(bronze.union(bronze).crossJoin(bronze)):
        assert get_shuffle_partitions(spark) == 3 * sizes.SHUFFLE_EXPANSION_FACTOR
    assert get_shuffle_partitions(spark) == 8


def test_reload_months_limits_task_size(lake, bronze, channels):
    def reload(df: DataFrame) -> DataFrame:
        return maintenance.reload_months(
            job.sales_silver(lake), df, channels, [(2025, 3)]
        )

    assert_rows_equal(
        run_with_task_size_check(bronze, reload), [(2025, 3, True, SALE_COUNT, 136.0)]
    )


def test_feed_bronze_writes_without_buffering(lake, feed_lines, control):
    feed_bronze = FeedBronze(lake, control)
    feed_bronze.commit(feed_bronze.stage(feed_lines))
    stored_df = feed_bronze.records("north").filter("NOT is_header")
    assert_rows_equal(stored_df.select("record.depot"), [("7",), ("8",)])


def test_task_can_write_more_partitions_than_open_file_limit(lake):
    num_bins = sizes.OPEN_FILES_PER_TASK + 8
    df = lake.spark.range(3 * num_bins, numPartitions=1).withColumn(
        "bin", F.col("id") % num_bins
    )
    table = lake.table("binned", df.schema, ("bin",))
    table.overwrite(df)
    assert_rows_equal(
        table.read(), [(row_id, row_id % num_bins) for row_id in range(3 * num_bins)]
    )


def test_incremental_silver_limits_task_size(
    lake, bronze, channels, tmp_path, monkeypatch
):
    observation = Observation()
    original_clean_sales = job.clean_sales

    def clean_sales_spy(df: DataFrame, channels_df: DataFrame) -> DataFrame:
        tagged_df = df.withColumn("task", F.spark_partition_id())
        return original_clean_sales(
            tagged_df.observe(observation, F.collect_set("task").alias("used")),
            channels_df,
        )

    monkeypatch.setattr(job, "clean_sales", clean_sales_spy)
    source = Source(Table(lake.spark, str(tmp_path / "bronze"), SALES_BRONZE_SCHEMA))
    assert job.IncrementalSilver(lake).run(source, channels) == (
        1,
        2 * SALE_COUNT,
        SALE_COUNT,
    )
    assert len(observation.get["used"]) >= 4


def test_incremental_silver_splits_large_row_group(
    lake, one_row_group, channels, monkeypatch
):
    staging_glob = f"{storage.get_shared_dir(lake.spark)}/fizzlake/stage_*"
    initial_staging_count = storage.count_matches(lake.spark, staging_glob)
    observation = observe_deduplication(monkeypatch, cleaning)
    loader = job.IncrementalSilver(lake)
    assert loader.run(Source(one_row_group), channels) == (
        1,
        2 * SALE_COUNT,
        SALE_COUNT,
    )
    expected = [(2 * volume, float(volume)) for volume in range(1, SALE_COUNT + 1)]
    assert_rows_equal(loader.silver.read().select("row_id", "volume"), expected)
    assert observation.get["most_rows"] <= SMALL_ROW_LIMIT
    assert storage.count_matches(lake.spark, staging_glob) == initial_staging_count


def test_ensure_small_splits_is_noop_for_small_input(one_row_group):
    small_df = one_row_group.read().filter(F.col("row_id") < SMALL_ROW_LIMIT)
    assert storage.ensure_small_splits(small_df) is small_df


def test_conform_and_deduplicate_limits_task_size(bronze):
    conformed = run_with_task_size_check(bronze, cleaning.conform_and_deduplicate)
    expected = [(2 * volume, float(volume), 2) for volume in range(1, SALE_COUNT + 1)]
    assert_rows_equal(conformed.select(["row_id", "volume", "source_rows"]), expected)


def test_backfill_adds_batches_to_limit_batch_size(lake, bronze, channels):
    stream = SilverStream(lake, channels)
    with scoped_settings(lake.spark, {"spark.sql.shuffle.partitions": "2"}):
        silver = run_with_task_size_check(
            bronze, lambda df: backfill(stream, df, instalments=1)
        )
    assert sorted(silver["volume"].to_pylist()) == list(range(1, SALE_COUNT + 1))
    assert_rows_equal(
        stream.silver.read().groupBy("batch_id").count(), [(0, 8), (1, 8)]
    )


def test_run_all_feeds_writes_without_buffering(lake, feed_lines, control):
    report = run_all_feeds(lake, feed_lines, control)
    assert_rows_equal(
        report, [("north", "completed", 2, 2, None), ("south", "completed", 1, 1, None)]
    )


def test_run_all_feeds_splits_feed_parsed_by_single_task(lake, control, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_ROWS", SMALL_ROW_LIMIT)
    observation = observe_deduplication(monkeypatch, configured)
    body = "depot\n" + 2 * "".join(
        f"{depot_id}\n" for depot_id in range(SMALL_ROW_LIMIT)
    )
    files_df = create_df(lake.spark, [landed(1, body, "north")], LANDING_FILES_SCHEMA)
    with scoped_settings(lake.spark, {"spark.sql.files.minPartitionNum": "1"}):
        report = run_all_feeds(lake, parse_files(files_df, by_feed=True), control)
    assert_rows_equal(
        report, [("north", "completed", 2 * SMALL_ROW_LIMIT, SMALL_ROW_LIMIT, None)]
    )
    assert observation.get["most_rows"] <= SMALL_ROW_LIMIT


def test_configured_load_splits_large_row_group(
    lake, one_row_group, control, monkeypatch
):
    observation = observe_deduplication(monkeypatch, configured)
    raw_df = one_row_group.read().select("volume")
    silver = configured.run_configured_load(lake, "north", raw_df, control)
    expected = [(float(volume),) for volume in range(1, SALE_COUNT + 1)]
    assert_rows_equal(silver.read().select(F.col("volume").cast("double")), expected)
    assert observation.get["most_rows"] <= SMALL_ROW_LIMIT


def test_crawl_writes_without_buffering(lake, feed_lines):
    expected = [("north", "depot", "int", 1, 2), ("south", "depot", "string", 1, 1)]
    assert_rows_equal(crawl(lake, feed_lines), expected)


def test_cleaning_and_merging_late_sales_limits_task_size(lake, bronze, channels):
    def clean_and_merge(df: DataFrame) -> DataFrame:
        incoming_df = cleaning.clean_sales(df, channels)
        return maintenance.merge_sales(job.sales_silver(lake), incoming_df)

    assert_rows_equal(
        run_with_task_size_check(bronze, clean_and_merge),
        [(2025, 3, 0, SALE_COUNT, 0, 136.0)],
    )


def test_product_extremes_limits_task_size(bronze):
    extremes = run_with_task_size_check(bronze, rankings.product_extremes)
    assert_rows_equal(
        extremes.select(["side", "total_volume"]), [("best", 136.0), ("worst", 136.0)]
    )


def test_removals_by_step_limits_task_size(bronze):
    steps = run_with_task_size_check(bronze, accounting.removals_by_step).sort_by(
        "step_no"
    )
    assert steps["rows_removed"].to_pylist() == [SALE_COUNT, 0, 0, 0, 0, 0, 0, 0]


def test_layer_reconciliation_limits_task_size(bronze, channels):
    outcomes = run_with_task_size_check(
        bronze, lambda df: accounting.reconcile(df, channels)
    )
    assert_rows_equal(
        outcomes.select(["row_count", "total_volume"]), [(SALE_COUNT, 136.0)] * 2
    )


def test_channel_mix_limits_task_size(bronze, channels):
    channel_mix = run_with_task_size_check(
        bronze, lambda df: markets.compute_channel_mix(df, channels)
    )
    assert_rows_equal(
        channel_mix.select(["total_volume", "region_share"]), [(136.0, 1.0)]
    )


def test_product_fanout_limits_task_size(bronze):
    fanout = run_with_task_size_check(bronze, product_fanout)
    assert_rows_equal(
        fanout.select(["fanout", "true_rows", "true_volume"]), [(1, SALE_COUNT, 136.0)]
    )


def test_export_sales_writes_without_buffering(spark, bronze, tmp_path):
    export_dir = str(tmp_path / "export")
    export.export_sales(require_incremental_write(bronze, export_dir), export_dir)
    row_ids = export.read_exported_sales(spark, export_dir).toArrow()["row_id"]
    assert sorted(row_ids.to_pylist()) == list(range(2, 2 * SALE_COUNT + 2))
