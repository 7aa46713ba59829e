"""Silver jobs and views over a data directory. Jobs write to a scratch lake."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.lake import Lake
from fizzlake.landing.archive import restore_files
from fizzlake.landing.parsing import parse_files
from fizzlake.schemas import (
    DOUBLE,
    INT,
    LONG,
    MONTH_PARTITIONS,
    SALE_SCHEMA,
    SALES_COLUMNS,
    SALES_FEED,
    SALES_SILVER_SCHEMA,
    struct,
)
from fizzlake.silver import channels, cleaning, configured, job, maintenance
from fizzlake.silver.lineage import stamp_sales
from fizzlake.sources.bookmark import Source
from fizzlake.sources.inputs import input_path, input_table, read_input
from fizzlake.sources.tables import Table, create_literal_df

_RUN_REPORT_SCHEMA = struct(
    run_no=INT,
    loads_read=LONG,
    rows_read=LONG,
    rows_written=LONG,
    table_rows=LONG,
    table_volume=DOUBLE,
)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on raw sales and return the rows it wrote."""
    silver = _run_silver_job(Lake.scratch(spark), data_dir)
    return silver.read().select("row_id", *SALE_SCHEMA.names)


def configured_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales as configured by their control item and describe the output columns."""
    silver = configured.run_configured_load(
        Lake.scratch(spark),
        SALES_FEED,
        read_input(spark, data_dir, "sales_bronze").select(*SALES_COLUMNS),
        read_input(spark, data_dir, "control_items"),
    )
    return configured.describe_columns(silver, SALES_COLUMNS)


def silver_bookmark_load(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Run three incremental loads, only the first as of ``first_run_at``, and return run stats."""
    bronze = Source(input_table(spark, data_dir, "sales_bronze"))
    lookup = _read_channel_lookup(spark, data_dir)
    loader = job.IncrementalSilver(Lake.scratch(spark))
    reports = [
        (run_no, *loader.run(bronze, lookup, as_of), *loader.table_totals())
        for run_no, as_of in enumerate([first_run_at, None, None], start=1)
    ]
    return create_literal_df(spark, reports, _RUN_REPORT_SCHEMA)


def silver_month_reload(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[tuple[int, int]] = ((2024, 10), (2024, 11), (2024, 12)),
) -> DataFrame:
    """Reload the given months from bronze into a copy of the silver table."""
    return maintenance.reload_months(
        _copy_silver_table(Lake.scratch(spark), data_dir),
        read_input(spark, data_dir, "sales_bronze"),
        _read_channel_lookup(spark, data_dir),
        months,
    )


def silver_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned bronze sales into a copy of the silver table, skipping existing sales."""
    bronze = read_input(spark, data_dir, "sales_bronze")
    incoming = cleaning.clean_sales(bronze, _read_channel_lookup(spark, data_dir))
    return maintenance.merge_sales(
        _copy_silver_table(Lake.scratch(spark), data_dir), incoming
    )


def channel_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived channel files to the landing zone and load them into silver."""
    lake = Lake.scratch(spark)
    restore_files(_read_channel_files(spark, data_dir), lake.path("landing"))
    return channels.run_channel_load(lake, lake.path("landing")).read()


def channel_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert mappings from the landed channel files into the channel lookup."""
    return _upsert_lookup(Lake.scratch(spark), data_dir)


def trade_group_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with the old lookup, then backfill its trade groups from the updated one."""
    lake = Lake.scratch(spark)
    silver = _run_silver_job(lake, data_dir)
    return maintenance.backfill_trade_groups(silver, _upsert_lookup(lake, data_dir))


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and numeric columns of raw sales. Invalid values become null."""
    return cleaning.parse_measures(read_input(spark, data_dir, "sales_bronze"))


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw sales, then deduplicate on the normalized values."""
    return cleaning.conform_and_deduplicate(read_input(spark, data_dir, "sales_bronze"))


def silver_lineage_flags(
    spark: SparkSession, data_dir: str, job_name: str = job.JOB_NAME
) -> DataFrame:
    """Return silver sales with this run's lineage columns and row-level data quality results."""
    return stamp_sales(read_input(spark, data_dir, "sales_silver"), job_name).select(
        *SALE_SCHEMA.names,
        "processed_timestamp",
        "processing_layer",
        "job_name",
        "failed_columns",
        "data_quality_passed",
    )


def _read_channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.channel_lookup(read_input(spark, data_dir, "channel_groups"))


def _read_channel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_input(spark, data_dir, "landing_files")
    return files.filter(F.col("table_name") == channels.CHANNEL_FEED)


def _upsert_lookup(lake: Lake, data_dir: str) -> DataFrame:
    updates = channels.extract_landed_mappings(
        parse_files(_read_channel_files(lake.spark, data_dir))
    )
    return channels.upsert_lookup(
        lake, _read_channel_lookup(lake.spark, data_dir), updates
    )


def _run_silver_job(lake: Lake, data_dir: str) -> Table:
    return job.run_bronze_to_silver(
        lake,
        SALES_FEED,
        bronze_path=input_path(data_dir, "sales_bronze"),
        silver_path=lake.path("silver/sales"),
        channels=_read_channel_lookup(lake.spark, data_dir),
    )


def _copy_silver_table(lake: Lake, data_dir: str) -> Table:
    silver = lake.table("silver/sales", SALES_SILVER_SCHEMA, MONTH_PARTITIONS)
    silver.overwrite(read_input(lake.spark, data_dir, "sales_silver"))
    return silver
