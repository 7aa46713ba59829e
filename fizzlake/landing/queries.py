"""Landing jobs and reports over a data directory. Jobs write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from fizzlake.lake import Lake
from fizzlake.landing import export, feeds, inspection, triggers
from fizzlake.landing.archive import restore_files
from fizzlake.landing.bronze import SalesBronze, run_landing_to_bronze
from fizzlake.landing.parsing import is_sales_feed, parse_files, rejects
from fizzlake.schemas import SALES_COLUMNS
from fizzlake.sources.inputs import read_input


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived sales files to the landing zone and ingest them into bronze."""
    lake = Lake.scratch(spark)
    archive = read_input(spark, data_dir, "landing_files").filter(is_sales_feed())
    restore_files(archive, lake.path("landing"))
    run_landing_to_bronze(lake, lake.path("landing"))
    return lake.catalog.read(SalesBronze(lake).catalog_name).select(
        "file_id", *SALES_COLUMNS
    )


def bronze_schema_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all of its files and register it in the catalog."""
    lines = parse_files(read_input(spark, data_dir, "landing_files"), by_feed=True)
    return feeds.crawl(Lake.scratch(spark), lines)


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malformed files and lines of all feeds to a quarantine table for review."""
    rejected = rejects(parse_files(read_input(spark, data_dir, "landing_files")))
    quarantine = Lake.scratch(spark).table(
        "quarantine/landing_rejects", rejected.schema
    )
    quarantine.overwrite(rejected)
    return quarantine.read()


def header_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized name of every landed header field, flagging conflicts."""
    return inspection.header_names(read_input(spark, data_dir, "landing_files"))


def landing_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sales file's columns differ from the declared schema."""
    return inspection.schema_drift(read_input(spark, data_dir, "landing_files"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived files with their sizes and versions, identifying duplicate content."""
    return inspection.manifest(read_input(spark, data_dir, "landing_files"))


def landing_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one run request per object-created event in the landing bucket."""
    return triggers.run_requests(read_input(spark, data_dir, "landing_events"))


def landing_trigger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files landed under each object key with the runs they triggered."""
    files = read_input(spark, data_dir, "landing_files")
    return triggers.audit_triggers(files, landing_trigger(spark, data_dir))


def pending_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's backlog of files landed since its last successful silver run."""
    return triggers.backlog(
        landing_trigger(spark, data_dir),
        read_input(spark, data_dir, "status_updates"),
        read_input(spark, data_dir, "control_items"),
    )


def bronze_text_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw sales as tab-separated files and read them back."""
    export_path = Lake.scratch(spark).path("exports/sales")
    export.export_sales(read_input(spark, data_dir, "sales_bronze"), export_path)
    return export.read_exported_sales(spark, export_path)
