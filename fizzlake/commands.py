"""Job entry points for a scheduler, taking storage paths as arguments.

Each function in ``COMMANDS`` is a subcommand of ``python -m fizzlake``. Its parameters are the
command's options and its docstring is the help text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.control.config import read_control
from fizzlake.control.status import STATUS_COLUMNS, upsert_status
from fizzlake.gold.incremental import IncrementalGold
from fizzlake.gold.job import GoldLocations, StoredStar, run_silver_to_gold
from fizzlake.gold.product_star import FactCounts, ProductStar
from fizzlake.gold.snapshots import GoldSnapshots
from fizzlake.gold.summary import refresh_summary
from fizzlake.lake import Lake
from fizzlake.landing import feeds
from fizzlake.landing.bronze import SalesBronze, run_landing_to_bronze
from fizzlake.landing.raw_files import read_channel_groups, read_raw_sales
from fizzlake.landing.zone import LandingZone
from fizzlake.plans.all_feeds import run_all_feeds
from fizzlake.plans.medallion import MedallionRun
from fizzlake.plans.rebuild import Rebuild
from fizzlake.plans.requests import Outcome, RequestProcessor
from fizzlake.plans.triggered import TriggeredIngest
from fizzlake.plans.withdrawal import FileWithdrawal
from fizzlake.quality import gates
from fizzlake.registry import discover_queries
from fizzlake.reports.answers import answer_from_product_star, answer_from_raw
from fizzlake.reports.warehouse import register_answer_views
from fizzlake.schemas import SALES_BRONZE_SCHEMA, SALES_FEED, SALES_SILVER_SCHEMA
from fizzlake.silver import maintenance
from fizzlake.silver.channels import channel_lookup, run_channel_load
from fizzlake.silver.cleaning import clean_sales
from fizzlake.silver.configured import run_configured_load
from fizzlake.silver.job import (
    IncrementalSilver,
    LoadCounts,
    changing_silver,
    register_sales_silver,
    run_bronze_to_silver,
    sales_silver,
)
from fizzlake.sources.bookmark import Source
from fizzlake.sources.tables import Table
from fizzlake.streaming.landing import LandingStream
from fizzlake.streaming.layers import BronzeStream, GoldStream, SilverStream
from fizzlake.streaming.monitoring import (
    DailyQuality,
    LatestRunStatus,
    RunRequestStream,
)
from fizzlake.streaming.totals import BrandMonthTotals, TopTradeGroups

STREAMS = {
    job.name: job
    for job in (
        BronzeStream,
        SilverStream,
        GoldStream,
        BrandMonthTotals,
        TopTradeGroups,
        RunRequestStream,
        LatestRunStatus,
        DailyQuality,
    )
}


class CommandFailed(Exception):
    """An expected failure, such as a failed quality gate, that ends the command with a message."""


def run(lake: Lake, landing: str, control: str, channels: str) -> DataFrame:
    """Process new sales files from landing to gold, with a quality gate after each layer."""
    control_df = read_control(lake.spark, control)
    outcomes = MedallionRun(lake).run(
        landing, control_df, _load_channel_lookup(lake, channels)
    )
    register_answer_views(lake.catalog)
    return outcomes.groupBy("status", "stopped_at").count()


def watch(
    lake: Lake, landing: str, control: str, channels: str, interval: str | None = None
) -> DataFrame:
    """Stream new sales files from the landing folders to gold, processing each one like 'run'."""
    job = LandingStream(
        lake,
        landing,
        read_control(lake.spark, control),
        _load_channel_lookup(lake, channels),
    )
    job.watch(interval)
    return job.medallion.file_runs.read().groupBy("status", "stopped_at").count()


def withdraw(lake: Lake) -> int:
    """Delete the sales rows of superseded files from the tables published by 'run'."""
    return FileWithdrawal(lake).run()


def ingest_requested(lake: Lake, requests: str, archive: str, control: str) -> int:
    """Load the archived files listed in pending run requests into their feeds' bronze tables."""
    control_df = read_control(lake.spark, control)
    return TriggeredIngest(lake).run(
        lake.read(requests), lake.read(archive), control_df
    )


def request(
    lake: Lake,
    table_name: str,
    layer: str,
    landing: str,
    control: str,
    channels: str,
    size_mb: float | None = None,
) -> Outcome:
    """Build one layer of one feed, and publish it if it passes the feed's quality rules."""
    control_df = read_control(lake.spark, control)
    processor = RequestProcessor(
        lake, landing, control_df, _load_channel_lookup(lake, channels)
    )
    outcome = processor.process(table_name, size_mb, layer.capitalize())
    if outcome.status != gates.SUCCESS:
        raise CommandFailed(outcome.message)
    return outcome


def rebuild(lake: Lake, run_id: str, channels: str, bronze: str | None = None) -> int:
    """Rebuild silver and gold from bronze. Rerun with the same run id to resume."""
    return Rebuild(lake, run_id).run(
        _load_raw_sales(lake, bronze), _load_channel_lookup(lake, channels)
    )


def ingest(lake: Lake, landing: str, feed: str | None = None) -> int:
    """Ingest the sales files that landed since the last run into bronze."""
    return run_landing_to_bronze(lake, landing, feed)


def crawl(lake: Lake, landing: str) -> DataFrame:
    """Infer every feed's schema from its landed files and register it in the catalog."""
    return feeds.crawl(
        lake, LandingZone(lake.spark, landing).lines(F.lit(True), by_feed=True)
    )


def load_channels(lake: Lake, landing: str) -> DataFrame:
    """Load the landed channel files into the silver channel table."""
    return run_channel_load(lake, landing).read()


def load_feed(
    lake: Lake, table_name: str, bronze: str, control: str, file_format: str = "parquet"
) -> str:
    """Load one feed from a table of raw string columns, as configured by its control item."""
    control_df = read_control(lake.spark, control)
    return run_configured_load(
        lake, table_name, lake.read(bronze, file_format), control_df
    ).path


def load_all_feeds(lake: Lake, landing: str, control: str) -> DataFrame:
    """Load every feed that has landed files into its own silver table."""
    lines = LandingZone(lake.spark, landing).lines(F.lit(True), by_feed=True)
    return run_all_feeds(lake, lines, read_control(lake.spark, control))


def build_silver(
    lake: Lake,
    channels: str,
    table_name: str = SALES_FEED,
    bronze: str | None = None,
    silver: str | None = None,
) -> str:
    """Rebuild the silver sales table from bronze, and quarantine invalid rows."""
    bronze = bronze or SalesBronze(lake).rows.path
    silver = silver or sales_silver(lake).path
    return run_bronze_to_silver(
        lake, table_name, bronze, silver, _load_channel_lookup(lake, channels)
    ).path


def append_silver(lake: Lake, channels: str, bronze: str | None = None) -> LoadCounts:
    """Clean bronze files not yet recorded in the bookmark and append them to incremental silver."""
    if bronze:
        source = _get_table_source(lake, bronze, SALES_BRONZE_SCHEMA)
    else:
        sales_bronze = _get_ingested_bronze(lake)
        source = Source(sales_bronze.rows.whole, sales_bronze.batch_count())
    return IncrementalSilver(lake).run(source, _load_channel_lookup(lake, channels))


def merge_silver(lake: Lake, channels: str, bronze: str | None = None) -> DataFrame:
    """Insert new and late-arriving sales into silver, skipping existing records."""
    incoming = clean_sales(
        _load_raw_sales(lake, bronze), _load_channel_lookup(lake, channels)
    )
    with changing_silver(lake) as silver:
        return maintenance.merge_sales(silver, incoming)


def reload_silver(
    lake: Lake, channels: str, months: str, bronze: str | None = None
) -> DataFrame:
    """Reload the given months of silver from bronze, leaving all other months unchanged."""
    year_months = [tuple(map(int, month.split("-"))) for month in months.split(",")]
    raw = _load_raw_sales(lake, bronze)
    with changing_silver(lake) as silver:
        return maintenance.reload_months(
            silver, raw, _load_channel_lookup(lake, channels), year_months
        )


def remap_silver(lake: Lake, channels: str) -> DataFrame:
    """Backfill the trade groups in silver after the channel file has changed."""
    with changing_silver(lake) as silver:
        return maintenance.backfill_trade_groups(
            silver, _load_channel_lookup(lake, channels)
        )


def build_gold(
    lake: Lake,
    silver: str | None = None,
    gold: str | None = None,
    file_format: str = "parquet",
    null_safe: bool = False,
) -> GoldLocations:
    """Rebuild the gold star schema from silver, and register its tables and reporting views."""
    locations = GoldLocations.under(gold or lake.path("gold"))
    silver = silver or register_sales_silver(lake)
    run_silver_to_gold(
        lake, silver, locations, null_safe=null_safe, file_format=file_format
    )
    register_answer_views(lake.catalog)
    return locations


def append_gold(lake: Lake, silver: str | None = None) -> int:
    """Append newly processed rows from incremental silver to a star schema with stable keys."""
    source = (
        _get_table_source(lake, silver, SALES_SILVER_SCHEMA)
        if silver
        else IncrementalSilver(lake).finished()
    )
    return IncrementalGold(lake).run(source)


def publish_gold(lake: Lake, silver: str | None = None) -> int:
    """Rebuild the star schema and publish it atomically as a new snapshot."""
    version = GoldSnapshots(lake).publish(_load_silver_sales(lake, silver))
    register_answer_views(lake.catalog, version)
    return version


def roll_back_gold(lake: Lake, version: int) -> int:
    """Roll back the star schema to an earlier snapshot."""
    current_version = GoldSnapshots(lake).roll_back(version)
    register_answer_views(lake.catalog, current_version)
    return current_version


def summarize(lake: Lake, silver: str | None = None) -> DataFrame:
    """Refresh the monthly summary for dashboards."""
    return refresh_summary(lake, _load_silver_sales(lake, silver))


def check(
    lake: Lake, layer: str, source: str | None = None, table_name: str = SALES_FEED
) -> DataFrame:
    """Validate bronze, silver or gold against its quality rules, and fail on any violation."""
    if layer == "bronze":
        validation = gates.check_bronze(lake, table_name, _load_raw_sales(lake, source))
    elif layer == "silver":
        validation = gates.check_silver(
            lake, table_name, _load_silver_sales(lake, source)
        )
    elif layer == "gold":
        star = StoredStar(lake.spark, GoldLocations.under(source or lake.path("gold")))
        if not star.facts.exists():
            raise CommandFailed(f"There is no fact table at {star.facts.path}")
        validation = gates.check_gold(lake, table_name, star.read())
    else:
        raise CommandFailed("The layer must be bronze, silver or gold")
    if not validation.passed:
        failed_rules = sorted(
            {rule.rule_text for rule in validation.results.collect() if not rule.passed}
        )
        raise CommandFailed(f"{gates.QUALITY_FAILURE}: {', '.join(failed_rules)}")
    return validation.results


def status(lake: Lake, control: str) -> DataFrame:
    """Apply the run log to the lake's copy of the control table and show each feed's status."""
    updated = upsert_status(
        lake, read_control(lake.spark, control), lake.run_log.read()
    )
    return updated.select("table_name", *STATUS_COLUMNS)


def stream(
    lake: Lake,
    name: str,
    inbox: str,
    interval: str | None = None,
    channels: str | None = None,
) -> DataFrame:
    """Run a streaming job at a trigger interval like '1 minute', or until its inbox is drained."""
    if name not in STREAMS:
        raise CommandFailed(f"The stream must be one of {', '.join(STREAMS)}")
    if STREAMS[name] is not SilverStream:
        job = STREAMS[name](lake)
    elif channels:
        job = SilverStream(lake, _load_channel_lookup(lake, channels))
    else:
        raise CommandFailed(f"{name} needs the channel file")
    job.start(inbox, interval).awaitTermination()
    return job.result()


def product_star(
    spark: SparkSession, sales: str, channels: str, output: str
) -> FactCounts:
    """Clean the sales and channel files, build the product star schema, and save it as CSV."""
    star = ProductStar(spark, output)
    return star.build(
        read_raw_sales(spark, sales), read_channel_groups(spark, channels)
    )


def star_answers(spark: SparkSession, star: str, output: str) -> DataFrame:
    """Answer the three business questions from a saved product star schema and save the results."""
    return answer_from_product_star(ProductStar(spark, star), output)


def quick_answers(
    spark: SparkSession, sales: str, channels: str, output: str
) -> DataFrame:
    """Answer the three business questions from a raw sales file and save the results."""
    raw = read_raw_sales(spark, sales)
    return answer_from_raw(raw, read_channel_groups(spark, channels), output)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data folder, optionally saving the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise CommandFailed(f"The query must be one of {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _load_channel_lookup(lake: Lake, channels: str) -> DataFrame:
    return channel_lookup(read_channel_groups(lake.spark, channels))


def _load_raw_sales(lake: Lake, bronze: str | None) -> DataFrame:
    return (
        read_raw_sales(lake.spark, bronze)
        if bronze
        else _get_ingested_bronze(lake).finished_rows()
    )


def _get_ingested_bronze(lake: Lake) -> SalesBronze:
    sales_bronze = SalesBronze(lake)
    if not sales_bronze.rows.whole.exists():
        raise CommandFailed("Nothing has been ingested into this lake yet")
    return sales_bronze


def _get_table_source(lake: Lake, path: str, schema: StructType) -> Source:
    table = Table(lake.spark, path, schema)
    if not table.exists():
        raise CommandFailed(f"There is no Parquet table at {path}")
    return Source(table)


def _load_silver_sales(lake: Lake, silver: str | None) -> DataFrame:
    return lake.read(silver or register_sales_silver(lake))


COMMANDS = (
    run,
    watch,
    withdraw,
    ingest_requested,
    request,
    rebuild,
    ingest,
    crawl,
    load_channels,
    load_feed,
    load_all_feeds,
    build_silver,
    append_silver,
    merge_silver,
    reload_silver,
    remap_silver,
    build_gold,
    append_gold,
    publish_gold,
    roll_back_gold,
    summarize,
    check,
    status,
    stream,
    product_star,
    star_answers,
    quick_answers,
    query,
)
