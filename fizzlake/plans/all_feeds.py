"""Run the config-driven silver job for every feed that has landed files."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fizzlake.control.config import CONFIGURATION_NOT_FOUND, resolve_items
from fizzlake.control.status import upsert_status
from fizzlake.lake import Lake
from fizzlake.landing.feeds import FeedRecords, records_to_columns, feed_columns
from fizzlake.schemas import LONG, STRING, struct
from fizzlake.session import map_concurrently
from fizzlake.silver.configured import write_feed
from fizzlake.sources.run_log import COMPLETED, FAILED
from fizzlake.sources.storage import materialize
from fizzlake.sources.tables import create_literal_df

JOB_NAME = "all_feeds_silver_run"

_OUTCOME_SCHEMA = struct(table_name=STRING, record_count=LONG, error_message=STRING)


def run_all_feeds(lake: Lake, lines_df: DataFrame, control_df: DataFrame) -> DataFrame:
    """Rebuild each configured feed's silver table from parsed files and report every feed's status.

    Files are parsed once and partitioned by feed, so each feed's job reads only its own partition.
    There is at most one job per control item, and a failed job doesn't stop the others. Every
    outcome is written to the run log and upserted into the lake's copy of the control table.
    """
    feed_records = FeedRecords(lake)
    feed_records.overwrite(lines_df)
    records_df = feed_records.read()
    feeds_df = materialize(feed_columns(records_df))

    def load_feed(feed: Row) -> tuple[str, int, str | None]:
        try:
            raw_df = records_to_columns(
                records_df.filter(F.col("table_name") == feed.table_name), feed.columns
            )
            _, record_count = write_feed(lake, feed, raw_df, JOB_NAME)
            return feed.table_name, record_count, None
        except Exception as error:
            return feed.table_name, 0, str(error)

    configured_feeds = feeds_df.join(resolve_items(control_df), "table_name").collect()
    # Start the largest feeds first so they don't become stragglers.
    configured_feeds.sort(key=lambda feed: feed.rows_read, reverse=True)
    outcomes_df = create_literal_df(
        lake.spark,
        map_concurrently(lake.spark, load_feed, configured_feeds),
        _OUTCOME_SCHEMA,
    )

    is_configured = F.isnotnull("record_count")
    not_found_message = F.concat(F.lit(CONFIGURATION_NOT_FOUND), "table_name")
    error = F.when(is_configured, F.col("error_message")).otherwise(not_found_message)
    report_df = feeds_df.join(outcomes_df, "table_name", "left").select(
        "table_name",
        F.when(error.isNull(), COMPLETED).otherwise(FAILED).alias("status"),
        F.when(is_configured, F.col("rows_read")).otherwise(0).alias("rows_read"),
        F.zeroifnull("record_count").alias("record_count"),
        error.alias("error_message"),
    )
    statuses_df = report_df.withColumns(
        {"layer": F.lit("silver"), "processing_status": F.col("status")}
    )
    upsert_status(lake, control_df, lake.run_log.record_all(statuses_df, "table_name"))
    return report_df
