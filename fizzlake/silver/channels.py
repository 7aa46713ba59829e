"""Lookup table that maps each sales channel to its trade group and trade type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import silver_name
from fizzlake.functions.conditions import all_not_null
from fizzlake.lake import Lake
from fizzlake.landing.parsing import accepted_records
from fizzlake.landing.zone import LandingZone
from fizzlake.operators.joins import lookup_join, require_unique
from fizzlake.operators.numbering import first_per_group
from fizzlake.schemas import (
    CHANNEL,
    CHANNEL_COLUMNS,
    CHANNEL_MAPPING_SCHEMA,
    LONG,
    STRING,
    TRADE_GROUP,
    TRADE_TYPE,
    struct,
)
from fizzlake.sources.storage import materialize, temporary_stages
from fizzlake.sources.tables import Table
from fizzlake.sources.versions import VersionedTable

CHANNEL_FEED = "channel_data"
SILVER_CHANNELS_SCHEMA = struct(
    CHANNEL_MAPPING_SCHEMA, record_count=LONG, first_file_id=LONG
)


def filter_complete_mappings(channels: DataFrame) -> DataFrame:
    return channels.filter(all_not_null(*CHANNEL_COLUMNS))


def channel_lookup(channel_groups: DataFrame) -> DataFrame:
    """Return the first complete mapping for each channel in the lookup file."""
    deduplicated = first_per_group(
        filter_complete_mappings(channel_groups), [CHANNEL], ["line_no"]
    )
    return deduplicated.select(*CHANNEL_COLUMNS)


def add_trade_group(sales: DataFrame, channels: DataFrame) -> DataFrame:
    """Add trade group and type from a :func:`channel_lookup`; null for unmatched channels."""
    return lookup_join(sales, channels.select(*CHANNEL_COLUMNS), [CHANNEL])


def extract_landed_mappings(parsed_lines: DataFrame) -> DataFrame:
    """Extract complete mappings from the parsed lines of channel files."""
    return filter_complete_mappings(accepted_records(parsed_lines, CHANNEL_COLUMNS))


def run_channel_load(
    lake: Lake, landing_path: str, table_name: str = CHANNEL_FEED
) -> Table:
    """Rebuild and register the silver table of all distinct mappings in the landing zone."""
    silver = lake.table("silver/channels", SILVER_CHANNELS_SCHEMA)
    with lake.run_log.tracking(table_name, "silver") as run, temporary_stages(
        lake.spark
    ):
        lines = LandingZone(lake.spark, landing_path).lines(
            F.col("table_name") == table_name
        )
        mappings = (
            extract_landed_mappings(lines)
            .groupBy(*CHANNEL_COLUMNS)
            .agg(
                F.count("*").alias("record_count"),
                F.min("file_id").alias("first_file_id"),
            )
        )
        run.record_count = silver.overwrite(mappings).row_count
        lake.catalog.register(silver_name(table_name), silver)
    return silver


def merge_mappings(channels: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each channel's latest mapping into the existing lookup and add ``change_type``."""
    newest_first = [F.desc("landed_at"), F.desc("file_id"), TRADE_GROUP, TRADE_TYPE]
    mapping = F.struct(TRADE_GROUP, TRADE_TYPE)
    existing = channels.select(CHANNEL, mapping.alias("old"))
    latest = first_per_group(updates, [CHANNEL], newest_first).select(
        CHANNEL, mapping.alias("new")
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = existing.join(latest, CHANNEL, "full").withColumn(
        "final", F.coalesce("new", "old")
    )
    return merged.select(CHANNEL, "final.*", change_type.alias("change_type"))


def get_lookup_table(lake: Lake) -> VersionedTable:
    schema = struct(CHANNEL_MAPPING_SCHEMA, change_type=STRING)
    return lake.versioned_table("silver/channel_lookup", schema)


def upsert_lookup(lake: Lake, channels: DataFrame, updates: DataFrame) -> DataFrame:
    """Publish the merged lookup. Fail on duplicate channels, which would fan out the sales join."""
    merged = materialize(merge_mappings(channels, updates))
    require_unique(merged, [CHANNEL])
    table = get_lookup_table(lake)
    table.replace(merged)
    return table.read()
