"""Generic silver job, configured by each feed's control item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fizzlake.control.config import (
    SilverSettings,
    find_item,
    layer_folder,
    resolve_items,
    silver_name,
)
from fizzlake.functions.conditions import all_not_null
from fizzlake.lake import Lake
from fizzlake.operators.columns import (
    cast_columns,
    explode_variants,
    standardize_columns,
)
from fizzlake.operators.copies import collapse_copies
from fizzlake.schemas import LINEAGE_SCHEMA, STRING
from fizzlake.silver.lineage import add_lineage
from fizzlake.sources.storage import ensure_small_splits, temporary_stages
from fizzlake.sources.tables import Table

JOB_NAME = "configured_silver_load"
# Standardized column names never end in an underscore, so partition keys can't collide with them.
KEY_SUFFIX = "_key_"

_SAFE_KEY_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 _.-]{0,63}\z"


def apply_settings(
    raw: DataFrame, settings: SilverSettings, job_name: str = JOB_NAME
) -> DataFrame:
    """Drop rows with nulls in critical columns, optionally deduplicate, cast and add lineage.

    A value that fails to cast becomes null; its row is kept with ``data_quality_passed`` false.
    Source columns whose names collide with lineage columns are prefixed with 'source_'.
    """
    df = raw.filter(all_not_null(*settings.critical_columns))
    if settings.remove_duplicates:
        df = collapse_copies(df, df.columns)
    target_types = dict(settings.types)
    null_flags = F.array(*map(F.isnull, target_types))
    typed = cast_columns(df.withColumn("_nulls", null_flags), target_types)
    flagged = typed.withColumn("_converted", F.col("_nulls") == null_flags)
    flagged = flagged.withColumnsRenamed(
        {name: f"source_{name}" for name in LINEAGE_SCHEMA.names}
    )
    return add_lineage(flagged, job_name, F.col("_converted")).drop(
        "_nulls", "_converted"
    )


def with_partition_keys(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, tuple[str, ...]]:
    """Add path-safe keys for ``columns``; return the DataFrame and the partition column names.

    Not every string is a safe partition value: an empty one is read back as null, and a long one
    fails the write. String columns therefore stay in the data files, and the table is partitioned
    by a derived key: the value itself if it is short and path-safe, otherwise its MD5 hash.
    """
    derived_keys = {
        name
        + KEY_SUFFIX: F.when(
            F.col(name).rlike(_SAFE_KEY_PATTERN), F.col(name)
        ).otherwise(F.md5(name))
        for name in columns
        if df.schema[name].dataType == STRING
    }
    partition_by = (
        name + KEY_SUFFIX if name + KEY_SUFFIX in derived_keys else name
        for name in columns
    )
    return df.withColumns(derived_keys), tuple(partition_by)


def write_feed(
    lake: Lake, item: Row, raw: DataFrame, job_name: str = JOB_NAME
) -> tuple[Table, int]:
    """Rebuild and register a resolved control item's silver table; return it and its row count."""
    settings = SilverSettings.of(item, raw.columns)
    cleaned = apply_settings(raw, settings, job_name)
    output_df, partition_by = with_partition_keys(cleaned, settings.partition_by)
    silver = lake.table(layer_folder(item, "silver"), output_df.schema, partition_by)
    record_count = silver.rebuild(output_df).row_count
    lake.catalog.register(silver_name(item.table_name), silver)
    return silver, record_count


def run_configured_load(
    lake: Lake, table_name: str, raw: DataFrame, control: DataFrame
) -> Table:
    """Rebuild a feed's silver table from its raw string columns, register it and log the run."""
    with lake.run_log.tracking(table_name, "silver") as run, temporary_stages(
        lake.spark
    ):
        item = find_item(resolve_items(control), table_name)
        silver, run.record_count = write_feed(
            lake, item, ensure_small_splits(standardize_columns(raw))
        )
    return silver


def describe_columns(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return the data type, partition flag, null count and row count for each of ``columns``."""
    column_profiles = (
        {
            "column_name": F.lit(name),
            "data_type": F.lit(table.schema[name].dataType.simpleString()),
            "is_partition": F.lit(
                bool({name, name + KEY_SUFFIX} & set(table.partition_by))
            ),
            "null_count": F.count_if(F.isnull(name)),
            "record_count": F.count("*"),
        }
        for name in columns
    )
    return table.read().select(explode_variants(*column_profiles))
