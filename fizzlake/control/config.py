"""Resolve silver job configuration from control items, applying defaults."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fizzlake.functions.parsing import PARSERS
from fizzlake.landing.parsing import is_sales_feed
from fizzlake.operators.joins import lookup_join
from fizzlake.schemas import CONTROL_ITEMS_SCHEMA
from fizzlake.sources.catalog import catalog_name

NO_CONFIGURATION = "No configuration found"
CONFIGURATION_NOT_FOUND = "Configuration not found for table: "
SILVER_SUFFIX = "_silver"

_log = logging.getLogger(__name__)


class ConfigurationNotFound(LookupError):
    def __init__(self, table_name: str):
        super().__init__(CONFIGURATION_NOT_FOUND + table_name)


@dataclass(frozen=True)
class SilverSettings:
    """A control item's settings, restricted to the columns present in its feed."""

    columns: tuple[str, ...]
    remove_duplicates: bool
    critical_columns: tuple[str, ...]
    types: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...]

    @classmethod
    def of(cls, item: Row, columns: Sequence[str]) -> "SilverSettings":
        """Build settings from a :func:`resolve_items` row for the given standardized column names.

        Items are shared between feeds and may reference dropped columns, so unknown columns and
        types are skipped instead of raising. Each column uses its first valid mapping.
        """
        if missing_columns := [
            name for name in item.partition_by if name not in columns
        ]:
            _log.warning(
                "%s has no columns %s to partition by", item.table_name, missing_columns
            )
        types: dict[str, str] = {}
        for configured_name, type_name in filter(None, item.schema_mapping):
            name = (configured_name or "").lower()
            if name in columns and type_name in PARSERS:
                types.setdefault(name, type_name)
        return cls(
            columns=tuple(columns),
            remove_duplicates=item.remove_duplicates,
            critical_columns=tuple(
                name for name in columns if name in item.critical_columns
            ),
            types=tuple(sorted(types.items())),
            partition_by=tuple(name for name in item.partition_by if name in columns),
        )


def read_control(spark: SparkSession, path: str) -> DataFrame:
    """Read control items from a JSON array if the path ends in .json, otherwise from Parquet."""
    reader = spark.read.schema(CONTROL_ITEMS_SCHEMA)
    if path.lower().endswith(".json"):
        return reader.json(path, multiLine=True, mode="FAILFAST")
    return reader.parquet(path)


def silver_name(table_name: str) -> str:
    """Return the catalog name of a feed's silver table."""
    return catalog_name(table_name) + SILVER_SUFFIX


def layer_folder(item: Row, layer: str) -> str:
    """Return an item's layer path relative to the lake root, defaulting to ``LAYER/feeds/FEED``.

    The path comes from data, so segments that could allow path traversal, hide the folder from
    Spark or be interpreted as a glob are sanitized.
    """
    parts = (item[f"{layer}_path"] or "").split("://")[-1].split("/")
    safe_pattern = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}")
    safe_parts = [
        part if safe_pattern.fullmatch(part) else catalog_name(part)
        for part in parts
        if part
    ]
    return "/".join(safe_parts) or f"{layer}/feeds/{catalog_name(item.table_name)}"


def find_item(items: DataFrame, table_name: str) -> Row:
    """Look up a feed's row in the control table or in the output of :func:`resolve_items`."""
    item = items.filter(F.col("table_name") == table_name).first()
    if item is None:
        raise ConfigurationNotFound(table_name)
    return item


def flag_configured(df: DataFrame, control: DataFrame) -> DataFrame:
    """Add ``is_configured``: whether the control table has an item for the row's feed."""
    configured_feeds = control.select("table_name", F.lit(True).alias("is_configured"))
    return lookup_join(df, configured_feeds, ["table_name"]).fillna(
        False, "is_configured"
    )


def resolve_items(control: DataFrame) -> DataFrame:
    """Return each item's silver settings, with null settings replaced by defaults.

    Deduplication is enabled by default. ``partition_keys`` and ``partition_columns`` are aliases,
    and ``partition_keys`` takes precedence even when empty.
    """
    return control.select(
        "table_name",
        "silver_path",
        F.coalesce("quality_rules.remove_duplicates", F.lit(True)).alias(
            "remove_duplicates"
        ),
        _normalize_column_list(F.col("quality_rules.critical_columns")).alias(
            "critical_columns"
        ),
        _normalize_column_list(F.coalesce("partition_keys", "partition_columns")).alias(
            "partition_by"
        ),
        F.coalesce("schema_mapping", F.array()).alias("schema_mapping"),
    )


def describe_items(control: DataFrame) -> DataFrame:
    """Return the resolved settings in a flat, human-readable form."""
    return resolve_items(control).select(
        "table_name",
        F.when(is_sales_feed(), "tab").otherwise("comma").alias("field_separator"),
        F.concat("table_name", F.lit(SILVER_SUFFIX)).alias("silver_table"),
        "remove_duplicates",
        F.array_join("critical_columns", ",").alias("critical_columns"),
        F.array_join("partition_by", ",").alias("partition_by"),
        F.array_size("schema_mapping").alias("mapping_count"),
    )


def _normalize_column_list(names: Column) -> Column:
    lowercase_names = F.transform(F.array_compact(names), lambda name: F.lower(name))
    return F.coalesce(F.array_distinct(lowercase_names), F.array())
