"""Incremental maintenance of a silver table, writing only to the affected partitions."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import any_of
from fizzlake.functions.money import finite_or_null, total
from fizzlake.functions.parsing import parse_integer
from fizzlake.operators.joins import lookup_join
from fizzlake.schemas import CHANNEL, MONTH_PARTITIONS, SALE_KEY_COLUMNS, TRADE_GROUP
from fizzlake.silver.cleaning import clean_sales
from fizzlake.silver.lineage import stamp_sales
from fizzlake.sources.storage import (
    materialize,
    materialize_bounded,
    materialize_result,
)
from fizzlake.sources.tables import Table


def reload_months(
    silver: Table,
    bronze: DataFrame,
    channels: DataFrame,
    months: Iterable[tuple[int, int]],
) -> DataFrame:
    """Reload the given (year, month) partitions from bronze and return stats for all partitions.

    A requested month with no valid bronze rows is left unchanged.
    """
    year, month = (parse_integer(F.col(name)) for name in MONTH_PARTITIONS)
    # Duplicates fall in the same month, so it is safe to filter by month before deduplicating.
    filtered = bronze.filter(
        F.array(year, month).isin([F.lit(list(pair)) for pair in months])
    )
    reloaded = stamp_sales(clean_sales(filtered, channels), "silver_month_reload")
    result = silver.replace_partitions(
        reloaded, months=F.collect_set(F.array(*MONTH_PARTITIONS))
    )
    was_replaced = any_of(_is_month(*pair) for pair in result.metrics["months"])
    return (
        silver.read()
        .groupBy(*MONTH_PARTITIONS)
        .agg(
            was_replaced.alias("was_replaced"),
            F.count("*").alias("row_count"),
            total(finite_or_null("volume")).alias("total_volume"),
        )
    )


def merge_sales(silver: Table, incoming: DataFrame) -> DataFrame:
    """Insert cleaned sales that are not yet in the table and return stats for all partitions.

    The merge is append-only and idempotent: an interrupted run loses no existing rows, and a retry
    inserts only the rows that are still missing.
    """
    return materialize_result(silver.spark, lambda: _merge(silver, incoming))


def backfill_trade_groups(silver: Table, channels: DataFrame) -> DataFrame:
    """Backfill trade groups from an updated lookup, then read back and return the changed rows.

    Only partitions with stale rows are rewritten, and only the trade group column is updated.
    """
    lookup = channels.select(CHANNEL, F.col(TRADE_GROUP).alias("current_group"))
    stale = materialize(
        lookup_join(silver.read(), lookup, [CHANNEL])
        .filter(~F.equal_null(TRADE_GROUP, "current_group"))
        .select(
            "row_id", F.col(TRADE_GROUP).alias("old_trade_group"), *silver.partition_by
        )
    )
    if not stale.isEmpty():
        affected = lookup_join(silver.read_partitions_of(stale), lookup, [CHANNEL])
        # The scan is already clustered by partition, so the write needs no shuffle.
        target = replace(silver, rebalance=False)
        target.replace_partitions(
            affected.withColumn(TRADE_GROUP, F.col("current_group"))
        )
    return (
        silver.read_partitions_of(stale)
        .join(stale.select("row_id", "old_trade_group"), "row_id")
        .select(
            "row_id",
            "old_trade_group",
            F.col(TRADE_GROUP).alias("new_trade_group"),
            "volume",
        )
    )


def _merge(silver: Table, incoming: DataFrame) -> DataFrame:
    snapshot = silver.read()
    with_lineage = stamp_sales(incoming, "silver_late_merge")
    incoming = materialize_bounded(with_lineage.select(*silver.schema.names))
    silver.append(_find_new_sales(incoming, silver.read_partitions_of(incoming)))

    # ``snapshot`` listed its files before the append, so it still returns the pre-merge rows.
    combined = (
        silver.read()
        .select(*MONTH_PARTITIONS, F.lit("after").alias("source"), "volume")
        .union(snapshot.select(*MONTH_PARTITIONS, F.lit("before"), F.lit(None)))
        .union(incoming.select(*MONTH_PARTITIONS, F.lit("incoming"), F.lit(None)))
    )
    before_count, incoming_count, after_count = (
        F.count_if(F.col("source") == source)
        for source in ("before", "incoming", "after")
    )
    return combined.groupBy(*MONTH_PARTITIONS).agg(
        before_count.alias("stored_rows"),
        (after_count - before_count).alias("inserted_rows"),
        (incoming_count - (after_count - before_count)).alias("skipped_rows"),
        total(finite_or_null("volume")).alias("total_volume"),
    )


def _find_new_sales(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new sales. Most postdate all existing rows, so only late arrivals are anti-joined."""
    max_sale_day = existing.agg(F.max(F.unix_date("sale_date"))).first()[0]
    is_newer = (F.unix_date("sale_date") > F.lit(max_sale_day)).eqNullSafe(True)
    keys = existing.select(*SALE_KEY_COLUMNS).distinct()
    late = lookup_join(
        incoming.filter(~is_newer), keys, SALE_KEY_COLUMNS, "anti", null_safe=True
    )
    return incoming.filter(is_newer).unionByName(late)


def _is_month(year: int, month: int) -> Column:
    return F.col("sale_year").eqNullSafe(year) & F.col("sale_month").eqNullSafe(month)
