"""Quarantine raw sales that fail silver validation, along with their rejection reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fizzlake.functions.calendar import utc_month
from fizzlake.functions.conditions import true_condition_names
from fizzlake.schemas import REGION, SALES_BRONZE_SCHEMA, STRING, struct
from fizzlake.session import run_concurrently
from fizzlake.silver.cleaning import is_valid_sale, reject_rules
from fizzlake.sources.tables import Table

QUARANTINED_SALES_SCHEMA = struct(SALES_BRONZE_SCHEMA, reasons=STRING)


def find_invalid_sales(bronze: DataFrame) -> DataFrame:
    """Return the raw rows that fail a cleaning rule, with all failed rules in ``reasons``."""
    return bronze.filter(~is_valid_sale()).withColumn(
        "reasons", true_condition_names(reject_rules())
    )


def split_sales(bronze: DataFrame, valid_table: Table, quarantine_table: Table) -> None:
    """Write each raw row to either the valid table or the quarantine table."""
    run_concurrently(
        bronze.sparkSession,
        lambda: valid_table.overwrite(bronze.filter(is_valid_sale())),
        lambda: quarantine_table.overwrite(find_invalid_sales(bronze)),
    )


def summarize_reasons(bronze: DataFrame) -> DataFrame:
    """Report invalid rows, affected loads and failure rate by UTC load month, region and reason."""
    by_load = (
        bronze.groupBy(
            "loaded_at",
            "load_id",
            F.col(REGION).alias("region"),
            true_condition_names(reject_rules()).alias("reasons"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("load_month", utc_month("loaded_at"))
    )
    # Also count every row under an empty reason to get the totals in the same pass.
    reason = F.explode(F.array_union(F.split("reasons", ","), F.array(F.lit(""))))
    total_rows = F.max("bad_rows").over(Window.partitionBy("load_month", "region"))
    return (
        by_load.withColumn("reason", reason)
        .groupBy("load_month", "region", "reason")
        .agg(
            F.sum("row_count").alias("bad_rows"),
            F.count_distinct("load_id").alias("bad_loads"),
        )
        .withColumn("total_rows", total_rows)
        .filter(F.col("reason") != "")
        .withColumn("bad_share", F.col("bad_rows") / F.col("total_rows"))
    )
