"""Quality checks and reports over a data directory. Jobs write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.gold.job import build_star
from fizzlake.lake import Lake
from fizzlake.landing.parsing import parse_files
from fizzlake.quality import (
    accounting,
    anomalies,
    configured,
    consistency,
    gates,
    profiling,
    quarantine,
)
from fizzlake.quality.rules import SILVER_RULES
from fizzlake.schemas import SALE_SCHEMA, SALES_BRONZE_SCHEMA, SALES_COLUMNS, SALES_FEED
from fizzlake.silver.channels import channel_lookup
from fizzlake.sources.inputs import input_path, read_input


def bronze_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw sales against the bronze rules, store the results and log the gate status."""
    bronze = read_input(spark, data_dir, "sales_bronze")
    gate_result = gates.check_bronze(Lake.scratch(spark), SALES_FEED, bronze)
    return gate_result.results.select(*gates.RULE_OUTCOME_SCHEMA.names)


def silver_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver against the silver rules, using the schema stored in its Parquet files."""
    silver = spark.read.parquet(input_path(data_dir, "sales_silver"))
    gate_result = gates.check_silver(Lake.scratch(spark), SALES_FEED, silver)
    results = gate_result.results.filter(F.col("rule_set") == SILVER_RULES.name)
    return results.select(*gates.RULE_OUTCOME_SCHEMA.names)


def gold_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold star schema and validate its fact table and denormalized view."""
    lake = Lake.scratch(spark)
    star = build_star(lake, read_input(spark, data_dir, "sales_silver"))
    gate_result = gates.check_gold(lake, SALES_FEED, star)
    return gate_result.results.select("rule_set", *gates.RULE_OUTCOME_SCHEMA.names)


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote or quarantine each load independently, so a failed load doesn't block the others."""
    lake = Lake.scratch(spark)
    return gates.gate_loads(
        read_input(spark, data_dir, "sales_bronze"),
        promoted=lake.table("bronze/promoted_sales", SALES_BRONZE_SCHEMA),
        held=lake.table("quarantine/held_loads", SALES_BRONZE_SCHEMA),
    )


def quality_rules_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the control table's rules into type, column and argument."""
    return configured.expand_rules(read_input(spark, data_dir, "control_items"))


def configured_rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file against its feed's bronze rules and store the results."""
    results = configured.check_files(
        parse_files(read_input(spark, data_dir, "landing_files")),
        read_input(spark, data_dir, "control_items"),
    )
    results_table = Lake.scratch(spark).table("quality/file_results", results.schema)
    results_table.overwrite(results)
    return results_table.read().drop("table_name")


def quality_rule_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze, silver and the gold fact table to recommend quality rules for each."""
    bronze = read_input(spark, data_dir, "sales_bronze").select(*SALES_COLUMNS)
    silver = read_input(spark, data_dir, "sales_silver").select(*SALE_SCHEMA.names)
    facts = build_star(Lake.scratch(spark), silver).facts
    return (
        profiling.recommend_rules(bronze, "bronze")
        .unionByName(profiling.recommend_rules(silver, "silver"))
        .unionByName(profiling.recommend_rules(facts, "gold"))
    )


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, lengths and approximate distinct counts of the raw sales columns."""
    bronze = read_input(spark, data_dir, "sales_bronze")
    return profiling.profile_text_columns(bronze, SALES_COLUMNS)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw sales into valid and quarantined rows, and return the latter with their reasons."""
    lake = Lake.scratch(spark)
    quarantine_table = lake.table(
        "quarantine/sales", quarantine.QUARANTINED_SALES_SCHEMA
    )
    valid_table = lake.table("bronze/good_sales", SALES_BRONZE_SCHEMA)
    quarantine.split_sales(
        read_input(spark, data_dir, "sales_bronze"), valid_table, quarantine_table
    )
    return quarantine_table.read().select(
        "row_id", "load_id", "sale_date", "volume", "reasons"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid rows by load month, region and rejection reason."""
    return quarantine.summarize_reasons(read_input(spark, data_dir, "sales_bronze"))


def duplicate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that are exact duplicates of an earlier row."""
    return accounting.find_discarded_duplicates(
        read_input(spark, data_dir, "sales_bronze")
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step between bronze and silver."""
    return accounting.removals_by_step(read_input(spark, data_dir, "sales_bronze"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's raw row counts and dollar volume with the trade group report."""
    channels = channel_lookup(read_input(spark, data_dir, "channel_groups"))
    return accounting.reconcile(read_input(spark, data_dir, "sales_bronze"), channels)


def unmatched_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels in cleaned sales that have no trade group mapping."""
    channels = channel_lookup(read_input(spark, data_dir, "channel_groups"))
    bronze = read_input(spark, data_dir, "sales_bronze")
    return accounting.find_unmapped_channels(bronze, channels)


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw years, months and week periods that don't match the sale date."""
    return consistency.find_calendar_mismatches(
        read_input(spark, data_dir, "sales_bronze")
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands, regions and channels whose totals are split across spelling variants."""
    return consistency.find_spelling_variants(
        read_input(spark, data_dir, "sales_bronze")
    )


def negative_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns (negative volumes) with gross sales per brand and region."""
    return anomalies.negative_volumes(read_input(spark, data_dir, "sales_silver"))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose volume is an outlier for their brand."""
    return anomalies.find_outliers(read_input(spark, data_dir, "sales_silver"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume percentiles per region and trade group, for use in setting thresholds."""
    return anomalies.estimate_volume_percentiles(
        read_input(spark, data_dir, "sales_silver")
    )
