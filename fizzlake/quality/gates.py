"""Quality gates: store rule results and decide whether data is promoted to the next layer."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.gold.star import Star
from fizzlake.lake import Lake
from fizzlake.operators.joins import lookup_join
from fizzlake.quality import rules
from fizzlake.schemas import BOOLEAN, LONG, SALE_SCHEMA, STRING, struct
from fizzlake.session import run_concurrently
from fizzlake.sources.run_log import COMPLETED, FAILED
from fizzlake.sources.storage import materialize
from fizzlake.sources.tables import BatchTable, Table

QUALITY_FAILURE = "Data Quality check failed"
SUCCESS = "success"

RULE_OUTCOME_SCHEMA = struct(
    rule_type=STRING,
    column_name=STRING,
    total_rows=LONG,
    failing_rows=LONG,
    passed=BOOLEAN,
    gate_passed=BOOLEAN,
)
RULE_RESULTS_SCHEMA = struct(
    struct(table_name=STRING, layer=STRING, rule_set=STRING, rule_text=STRING),
    RULE_OUTCOME_SCHEMA,
)


@dataclass(frozen=True)
class GateResult:
    passed: bool
    checked_rows: int
    results: DataFrame


def rule_results(lake: Lake) -> BatchTable:
    """Return the rule result history table; ``batch_id`` is the check timestamp in nanoseconds."""
    return BatchTable(
        lake.spark, lake.path("quality/rule_results"), RULE_RESULTS_SCHEMA
    )


def store_results(lake: Lake, table_name: str, results: DataFrame) -> GateResult:
    batch = rule_results(lake).batch(time.time_ns())
    metrics = batch.overwrite(
        results.withColumn("table_name", F.lit(table_name)),
        passed=F.bool_and("passed"),
        checked_rows=F.max("total_rows"),
    ).metrics
    return GateResult(metrics["passed"], metrics["checked_rows"], batch.read())


def record_gate_result(
    lake: Lake, table_name: str, layer: str, results: DataFrame
) -> GateResult:
    """Store rule results and log the gate status. A failed rule does not raise an exception."""
    gate_result = store_results(lake, table_name, results)
    if gate_result.passed:
        lake.run_log.record(table_name, layer, COMPLETED, gate_result.checked_rows)
    else:
        lake.run_log.record(table_name, layer, FAILED, 0, QUALITY_FAILURE)
    return gate_result


def check_bronze(lake: Lake, table_name: str, bronze: DataFrame) -> GateResult:
    return record_gate_result(
        lake, table_name, "bronze", rules.evaluate(bronze, rules.BRONZE_RULES)
    )


def check_silver(lake: Lake, table_name: str, silver: DataFrame) -> GateResult:
    """Evaluate the silver rules, plus a 'schema' rule set for all declared columns and types."""
    schema_rules = rules.RuleSet(
        "silver", "schema", rules.build_schema_rules(SALE_SCHEMA)
    )
    results = rules.evaluate(silver, rules.SILVER_RULES, schema_rules)
    return record_gate_result(lake, table_name, "silver", results)


def check_gold(lake: Lake, table_name: str, star: Star) -> GateResult:
    """Validate the fact table's foreign keys and the joined dimension attributes in one scan."""
    results = rules.evaluate(star.wide(), rules.GOLD_FACT_RULES, rules.GOLD_WIDE_RULES)
    return record_gate_result(lake, table_name, "gold", results)


def gate_loads(bronze: DataFrame, promoted: Table, held: Table) -> DataFrame:
    """Promote or quarantine whole loads based on the bronze rules and report each load's status."""
    load_stats = materialize(
        bronze.groupBy("load_id").agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("sale_date")).alias("null_dates"),
            F.count_if(F.isnull("brand_nm")).alias("null_brands"),
        )
    )
    has_failed = F.col("null_dates") + F.col("null_brands") > 0
    failed_loads = load_stats.filter(has_failed).select("load_id")
    run_concurrently(
        bronze.sparkSession,
        lambda: promoted.overwrite(
            lookup_join(bronze, failed_loads, ["load_id"], "anti")
        ),
        lambda: held.overwrite(lookup_join(bronze, failed_loads, ["load_id"], "semi")),
    )
    promoted_counts = (
        promoted.read().groupBy("load_id").agg(F.count("*").alias("promoted_rows"))
    )
    status_cols = {
        "status": F.when(has_failed, FAILED).otherwise(SUCCESS),
        "message": F.when(has_failed, QUALITY_FAILURE),
    }
    return (
        load_stats.withColumns(status_cols)
        .join(promoted_counts, "load_id", "left")
        .fillna(0, "promoted_rows")
    )
