"""Lineage columns recording which run wrote a row and whether it passed silver quality rules."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import true_condition_names
from fizzlake.quality.rules import SILVER_RULES


def add_lineage(df: DataFrame, job_name: str, passed: Column) -> DataFrame:
    """Add lineage columns, using one timestamp per run that stays the same across task retries."""
    return df.withColumns(
        {
            "processed_timestamp": F.lit(datetime.now(UTC)),
            "processing_layer": F.lit("silver"),
            "job_name": F.lit(job_name),
            "data_quality_passed": passed,
        }
    )


def stamp_sales(sales: DataFrame, job_name: str) -> DataFrame:
    """Add lineage to typed sales and list columns violating silver rules in ``failed_columns``."""
    violations = {
        rule.column: rule.is_broken(sales.schema) for rule in SILVER_RULES.rules
    }
    flagged = sales.withColumn("failed_columns", true_condition_names(violations))
    return add_lineage(flagged, job_name, passed=F.col("failed_columns") == "")
