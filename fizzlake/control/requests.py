"""Dispatch and profile requests to process a feed into a layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import NO_CONFIGURATION
from fizzlake.functions.calendar import utc_month
from fizzlake.functions.conditions import first_true_condition_name
from fizzlake.functions.money import finite_or_null
from fizzlake.operators.joins import lookup_join
from fizzlake.sources.run_log import FAILED

ACCEPTED = "accepted"
UNKNOWN_LAYER = "Unknown layer"

# Inclusive lower bounds, in megabytes, for medium and large loads.
MEDIUM_LOAD_MB = 400
LARGE_LOAD_MB = 10_000

# Maps each target layer to (layer to validate, quality check name).
LAYER_CHECKS = {
    "Bronze": ("Landing", "Structural and Schema Validation"),
    "Silver": ("Silver", "Completeness and Consistency"),
    "Gold": ("Gold", "Accuracy and Business Rules"),
}


def size_class(size_mb: Column) -> Column:
    """Classify a load as 'small', 'medium' or 'large'. Unknown sizes default to 'large'."""
    return (
        F.when(size_mb < MEDIUM_LOAD_MB, "small")
        .when(size_mb < LARGE_LOAD_MB, "medium")
        .otherwise("large")
    )


def dispatch(requests: DataFrame, control: DataFrame) -> DataFrame:
    """Accept or reject each distinct request; add size class, check and path to accepted ones."""
    paths = F.struct(
        *(F.col(f"{layer.lower()}_path").alias(layer) for layer in LAYER_CHECKS)
    )
    feed_paths = control.select("table_name", paths.alias("paths"))
    job_settings = F.coalesce(*(_layer_settings(layer) for layer in LAYER_CHECKS))
    error_message = first_true_condition_name(
        {
            NO_CONFIGURATION: F.col("paths").isNull(),
            UNKNOWN_LAYER: F.col("work").isNull(),
        }
    )
    return (
        lookup_join(requests.distinct(), feed_paths, ["table_name"])
        .withColumn("work", F.when(F.col("paths").isNotNull(), job_settings))
        .select(
            "request_id",
            "table_name",
            "target_layer",
            F.when(error_message.isNull(), ACCEPTED).otherwise(FAILED).alias("status"),
            error_message.alias("message"),
            "work.*",
        )
    )


def size_profile(requests: DataFrame) -> DataFrame:
    """Aggregate request counts and payload megabytes by feed, UTC month and size class."""
    size_mb = F.col("payload_size_mb")
    return (
        requests.select("request_id", "requested_at", "table_name", size_mb)
        .distinct()
        .groupBy(
            "table_name",
            utc_month("requested_at").alias("month_start"),
            size_class(size_mb).alias("size_class"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.sum(finite_or_null(size_mb)).alias("total_mb"),
            F.max(finite_or_null(size_mb)).alias("max_mb"),
        )
    )


def _layer_settings(layer: str) -> Column:
    check_layer, check_name = LAYER_CHECKS[layer]
    job_settings = F.struct(
        size_class(F.col("payload_size_mb")).alias("size_class"),
        F.lit(check_layer).alias("check_layer"),
        F.lit(check_name).alias("check_name"),
        F.col("paths")[layer].alias("target_path"),
    )
    return F.when(F.col("target_layer") == layer, job_settings)
