"""Reconcile row counts and dollar volume between bronze and silver.

Rows are deduplicated and counted first, so a row that was delivered a million times is shuffled
about once per task and parsed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import first_true_condition_name
from fizzlake.functions.money import total
from fizzlake.functions.parsing import parse_number
from fizzlake.operators.columns import explode_variants
from fizzlake.operators.copies import collapse_copies, find_duplicate_candidates
from fizzlake.operators.joins import lookup_join, with_size_stats
from fizzlake.operators.sizes import limit_task_size
from fizzlake.schemas import CHANNEL, REGION, SALES_COLUMNS, TRADE_GROUP
from fizzlake.silver.channels import add_trade_group
from fizzlake.silver.cleaning import (
    is_valid_sale,
    get_distinct_valid_sales,
    reject_rules,
)
from fizzlake.sources.storage import (
    ensure_small_splits,
    materialize,
    materialize_bounded,
)


def find_discarded_duplicates(bronze: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication, each with the id of its first occurrence."""
    sales = ensure_small_splits(bronze.select("row_id", "load_id", *SALES_COLUMNS))
    with limit_task_size(sales):
        candidates = materialize(find_duplicate_candidates(sales, SALES_COLUMNS))
        groups = collapse_copies(
            candidates,
            SALES_COLUMNS,
            kept_row_id=F.min("row_id"),
            kept_load_id=F.min_by("load_id", "row_id"),
            copy_count=F.count("*"),
        )
        duplicate_groups = with_size_stats(groups.filter(F.col("copy_count") > 1))
    return (
        lookup_join(
            candidates, duplicate_groups, SALES_COLUMNS, "inner", null_safe=True
        )
        .filter(F.col("row_id") != F.col("kept_row_id"))
        .withColumn("same_load", F.col("load_id") == F.col("kept_load_id"))
        .select("row_id", "load_id", "kept_row_id", "same_load", "copy_count")
    )


def removals_by_step(bronze: DataFrame) -> DataFrame:
    """Count the input, removed and output rows of each cleaning step in a single pass."""
    rules = reject_rules()
    removal_counts = (
        _deduplicate_with_counts(bronze)
        .withColumn("step", first_true_condition_name(rules))
        .agg(
            F.zeroifnull(F.sum("copies")).alias("raw_rows"),
            F.array(
                F.zeroifnull(F.sum(F.col("copies") - 1)),
                *(F.count_if(F.col("step") == name) for name in rules),
            ).alias("removed"),
        )
    )
    step_no = F.col("step") + 1
    cumulative_removed = F.aggregate(
        F.slice("removed", 1, step_no), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    rows_out = F.col("raw_rows") - cumulative_removed
    steps = removal_counts.select(
        "*", F.posexplode("removed").alias("step", "rows_removed")
    ).select(
        step_no.alias("step_no"),
        F.get(F.lit(["duplicates", *rules]), "step").alias("step_name"),
        (rows_out + F.col("rows_removed")).alias("rows_in"),
        "rows_removed",
        rows_out.alias("rows_out"),
    )
    return materialize_bounded(steps)


def reconcile(bronze: DataFrame, channels: DataFrame) -> DataFrame:
    """Sum rows and volume by region and outcome: duplicate, rejected, unmapped or reported."""
    outcome = (
        F.when(~is_valid_sale(), "rejected")
        .when(F.isnull(TRADE_GROUP), "unmapped")
        .otherwise("reported")
    )
    outcome_counts = explode_variants(
        {"outcome": outcome, "row_count": F.lit(1).cast("long")},
        {"outcome": F.lit("duplicate"), "row_count": F.col("copies") - 1},
    )
    weighted_volume = parse_number(F.col("volume")) * F.col("row_count")
    return materialize_bounded(
        add_trade_group(_deduplicate_with_counts(bronze), channels)
        .select(F.col(REGION).alias("region"), "volume", outcome_counts)
        .filter(F.col("row_count") > 0)
        .withColumn("volume", weighted_volume)
        .groupBy("region", "outcome")
        .agg(
            F.sum("row_count").alias("row_count"), total("volume").alias("total_volume")
        )
    )


def find_unmapped_channels(bronze: DataFrame, channels: DataFrame) -> DataFrame:
    """Summarize sales of channels missing from the lookup, which trade group reports exclude.

    Duplicates have the same channel, so mapped rows are filtered out before deduplication and
    only the few unmapped rows are shuffled.
    """
    unmapped = lookup_join(bronze, channels, [CHANNEL], "anti")
    return materialize_bounded(
        get_distinct_valid_sales(unmapped)
        .groupBy(CHANNEL)
        .agg(
            F.count("*").alias("row_count"),
            total("volume").alias("total_volume"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )


def _deduplicate_with_counts(bronze: DataFrame) -> DataFrame:
    return collapse_copies(
        ensure_small_splits(bronze), SALES_COLUMNS, copies=F.count("*")
    )
