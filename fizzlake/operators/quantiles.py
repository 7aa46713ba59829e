"""Exact quantiles of groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.operators.joins import with_group_aggregates
from fizzlake.operators.numbering import add_exclusive_prefix_sum


def compute_exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute exact nearest-rank quantiles for each group.

    For a group of n rows sorted ascending, this is the value at 1-based rank ceil(quantile * n).

    Equal values are counted before the shuffle, and the counts are then summed across tasks.
    Spark's built-in ``percentile`` would hold all distinct values of a group in one task's memory.
    """
    frequency = F.col("_copies")
    counts_df = df.groupBy(*group_by, value_col).agg(F.count("*").alias("_copies"))
    prefix_sums_df = add_exclusive_prefix_sum(
        counts_df, [*group_by, value_col], frequency, "_before"
    )
    stats_df = with_group_aggregates(
        prefix_sums_df, group_by, _start=F.min("_before"), _size=F.sum(frequency)
    )
    cumulative_count = F.col("_before") - F.col("_start") + frequency
    return stats_df.groupBy(*group_by).agg(
        *(
            F.min(
                F.when(cumulative_count >= F.col("_size") * quantile, F.col(value_col))
            ).alias(name)
            for name, quantile in quantiles.items()
        )
    )
