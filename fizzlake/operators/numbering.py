"""Global row numbers, ranks and running totals without a single-partition window.

Rows are range-partitioned by the sort order and materialized, so every later step sees the same
ranges even if executors are lost. Each range is computed independently and then offset by the
total of the preceding ranges. Only one value per range is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fizzlake.operators.joins import with_group_aggregates
from fizzlake.session import get_shuffle_partitions
from fizzlake.sources.storage import materialize

Order = Sequence[Column | str]

_RANGE_ID_COLUMN = "_range"
_SPLIT_ID_COLUMN = "_split"
# monotonically_increasing_id() keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Number rows from ``start`` without gaps. Tied rows get consecutive numbers."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = _repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {_RANGE_ID_COLUMN: F.spark_partition_id(), output_col: position}
        )
    )
    offset = _compute_range_offset(partitioned_df, F.lit(1))
    return partitioned_df.withColumn(
        output_col, F.col(output_col) + offset + start
    ).drop(_RANGE_ID_COLUMN)


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Order, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of a non-null integer ``weight`` over all preceding rows."""
    window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = materialize(
        _repartition_by_range(df, order_by)
        .withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE_ID_COLUMN)
        .withColumn(output_col, F.sum(weight).over(window) - weight)
    )
    offset = _compute_range_offset(partitioned_df, weight)
    return partitioned_df.withColumn(output_col, F.col(output_col) + offset).drop(
        _RANGE_ID_COLUMN
    )


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str,
    count_col: str,
) -> DataFrame:
    """Number the rows of each group from 1 and add the group size. A group may span many tasks."""
    numbered_df = add_row_number(df, [*group_by, *order_by], output_col)
    aggregates = {"_first": F.min(output_col), count_col: F.count("*")}
    row_number = F.col(output_col) - F.col("_first") + 1
    return (
        with_group_aggregates(numbered_df, group_by, **aggregates)
        .withColumn(output_col, row_number)
        .drop("_first")
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank rows as 1 plus the number of rows with a greater value, so ties share a rank."""
    numbered_df = add_row_number(df, [F.desc(value_col)], "_place", start=1)
    return with_group_aggregates(
        numbered_df, [value_col], **{output_col: F.min("_place")}
    ).drop("_place")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit to each input split before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    return top_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def _repartition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    # Use the input split ID as a tiebreaker so a skewed sort key can span several ranges.
    with_split_id_df = df.withColumn(_SPLIT_ID_COLUMN, F.spark_partition_id())
    return with_split_id_df.repartitionByRange(*order_by, _SPLIT_ID_COLUMN).drop(
        _SPLIT_ID_COLUMN
    )


def _compute_range_offset(partitioned_df: DataFrame, weight: Column) -> Column:
    if len(partitioned_df.inputFiles()) <= 1:
        return F.lit(0)
    totals = dict(partitioned_df.groupBy(_RANGE_ID_COLUMN).agg(F.sum(weight)).collect())
    preceding_totals = (
        totals.get(range_id, 0) for range_id in range(max(totals, default=0))
    )
    # Use one string literal, constant-folded into an array, to avoid an expression per range.
    offsets = F.split(
        F.lit(",".join(map(str, accumulate(preceding_totals, initial=0)))), ","
    )
    return F.get(offsets.cast("array<bigint>"), _RANGE_ID_COLUMN)
