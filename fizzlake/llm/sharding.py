"""Size-balanced sharding using a k-d tree over metadata columns.

Each node is split at the weighted median of its widest dimension, so every shard covers a bounding
box in metadata space and holds similar rows. Exact medians are computed for all nodes of a level at
once by iterative histogram refinement. Only a few values per node are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from fizzlake.llm.columns import restore_columns, literal, stash_columns
from fizzlake.operators.numbering import add_group_row_number
from fizzlake.sources.storage import materialize, temporary_stages

HISTOGRAM_BINS = 4096

# A row's key in each dimension has its grid cell in the high bits and a tie-breaker hash below.
_CELLS = 1 << 30
_TIE_BITS = 32
_LAST_KEY = (_CELLS << _TIE_BITS) - 1


class Split(NamedTuple):
    """A node split: rows whose key in ``dimension`` exceeds ``threshold`` go to ``upper_node``."""

    dimension: int
    threshold: int
    upper_node: int


class _MedianSearch(NamedTuple):
    """The candidate key range for a node's median, and the remaining weight needed to reach it."""

    dimension: int
    low: int
    high: int
    missing: int


@dataclass(frozen=True)
class KdTree:
    """A fitted k-d tree. A node's id is its first shard id, so leaf ids are shard ids."""

    dimensions: tuple[str, ...]
    size_column: str
    id_column: str
    shards: int
    extents: tuple[tuple[float, float], ...]
    levels: tuple[dict[int, Split], ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        dimensions: Sequence[str],
        size_column: str = "size",
        id_column: str = "doc_id",
        target_bytes: int = 1 << 30,
        shards: int | None = None,
    ) -> "KdTree":
        """Fit a tree with about ``target_bytes`` per leaf, or ``shards`` balanced leaves if given.

        Numeric, date and timestamp dimensions are split by value, and all others by hash. Width is
        relative to the dimension's range over the whole table. A node with an odd number of leaves
        is split in proportion to the leaves on each side. A shard deviates from its target size by
        at most roughly the size of its largest rows.

        Null and non-finite values sort first. Ties are broken by a hash of the id, size and
        metadata, so only exact duplicates must share a shard. A null or negative size counts as
        zero. Shards may be empty if the input is small or empty.
        """
        if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
            raise ValueError(
                "A tree needs a dimension, and a positive target or number of shards"
            )
        tree = cls(tuple(dimensions), size_column, id_column, 1, ())
        inputs = tree._inputs(df)
        with temporary_stages(df.sparkSession):
            points = materialize(df.select(*inputs.values()).toDF(*inputs))
            values = (F.col(f"value_{i}") for i in range(len(dimensions)))
            bounds = (F.struct(F.min(value), F.max(value)) for value in values)
            total_bytes, *extents = points.agg(F.sum("weight"), *bounds).first()
            tree = replace(
                tree,
                shards=shards or max(1, math.ceil((total_bytes or 0) / target_bytes)),
                extents=tuple((low or 0.0, high or 0.0) for low, high in extents),
            )
            leaf_counts = {0: tree.shards}
            while unsplit := {
                node: leaves for node, leaves in leaf_counts.items() if leaves > 1
            }:
                splits = tree._split_level(tree._route(points), unsplit)
                tree = replace(tree, levels=(*tree.levels, splits))
                leaf_counts = {}
                for node, split in splits.items():
                    leaf_counts[node] = split.upper_node - node
                    leaf_counts[split.upper_node] = unsplit[node] - leaf_counts[node]
        return tree

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot``, the zero-based row number within the shard ordered by id.

        Existing columns with these names are replaced. ``df`` may differ from the fitted data.
        """
        routed = self._route(
            stash_columns(df, id=F.col(self.id_column), **self._inputs(df))
        )
        sharded = routed.drop("keys", *self._inputs(df)).withColumnRenamed(
            "node", "shard"
        )
        numbered = add_group_row_number(
            sharded, ["shard"], ["id"], "slot", "shard_rows"
        )
        return restore_columns(
            numbered.withColumn("slot", F.col("slot") - 1), df, ["shard", "slot"]
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Assign shards and write the rows to a new folder as Parquet, partitioned by shard."""
        self.assign(df).write.partitionBy("shard").parquet(folder)

    def _inputs(self, df: DataFrame) -> dict[str, Column]:
        tie_breaker = F.xxhash64(self.id_column, self.size_column, *self.dimensions)
        return {
            "weight": F.greatest(F.col(self.size_column).cast("long"), F.lit(0)),
            "tie": F.shiftrightunsigned(tie_breaker, 64 - _TIE_BITS),
            **{
                f"value_{i}": _as_number(df, name)
                for i, name in enumerate(self.dimensions)
            },
        }

    def _route(self, points: DataFrame) -> DataFrame:
        """Add each point's ``keys`` and the ``node`` it reaches in the levels fitted so far."""
        keys = (
            F.shiftleft(_cell(F.col(f"value_{i}"), *extent), _TIE_BITS) + F.col("tie")
            for i, extent in enumerate(self.extents)
        )
        routed = points.withColumns({"keys": F.array(*keys), "node": F.lit(0)})
        for splits in self.levels:
            split = self._of_node(splits, Split._fields)
            is_above = (
                F.get("keys", split["dimension"].cast("int")) > split["threshold"]
            )
            node = F.when(is_above, split["upper_node"].cast("int")).otherwise(
                F.col("node")
            )
            routed = routed.withColumn("node", node)
        return routed

    def _of_node(
        self, values: dict[int, Split | _MedianSearch], fields: Sequence[str]
    ) -> Column:
        """Look up each row's node in ``values``, returning null if it has no entry."""
        lookup = [
            values[node]._asdict() if node in values else None
            for node in range(self.shards)
        ]
        struct_fields = ", ".join(f"{field}: long" for field in fields)
        return F.get(literal(lookup, f"array<struct<{struct_fields}>>"), "node")

    def _split_level(
        self, points: DataFrame, leaf_counts: dict[int, int]
    ) -> dict[int, Split]:
        """Compute a split for each non-empty node in ``leaf_counts``."""
        keys = (F.col("keys")[i] for i in range(len(self.dimensions)))
        bounds = F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
        searches = {}
        for node, weight, ranges in (
            points.groupBy("node").agg(F.sum("weight"), bounds).collect()
        ):
            if leaves := leaf_counts.get(node):
                widths = [
                    (high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in ranges
                ]
                widest = widths.index(max(widths))
                searches[node] = _MedianSearch(
                    widest, *ranges[widest], weight * (leaves // 2) // leaves
                )
        splits = {}
        while searches:
            median_bins = self._narrow(points, searches)
            previous_searches = searches
            searches = {}
            for node, low, high, weight, remaining in median_bins.collect():
                dimension = previous_searches[node].dimension
                if low < high:
                    searches[node] = _MedianSearch(dimension, low, high, remaining)
                else:
                    # Assign the median row to whichever side gives the better balance.
                    threshold = low if 2 * remaining >= weight else low - 1
                    splits[node] = Split(
                        dimension, threshold, node + leaf_counts[node] // 2
                    )
        return splits

    def _narrow(
        self, points: DataFrame, searches: dict[int, _MedianSearch]
    ) -> DataFrame:
        """Build a histogram of each search's key range and return the bin containing the median."""
        search, key = F.col("search"), F.col("key")
        with_search = points.withColumn(
            "search", self._of_node(searches, _MedianSearch._fields)
        )
        keyed = with_search.withColumn(
            "key", F.get("keys", search["dimension"].cast("int"))
        )
        fraction = (key - search["low"]) / (search["high"] - search["low"] + 1)
        bins = (
            keyed.filter(key.between(search["low"], search["high"]))
            .groupBy(
                "node",
                search["missing"].alias("wanted"),
                F.floor(fraction * HISTOGRAM_BINS),
            )
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("weight").alias("weight"),
            )
        )
        histogram = F.sort_array(F.collect_list(F.struct("low", "high", "weight")))
        median_bin = _find_cumulative_bin(histogram, F.col("wanted")).alias("found")
        return bins.groupBy("node", "wanted").agg(median_bin).select("node", "found.*")


def _find_cumulative_bin(histogram: Column, target_weight: Column) -> Column:
    """Return the first bin where the cumulative weight reaches ``target_weight``.

    The added ``missing`` field is the weight still needed at the start of that bin.
    """

    def advance(acc: Column, next_bin: Column) -> Column:
        remaining = acc["missing"] - acc["weight"]
        return F.when(
            remaining > 0, next_bin.withField("missing", remaining)
        ).otherwise(acc)

    tail = F.slice(histogram, 2, F.size(histogram))
    return F.aggregate(tail, histogram[0].withField("missing", target_weight), advance)


def _as_number(df: DataFrame, name: str) -> Column:
    """Map a column to doubles, returning null for null or non-finite values."""
    column = F.col(name)
    data_type = df.select(name).schema[0].dataType
    if isinstance(data_type, DateType):
        return F.unix_date(column).cast("double")
    if isinstance(data_type, (NumericType, TimestampType)):
        return F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _cell(value: Column, low: float, high: float) -> Column:
    """Quantize a value to a one-based grid cell over ``[low, high]``, or 0 for null.

    Operands are halved before subtracting to avoid overflow.
    """
    fraction = (value / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
    clamped = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.when(value.isNull(), 0).otherwise(1 + F.floor(clamped * (_CELLS - 2)))
