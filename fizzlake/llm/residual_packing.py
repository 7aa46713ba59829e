"""Distributed best-fit bin packing with hierarchical merging of underfilled bins.

Items are hash-partitioned into groups of bounded size, and each group is packed independently.
Nearly full bins are final. Underfilled bins from several child groups are repacked as the items of
a parent group, recursively up to a single root.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.best_fit import best_fit_decreasing
from fizzlake.llm.columns import restore_columns, stash_columns, hash_bucket
from fizzlake.sources.storage import materialize, materialize_result

# A bin id holds the tree-wide group id in its high bits and the bin's local index in its low bits.
_BIN_BITS = 32
_PLACED = "item long, group long, sequence_id long, offset long, residual_load long"


@dataclass(frozen=True)
class ResidualPacker:
    """Packs items into sequences with a maximum length of ``capacity``.

    Each group holds about ``group_size`` items, and ``fan_in`` groups share a parent. A bin whose
    fill ratio reaches ``full_share`` is final. To keep parents no larger than their children, each
    group promotes at most its ``group_size / fan_in`` least-loaded bins and finalises the rest.
    This barely affects packing efficiency: best fit leaves at most one bin per group half empty,
    and two bins that are more than half full cannot be merged.
    """

    capacity: int
    full_share: float = 0.99
    group_size: int = 4096
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_size:
            raise ValueError(
                "The capacity must be positive, and fan_in from 2 to group_size"
            )

    def pack(self, items: DataFrame, length_column: str = "length") -> DataFrame:
        """Assign each item a ``sequence_id`` and ``offset``, packing contiguously from offset 0.

        Existing columns with these names are replaced. Every row is a separate item, including
        duplicates. A null length is treated as 0. A length above the capacity raises an error;
        ``token_pieces`` prevents this by splitting documents. Empty input returns an empty result.
        """
        length = F.coalesce(F.col(length_column).cast("long"), F.lit(0))
        df = materialize(
            stash_columns(items, length=length, item=F.monotonically_increasing_id())
        )
        num_groups = max(1, math.ceil(df.count() / self.group_size))
        leaf_df = df.select(
            "item", "length", hash_bucket(num_groups, "item").alias("group")
        )
        assignments = materialize_result(
            items.sparkSession, lambda: self._place(leaf_df, num_groups, 0)
        )
        return restore_columns(
            df.join(assignments, "item"), items, ["sequence_id", "offset"]
        )

    def _place(self, items: DataFrame, num_groups: int, group_offset: int) -> DataFrame:
        """Recursively compute the final sequence id and offset of each item at one tree level."""

        def pack_group(group: pa.Table) -> pa.Table:
            return self._pack_group(group.sort_by("item"), group_offset)

        packed_df = materialize(
            items.groupBy("group").applyInArrow(pack_group, _PLACED)
        )
        if num_groups == 1:
            return packed_df.select("item", "sequence_id", "offset")
        residual_df = packed_df.filter(F.col("residual_load").isNotNull()).select(
            F.col("sequence_id").alias("item"),
            F.col("residual_load").alias("length"),
            F.floor(F.col("group") / self.fan_in).alias("group"),
        )
        parent_df = self._place(
            residual_df, math.ceil(num_groups / self.fan_in), group_offset + num_groups
        )
        merged_df = packed_df.join(
            parent_df.toDF("sequence_id", "merged_id", "shift"), "sequence_id", "left"
        )
        return merged_df.select(
            "item",
            F.coalesce("merged_id", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )

    def _pack_group(self, group: pa.Table, group_offset: int) -> pa.Table:
        """Pack one group, setting ``residual_load`` on exactly one item of each promoted bin."""
        bins, offsets, loads = best_fit_decreasing(
            group["length"].to_numpy(), self.capacity
        )
        least_loaded = np.argsort(loads, kind="stable")[
            : self.group_size // self.fan_in
        ]
        underfilled = least_loaded[
            loads[least_loaded] < self.full_share * self.capacity
        ]
        _, first_item_indices = np.unique(bins, return_index=True)
        has_residual = np.zeros(len(bins), bool)
        has_residual[first_item_indices[underfilled]] = True
        group_id = group_offset + group["group"][0].as_py()
        return pa.table(
            {
                "item": group["item"],
                "group": group["group"],
                "sequence_id": (group_id << _BIN_BITS) + bins,
                "offset": offsets,
                "residual_load": pa.array(loads[bins], mask=~has_residual),
            }
        )
