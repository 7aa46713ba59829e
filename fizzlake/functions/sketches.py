"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets: 16 KB per sketch at most, and a standard error of about 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(*columns: str, among: Column | None = None) -> Column:
    """Build a HyperLogLog sketch of ``columns`` combinations, including nulls and empty strings."""
    # xxhash64 skips nulls, so add null flags to distinguish (a, null) from (null, a).
    key_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    filtered_hash = key_hash if among is None else F.when(among, key_hash)
    return F.hll_sketch_agg(filtered_hash, SKETCH_BITS)
