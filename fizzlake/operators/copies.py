"""Exact duplicate detection and deduplication across many columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.operators.joins import lookup_join, find_duplicate_keys
from fizzlake.sources.storage import materialize


def collapse_copies(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``columns`` (null-safe) and compute aggregates over each duplicate group.

    Partial aggregation runs before the shuffle, so a large duplicate group is not a hot key. The
    columns are packed into one struct, which Spark copies whole instead of string by string.

    Each task holds all its distinct rows. To keep tasks small, apply ``ensure_small_splits`` to the
    input, and compute the result with a table write or ``materialize_bounded``.
    """
    keyed_df = df.withColumn("_copy", F.struct(*columns))
    if not aggregates:
        return keyed_df.select("_copy").distinct().select("_copy.*")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return keyed_df.groupBy("_copy").agg(*agg_exprs).select("_copy.*", *aggregates)


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all duplicated rows, plus rare false positives from hash collisions.

    Counting hashes shuffles eight bytes per row, and leaves few rows to be compared in full.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes_df = materialize(
        find_duplicate_keys(hashed_df, ["_hash"]).select("_hash")
    )
    return lookup_join(hashed_df, duplicate_hashes_df, ["_hash"], "semi").drop("_hash")
