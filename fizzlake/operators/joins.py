"""Skew-aware lookup joins against tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import all_of
from fizzlake.operators.sizes import fits_broadcast
from fizzlake.session import get_shuffle_partitions
from fizzlake.sources.storage import materialize

# A key with at least this share of the rows is salted across up to MAX_SALT_BUCKETS tasks.
HOT_KEY_SHARE = 0.01
MAX_SALT_BUCKETS = 1024

_SALT_COLUMN = "_slice"


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a lookup table to get accurate size statistics, unless it can be broadcast.

    Spark estimates an aggregate of a large table as large even if it has few rows, which would
    needlessly shuffle the other side of the join. Materializing gives the planner its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    is_hot: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on shared key columns, which appear once in the result.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and the
    hot keys of ``df`` are salted. Hot keys are detected by scanning the key columns of ``df``, or
    of ``keys_from`` if a chain of lookups has a cheaper source. If the hot keys are already known,
    skip the scan by passing ``is_hot``, a predicate on the keys that must never be null.

    ``how`` is 'left', 'inner', 'semi' or 'anti'. With ``null_safe``, null matches null.
    """
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, null_safe)
    num_buckets = min(MAX_SALT_BUCKETS, 4 * get_shuffle_partitions(df.sparkSession))
    if is_hot is None:
        is_hot = _is_hot_key(df if keys_from is None else keys_from, keys)
    # The salt depends only on the row and its input split, so it is stable across task retries.
    salt = F.pmod(F.spark_partition_id(), F.lit(num_buckets))
    salted_df = df.withColumn(_SALT_COLUMN, F.when(is_hot, salt).otherwise(0))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, F.explode(salt_values))
    return _join(salted_df, replicated_df, [*keys, _SALT_COLUMN], how, null_safe).drop(
        _SALT_COLUMN
    )


def is_top_key(counts_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for the top 1 / HOT_KEY_SHARE keys by ``count``, covering all hot keys."""
    key_hash = _key_hash(counts_df, keys)
    top_keys = (
        counts_df.orderBy(F.desc("count"))
        .select(key_hash)
        .take(round(1 / HOT_KEY_SHARE))
    )
    return key_hash.isin([row[0] for row in top_keys])


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a regular key value.

    Aggregates and joins back, because a window would move each group into a single task.
    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, with_size_stats(aggregated_df), keys, null_safe=True)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing_df``.

    Keys must be non-null and unique on each side. In the usual case of a small batch against a
    large history, the incoming keys are broadcast so the history is scanned but never shuffled.
    """
    incoming_keys_df = df.select(*keys)
    existing_keys_df = existing_df.select(*keys)
    if fits_broadcast(incoming_keys_df):
        existing_keys_df = existing_keys_df.join(
            F.broadcast(incoming_keys_df), list(keys), "semi"
        )
    return df.join(existing_keys_df, list(keys), "anti")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``member_count``."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("member_count"))
    return counts_df.filter(F.col("member_count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate keys, which would fan out a lookup join."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise ValueError(f"Lookup key is not unique: {duplicate.asDict()}")


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches every hot key.

    False positives are possible, but at most 1 / HOT_KEY_SHARE keys match in total.
    """
    key_hash = _key_hash(df, keys)
    frequent_df = df.select(key_hash.alias("key_hash")).freqItems(
        ["key_hash"], HOT_KEY_SHARE
    )
    return key_hash.isin(frequent_df.first()[0])


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so both sides of a join agree: equal numbers of different types hash differently.
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
