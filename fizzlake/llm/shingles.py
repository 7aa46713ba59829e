"""Word shingling and the ascending-frequency order required by prefix filtering.

Most shingles occur in only one text and cannot contribute to an overlap. Counting them up front
lets a join process only the shared ones. Shingles are shuffled as 64-bit hashes, in one array per
text block and bucket; the text itself is never shuffled. Sets are keyed by ``fingerprint`` and
``size``, so exact duplicates are removed within each block and bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fizzlake.llm.arrays import (
    as_lists,
    flat_values,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    text_blocks,
)
from fizzlake.llm.columns import schema_with_doc_id
from fizzlake.session import get_shuffle_partitions
from fizzlake.sources.storage import materialize

SET_KEY = ["fingerprint", "size"]

# A shingle in at least HOT_SETS_IN_BLOCK sets of a block is a hot-key candidate. Up to
# MAX_HOT_SHINGLES candidates whose total across blocks reaches HOT_SETS are salted; all other
# shingles are counted in their own hash bucket.
HOT_SETS_IN_BLOCK = 4
HOT_SETS = 256
MAX_HOT_SHINGLES = 1_000_000

# A token stores the shingle id in this many low bits, and the frequency class above them.
_NUMBER_BITS = 56
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_BATCH_SCHEMA = (
    "bucket int, shingles array<long>, "
    "fingerprints array<long>, sizes array<int>, run_lengths array<int>"
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles.

    A text with fewer than ``width`` words gives a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    shingles = hashes[:count].copy()
    for step in range(1, min(width, len(words))):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[
            step : step + count
        ]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[run_offsets(shingles)[:-1]]


def frequency_class(token: Column) -> Column:
    """Return ``floor(log2(n))``, where ``n`` is the number of sets containing the token."""
    return F.shiftright(token, _NUMBER_BITS)


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Materialize each row's ``doc_id`` with its shingle set's ``fingerprint`` and ``size``.

    The first row of each block also lists the block's frequent shingles in ``common``.
    """

    def compute_block_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = _Sets.of_texts(block["text"], width)
            shingles, counts = np.unique(sets.distinct().shingles, return_counts=True)
            is_common = counts >= HOT_SETS_IN_BLOCK
            common = pa.StructArray.from_arrays(
                [shingles[is_common], counts[is_common]], ["hash", "sets"]
            )
            common_lists = as_lists(common, [0] + [len(common)] * len(block))
            columns = [block["doc_id"], sets.fingerprints, sets.sizes, common_lists]
            yield pa.record_batch(columns, ["doc_id", *SET_KEY, "common"])

    fields = "fingerprint long, size long, common array<struct<hash: long, sets: long>>"
    return materialize(
        texts.mapInArrow(compute_block_stats, schema_with_doc_id(texts, fields))
    )


def shared_tokens(
    texts: DataFrame, stats: DataFrame, width: int, bucket_size: int
) -> DataFrame:
    """Return the unsorted shared ``tokens`` of each distinct set that overlaps another.

    A token is an integer that identifies one shingle. Rarer shingles have smaller tokens.
    """
    spark = texts.sparkSession
    total_shingles = stats.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(spark), math.ceil(total_shingles / bucket_size)
    )
    hot = spark.sparkContext.broadcast(_HotShingles.of_census(stats))

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Bucket shingles by hash, or by set fingerprint for hot shingles to avoid skew."""
        for block in text_blocks(batches):
            sets = _Sets.of_texts(block["text"], width).distinct()
            keys, (salted, _) = sets.shingles.copy(), hot.value.find(sets.shingles)
            keys[salted] = sets.fingerprints[sets.owners[salted]]
            yield sets.parcels(keys, num_buckets)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            bucket = bucket_batches[0]["bucket"][0].as_py()
            sets = _as_tokens(
                _Sets.of_parcels(bucket_batches).distinct(),
                hot.value,
                bucket,
                num_buckets,
            )
            yield sets.parcels(sets.fingerprints[sets.owners], num_buckets)

    def group_tokens_by_set(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if bucket_batches := list(batches):
            yield _Sets.of_parcels(bucket_batches).reassembled()

    return (
        texts.select("text")
        .mapInArrow(partition_shingles, _BUCKET_BATCH_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(count_shingles, _BUCKET_BATCH_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            group_tokens_by_set, "fingerprint long, size long, tokens array<long>"
        )
    )


@dataclass(frozen=True)
class _Sets:
    """Shingle sets, or their fragments within one bucket, stored as flat arrays."""

    shingles: np.ndarray
    fingerprints: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "_Sets":
        sets = [
            shingle_set(text, width) for text in texts.cast(pa.binary()).to_pylist()
        ]
        fingerprints = np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(
            np.int64
        )
        sizes = np.fromiter(map(len, sets), np.int64)
        return cls(np.concatenate(sets), fingerprints, sizes, sizes)

    @classmethod
    def of_parcels(cls, batches: list[pa.RecordBatch]) -> "_Sets":
        return cls(
            *map(
                flat_values,
                pa.Table.from_batches(batches).drop_columns("bucket").columns,
            )
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the set that each shingle belongs to."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def distinct(self) -> "_Sets":
        order, set_offsets = self._by_set()
        mask = np.zeros(len(order), bool)
        mask[order[set_offsets[:-1]]] = True
        shingles = self.shingles[np.repeat(mask, self.lengths)]
        return _Sets(
            shingles, self.fingerprints[mask], self.sizes[mask], self.lengths[mask]
        )

    def parcels(self, keys: np.ndarray, num_buckets: int) -> pa.RecordBatch:
        """Partition the shingles by ``keys`` and return one row per non-empty bucket."""
        bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        set_indices = self.owners[order]
        bucket_ids = bucket_ids[order]
        row_bounds = run_offsets(bucket_ids)
        run_bounds = run_offsets(bucket_ids, set_indices)
        run_sets = set_indices[run_bounds[:-1]]
        row_runs = np.searchsorted(run_bounds, row_bounds)
        return pa.record_batch(
            {
                "bucket": bucket_ids[row_bounds[:-1]].astype(np.int32),
                "shingles": as_lists(self.shingles[order], row_bounds),
                "fingerprints": as_lists(self.fingerprints[run_sets], row_runs),
                "sizes": as_lists(self.sizes[run_sets].astype(np.int32), row_runs),
                "run_lengths": as_lists(np.diff(run_bounds).astype(np.int32), row_runs),
            }
        )

    def reassembled(self) -> pa.RecordBatch:
        """Merge the fragments of each set into a single row."""
        order, set_offsets = self._by_set()
        parts = as_lists(self.shingles, lengths_to_offsets(self.lengths)).take(order)
        first_indices = order[set_offsets[:-1]]
        tokens = as_lists(parts.values, parts.offsets.to_numpy()[set_offsets])
        columns = [
            self.fingerprints[first_indices],
            self.sizes[first_indices].astype(np.int64),
            tokens,
        ]
        return pa.record_batch(columns, [*SET_KEY, "tokens"])

    def _by_set(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort fragments by set key, and the set offsets in that order."""
        order = np.lexsort((self.sizes, self.fingerprints))
        return order, run_offsets(self.fingerprints[order], self.sizes[order])


@dataclass(frozen=True)
class _HotShingles:
    """The most frequent shingles, sorted by hash, with a lower bound on each one's set count."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_census(cls, stats: DataFrame) -> "_HotShingles":
        totals = (
            stats.select(F.inline("common"))
            .groupBy("hash")
            .agg(F.sum("sets").alias("sets"))
        )
        ranked = totals.filter(F.col("sets") >= HOT_SETS).orderBy(
            F.desc("sets"), "hash"
        )
        hot_table = ranked.limit(MAX_HOT_SHINGLES).toArrow().sort_by("hash")
        return cls(hot_table["hash"].to_numpy(), hot_table["sets"].to_numpy())

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hot shingles in ``shingles`` and their indices in ``hashes``."""
        hot_indices = np.searchsorted(self.hashes, shingles)
        in_bounds = np.flatnonzero(hot_indices < len(self.hashes))
        matches = in_bounds[self.hashes[hot_indices[in_bounds]] == shingles[in_bounds]]
        return matches, hot_indices[matches]


def _as_tokens(sets: _Sets, hot: _HotShingles, bucket: int, num_buckets: int) -> _Sets:
    """Count one bucket's shingles, drop those in only one set, and encode the rest as tokens."""
    shingles, inverse, counts = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    shingle_ids = len(hot.hashes) + np.arange(len(shingles)) * num_buckets + bucket
    salted, hot_indices = hot.find(shingles)
    shingle_ids[salted], counts[salted] = hot_indices, hot.counts[hot_indices]
    tokens = np.log2(counts).astype(np.int64) << _NUMBER_BITS | shingle_ids
    is_shared = (counts > 1)[inverse]
    lengths = row_sums(is_shared, lengths_to_offsets(sets.lengths))
    return _Sets(tokens[inverse[is_shared]], sets.fingerprints, sets.sizes, lengths)
