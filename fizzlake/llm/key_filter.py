"""A single-hash Bloom filter on join keys that lets most unmatched rows skip the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.columns import literal, hash_bucket

BITS_PER_KEY = 16
_WORD_BITS = 64


def might_match(df: DataFrame, keys: Sequence[str], max_bits: int = 2**25) -> Column:
    """Return a non-null predicate that is true if a row's keys may be in the materialized ``df``.

    Key types must match on both sides. There are no false negatives; the false positive rate is
    about one in ``BITS_PER_KEY`` and rises once the filter reaches ``max_bits``. With more than
    ``max_bits`` keys, no filter is built and all rows pass.
    """
    n_keys = df.count()
    if n_keys > max_bits:
        return F.lit(True)
    n_words = max(1, min(BITS_PER_KEY * n_keys, max_bits) // _WORD_BITS)
    bit_index = hash_bucket(n_words * _WORD_BITS, *keys)
    word = (bit_index / _WORD_BITS).cast("int")
    bit = (bit_index % _WORD_BITS).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    nonzero_words = dict(df.groupBy(word.alias("word")).agg(F.bit_or(mask)).collect())
    bitset = literal(
        [nonzero_words.get(index, 0) for index in range(n_words)], "array<long>"
    )
    return F.bit_get(bitset[word], bit) == 1
