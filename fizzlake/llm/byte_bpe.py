"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

A word starts as an array of bytes. ``aggregate`` applies the merges: each step looks up all
adjacent pairs in a literal rank map and merges the lowest-ranked pair. Only distinct words are
encoded. The most frequent words are encoded once for the whole corpus, and the rest once per block
of texts that contains them, so neither texts nor token ids are shuffled. In that second pass, a
text is represented as runs of resolved ids, with a placeholder for each word not yet encoded.

Encoding time is quadratic in word length. Long words are therefore pre-split at safe boundaries:
between two bytes that are not adjacent in any token, and so can never be merged.
"""

import base64
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fizzlake.llm.arrays import as_binaries, as_lists, flatten_text_bytes, text_blocks
from fizzlake.llm.chunks import SPLIT_PATTERN, Chunks
from fizzlake.llm.columns import select_id_and_text, let, literal, schema_with_doc_id
from fizzlake.operators.sizes import repartition_if_small
from fizzlake.sources.storage import materialize, temporary_stages

# During merging, each token is represented by the character at this code point plus its id. Each
# such character is four bytes long, so pairs can be sliced by offset and merged with ``replace``.
_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
# Spark map lookups are linear scans, so the rank map is an array of buckets of about this size.
_PAIRS_PER_BUCKET = 2
_LONG_WORD_BYTES = 32

_WORD = regex.compile(SPLIT_PATTERN)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a .tiktoken file, which has one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        shared_word_bytes: int = 6 * 1024 * 1024,
    ) -> DataFrame:
        """Return each row's ``doc_id`` and the token ``ids`` of its text, without special tokens.

        Up to ``shared_word_bytes`` of frequent words are encoded once and broadcast with their ids.
        This limit only affects performance.

        Null or empty text yields no ids. Document ids are passed through, so they may be null or
        duplicated. Other columns are ignored, and empty input returns an empty result.
        """
        texts = select_id_and_text(documents, id_column, text_column)
        spark, can_split = texts.sparkSession, self._seams
        with temporary_stages(spark):
            words = repartition_if_small(
                _get_frequent_words(texts, can_split, shared_word_bytes), "word"
            )
            encoded_words = words.withColumn(
                "ids", self.encode_word(F.col("word"))
            ).toArrow()
        broadcast_cache = spark.sparkContext.broadcast(encoded_words.combine_chunks())

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                yield _block_row(block, can_split, broadcast_cache.value)

        def fill_placeholders(word_ids: Column) -> Column:
            def resolve_run(run: Column) -> Column:
                return F.when(run[0] < 0, word_ids[F.bitwise_not(run[0])]).otherwise(
                    run
                )

            return F.transform(
                "texts",
                lambda text: text.withField(
                    "runs", F.transform(text["runs"], resolve_run)
                ),
            )

        schema = StructType.fromDDL("words array<binary>")
        schema.add(
            "texts", ArrayType(schema_with_doc_id(texts, "runs array<array<int>>"))
        )
        blocks = texts.mapInArrow(split_blocks, schema)
        encoded = blocks.select(
            F.inline(let(F.transform("words", self.encode_word), fill_placeholders))
        )
        # Flatten outside the lambda so that it uses codegen, which copies the ids without boxing.
        return encoded.select("doc_id", F.flatten("runs").alias("ids"))

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty binary word as token ids.

        Each step merges all occurrences of a pair, so even for a very long word the number of steps
        is bounded by its number of distinct merges.
        """

        def merge_step(state: Column, _: Column) -> Column:
            def apply_merge(rank: Column) -> Column:
                merge = F.get(self._merges, rank)
                symbols = F.replace(state["symbols"], merge[0], merge[1])
                return _fold_state(F.coalesce(symbols, state["symbols"]), rank.isNull())

            min_rank = F.array_min(_map_windows(state["symbols"], 2, self._rank_of))
            return F.when(state["done"], state).otherwise(let(min_rank, apply_merge))

        def to_token_ids(state: Column) -> Column:
            symbols = state["symbols"]
            return _map_windows(
                symbols, 1, lambda sym: F.ascii(sym.cast("string")) - _FIRST_SYMBOL
            )

        byte_symbols = literal(
            [self._symbol(bytes([byte])) for byte in range(256)], "array<string>"
        )
        word_bytes = F.split(F.decode(word, "ISO-8859-1"), "")
        unmerged = F.array_join(
            F.transform(word_bytes, lambda byte: byte_symbols[F.ascii(byte)]), ""
        )
        steps = F.array_repeat(
            F.lit(0), F.least(F.length(word) - 1, F.lit(len(self.ranks)))
        )
        return F.aggregate(
            steps, _fold_state(unmerged, F.lit(False)), merge_step, to_token_ids
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null input returns null; unknown or null ids become U+FFFD."""
        tokens_by_id = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()
        # Casting to string allows concatenation and preserves the bytes of partial characters.
        vocab = literal(tokens_by_id, "array<binary>").cast("array<string>")
        tokens = F.transform(ids, lambda token_id: F.get(vocab, token_id))
        return F.array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")

    def _rank_of(self, pair: Column) -> Column:
        bucket = (F.crc32(pair) % self._buckets).cast("int")
        return F.get(self._rank_map, bucket)[pair]

    def _symbol(self, token: bytes) -> str:
        return chr(_FIRST_SYMBOL + self.ranks[token])

    @property
    def _buckets(self) -> int:
        return len(self.ranks) // _PAIRS_PER_BUCKET

    @cached_property
    def _seams(self) -> np.ndarray:
        """A 256x256 mask of safe split points: the ordered byte pairs that occur in no token."""
        byte_pairs = {pair for token in self.ranks for pair in pairwise(token)}
        return np.array(
            [[(a, b) not in byte_pairs for b in range(256)] for a in range(256)]
        )

    @cached_property
    def _pairs(self) -> dict[int, str]:
        """A mapping from each merge rank to the symbols of the two tokens it merges."""
        multibyte_tokens = (token for token in self.ranks if len(token) > 1)
        return {
            self.ranks[token]: "".join(
                map(self._symbol, _last_merge(token, self.ranks))
            )
            for token in multibyte_tokens
        }

    @cached_property
    def _rank_map(self) -> Column:
        buckets: list[dict[str, int]] = [{} for _ in range(self._buckets)]
        for rank, pair in self._pairs.items():
            buckets[zlib.crc32(pair.encode()) % self._buckets][pair] = rank
        return literal(buckets, "array<map<string, int>>").cast(
            "array<map<binary, int>>"
        )

    @cached_property
    def _merges(self) -> Column:
        """The merge rules indexed by rank, each a symbol pair and its replacement symbol."""
        ranks = range(max(self.ranks.values()) + 1)
        merges = [[self._pairs.get(rank), chr(_FIRST_SYMBOL + rank)] for rank in ranks]
        return literal(merges, "array<array<string>>")


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply lower-ranked merges to a token's bytes and return the unique pair that produces it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = (
            ranks.get(left + right, ranks[token]) for left, right in pairwise(parts)
        )
        rank, index = min((rank, index) for index, rank in enumerate(pair_ranks))
        if rank >= ranks[token]:
            raise ValueError(f"No merge of two earlier tokens makes {token!r}")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _fold_state(symbols: Column, done: Column) -> Column:
    return F.struct(symbols.alias("symbols"), done.alias("done"))


def _map_windows(
    symbols: Column, width: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the bytes of each ``width``-symbol window, or the whole input if shorter."""
    data = symbols.cast("binary")
    length = width * _SYMBOL_BYTES
    last_start = F.greatest(F.octet_length(symbols) - (length - 1), F.lit(1))
    starts = F.sequence(F.lit(1), last_start, F.lit(_SYMBOL_BYTES))
    return F.transform(starts, lambda start: func(F.substring(data, start, length)))


def _split_words(
    texts: pa.Array, can_split: np.ndarray
) -> tuple[Chunks, pa.DictionaryArray]:
    """Return a block's chunks and the dictionary-encoded words of its distinct chunks."""
    chunks = Chunks(texts)
    words = [word for run in chunks.runs for word in _WORD.findall(run)]
    return (
        chunks,
        _split_long_words(pa.array(words, pa.string()), can_split).dictionary_encode(),
    )


def _split_long_words(words: pa.Array, can_split: np.ndarray) -> pa.BinaryArray:
    """Convert words to binary, splitting long words at safe split points."""
    data, offsets = flatten_text_bytes(words)
    lengths = np.diff(offsets)
    long_word_idx = np.flatnonzero(np.repeat(lengths > _LONG_WORD_BYTES, lengths))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[long_word_idx] = can_split[data[long_word_idx - 1], data[long_word_idx]]
    is_boundary[offsets] = True
    return as_binaries(data, np.flatnonzero(is_boundary))


def _get_frequent_words(
    texts: DataFrame, can_split: np.ndarray, max_bytes: int
) -> DataFrame:
    """Return the words that occur in the most blocks, up to a total of ``max_bytes``."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, words = _split_words(block["text"], can_split)
            yield pa.record_batch({"word": words.dictionary})

    counts = (
        texts.select("text")
        .mapInArrow(extract_words, "word binary")
        .groupBy("word")
        .count()
    )
    # Four log-scale buckets per doubling of the count gives at most 256 buckets.
    frequency_bucket = F.floor(4 * F.log2("count")).alias("grade")
    bucketed = materialize(
        counts.filter(F.col("count") > 1).select("word", frequency_bucket)
    )
    bucket_sizes = bucketed.groupBy("grade").agg(F.sum(F.length("word"))).collect()
    selected_buckets, remaining_bytes = [], max_bytes
    for bucket, size in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            selected_buckets.append(bucket)
    return bucketed.filter(F.col("grade").isin(selected_buckets)).select("word")


def _block_row(
    block: pa.RecordBatch, can_split: np.ndarray, cache: pa.Table
) -> pa.RecordBatch:
    """Pack a block into one row with its distinct uncached words and its texts as runs of ids."""
    chunks, words = _split_words(block["text"], can_split)
    uncached, ids_or_placeholders = _lookup_word_ids(words.dictionary, cache)
    word_ids = ids_or_placeholders.take(words.indices)
    # Chunks always end on word boundaries, so a word's byte length can be assigned to its last id.
    id_lengths = np.zeros(len(word_ids.values), np.int32)
    word_lengths = pc.binary_length(words.dictionary).take(words.indices)
    id_lengths[word_ids.offsets.to_numpy()[1:] - 1] = word_lengths.to_numpy()
    runs = _split_at_placeholders(
        chunks.spell_out(word_ids.values.to_numpy(), id_lengths)
    )
    texts = pa.StructArray.from_arrays([block["doc_id"], runs], ["doc_id", "runs"])
    columns = [as_lists(uncached, [0, len(uncached)]), as_lists(texts, [0, len(texts)])]
    return pa.record_batch(columns, ["words", "texts"])


def _lookup_word_ids(words: pa.Array, cache: pa.Table) -> tuple[pa.Array, pa.ListArray]:
    """Return the uncached words and each word's ids, using placeholder ``~n`` for the n-th miss.

    The hash table is built from ``words``, which is the smaller side.
    """
    match_indices = pc.index_in(cache["word"], words)
    hits = match_indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words)), hits)
    placeholders = as_lists(
        ~np.arange(len(misses), dtype=np.int32), np.arange(len(misses) + 1)
    )
    cached_ids = cache["ids"].filter(match_indices.is_valid()).cast(placeholders.type)
    row_order = np.empty(len(words), np.int64)
    row_order[np.concatenate([hits, misses])] = np.arange(len(words))
    return words.take(misses), pa.concat_arrays(
        [*cached_ids.chunks, placeholders]
    ).take(row_order)


def _split_at_placeholders(texts: pa.ListArray) -> pa.ListArray:
    """Split each text's ids into non-empty runs, with each placeholder in its own run."""
    ids = texts.values.to_numpy()
    offsets = texts.offsets.to_numpy()
    placeholder_indices = np.flatnonzero(ids < 0)
    bounds = np.unique(
        np.concatenate([offsets, placeholder_indices, placeholder_indices + 1])
    )
    return as_lists(as_lists(ids, bounds), np.searchsorted(bounds, offsets))
