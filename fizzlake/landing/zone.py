"""Discovery and parsing of files in the landing zone's directory tree."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fizzlake.functions.delimited import split_lines
from fizzlake.landing.parsing import parse_blocks
from fizzlake.schemas import BINARY, BOOLEAN, LONG, struct
from fizzlake.sources import storage
from fizzlake.sources.task_files import BLOCK_BYTES, TextBlock, list_files, read_split

UNREADABLE = "unreadable"
SPLIT_BYTES = 32 * 1024 * 1024
BYTES_PER_TASK = 128 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 * 1024

_BLOCKS = struct(position=LONG, header=BINARY, text=BINARY, is_readable=BOOLEAN)
_SPLIT = ["address", "size", "start", "stop"]


@dataclass(frozen=True)
class LandingZone:
    """A directory with one subdirectory per feed, named ``FEED`` or ``table_name=FEED``.

    All files are included, regardless of name, size or depth. A file named like ``file_id=N.csv``
    uses that ID. Other IDs are hashed from the path and modification time, so a new version of a
    file is treated as a new file. Files may be compressed with gzip or Zstandard.
    """

    spark: SparkSession
    path: str
    split_bytes: int = SPLIT_BYTES

    @cached_property
    def files(self) -> DataFrame:
        """The file listing, cached on first access. Opens no files; use a new zone to refresh."""
        key = F.col("object_key")
        landed_at = F.timestamp_millis("modified_ms")
        feed = F.substring_index(key, "/", 1)
        hive_feed = _percent_decoded(
            F.regexp_extract(feed, r"(?s)\Atable_name=(.*)", 1)
        )
        explicit_id = F.regexp_extract(key, r"/file_id=(-?\d+)\.[\w.]+\z", 1).try_cast(
            "long"
        )
        listing = list_files(self.spark, self.path).select(
            F.coalesce(explicit_id, F.xxhash64(key, landed_at)).alias("file_id"),
            F.when(feed.startswith("table_name="), hive_feed)
            .otherwise(feed)
            .alias("table_name"),
            key,
            landed_at.alias("landed_at"),
            F.concat(
                F.lit(f"{storage.qualify_path(self.spark, self.path)}/"), key
            ).alias("address"),
            "size",
        )
        return storage.materialize(listing)

    def lines(self, predicate: Column, by_feed: bool = False) -> DataFrame:
        """Parse the files that match a predicate on the columns of :attr:`files`."""
        return parse_stored_files(
            self.files.where(predicate), self.split_bytes, by_feed
        )


def parse_stored_files(
    files: DataFrame, split_bytes: int = SPLIT_BYTES, by_feed: bool = False
) -> DataFrame:
    """Parse files into lines. Requires ``file_id``, ``table_name``, ``address`` and ``size``.

    Only the listed files are opened. Each split reads its file's header along with its own lines,
    so lines are never materialized or joined, and results do not depend on file or split size.
    """
    cost_bytes = files.agg(
        F.zeroifnull(F.sum(F.col("size") + OPEN_COST_BYTES))
    ).first()[0]
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = (
        files.withColumn("start", F.explode(starts))
        .withColumn("stop", F.col("start") + split_bytes)
        .repartition(
            max(parallelism, math.ceil(cost_bytes / BYTES_PER_TASK)), "file_id", "start"
        )
    )
    blocks = splits.mapInArrow(
        _read_splits, struct(splits.drop(*_SPLIT).schema, _BLOCKS)
    )
    # Prepend a newline so that a byte-order mark at the start of a block is kept as ordinary text.
    text = F.concat(F.lit("\n"), F.col("text").cast("string"))
    decoded = {"header": F.col("header").cast("string"), "lines": split_lines(text)}
    lines = parse_blocks(blocks.withColumns(decoded).drop("text"), by_feed)
    reason = F.when(F.col("is_readable"), F.col("reason")).otherwise(UNREADABLE)
    return lines.withColumn("reason", reason).drop("is_readable")


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, blocks, buffered_bytes = [], [], 0
        for row_index, split in enumerate(batch.select(_SPLIT).to_pylist()):
            for block in read_split(**split):
                row_indices.append(row_index)
                blocks.append(block)
                buffered_bytes += len(block.text)
                if buffered_bytes >= BLOCK_BYTES:
                    yield _with_blocks(batch.take(row_indices), blocks)
                    row_indices, blocks, buffered_bytes = [], [], 0
        if row_indices:
            yield _with_blocks(batch.take(row_indices), blocks)


def _with_blocks(splits: pa.RecordBatch, blocks: list[TextBlock]) -> pa.RecordBatch:
    files = splits.drop_columns(_SPLIT)
    data = pa.record_batch(list(zip(*blocks)), schema=to_arrow_schema(_BLOCKS))
    return pa.record_batch(
        files.columns + data.columns, files.column_names + data.column_names
    )


def _percent_decoded(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
