"""Direct readers for sales and channel files, for jobs that bypass the landing zone and bronze.

As with landed files, each file is parsed against its own header. A path may be a glob matching many
files. Row numbers increase by file path, then by line. There is no quarantine table here, so a
rejected file raises an error, and rejected line counts are logged as warnings.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.landing.parsing import SALES_FEED_MARKER, accepted_records, rejects
from fizzlake.landing.zone import parse_stored_files
from fizzlake.operators.numbering import add_row_number
from fizzlake.schemas import (
    CHANNEL_COLUMNS,
    CHANNEL_GROUPS_SCHEMA,
    SALES_BRONZE_SCHEMA,
    SALES_COLUMNS,
)

TEXT_SUFFIXES = tuple(
    ext + codec_ext
    for ext in (".csv", ".tsv", ".txt")
    for codec_ext in ("", ".gz", ".zst")
)
# A row number holds the file number in its high bits and the position in the file in its low bits.
_POSITION_BITS = 42

_log = logging.getLogger(__name__)


def read_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read raw sales from TSV (one load per file), or bronze if ``path`` has no text suffix."""
    if not path.lower().endswith(TEXT_SUFFIXES):
        return spark.read.schema(SALES_BRONZE_SCHEMA).parquet(path)
    renames = {"row_no": "row_id", "file_id": "load_id", "landed_at": "loaded_at"}
    records = _read_text(spark, path, SALES_FEED_MARKER, SALES_COLUMNS)
    return records.withColumnsRenamed(renames).select(*SALES_BRONZE_SCHEMA.names)


def read_channel_groups(spark: SparkSession, path: str) -> DataFrame:
    """Read channel groups from CSV, or from Parquet if ``path`` has no text suffix."""
    if not path.lower().endswith(TEXT_SUFFIXES):
        return spark.read.schema(CHANNEL_GROUPS_SCHEMA).parquet(path)
    records = _read_text(spark, path, "channels", CHANNEL_COLUMNS)
    numbered = add_row_number(
        records.select("row_no", *CHANNEL_COLUMNS), ["row_no"], "line_no"
    )
    return numbered.select(*CHANNEL_GROUPS_SCHEMA.names)


def _read_text(
    spark: SparkSession, path: str, feed: str, columns: Sequence[str]
) -> DataFrame:
    files = spark.read.load(path, "binaryFile").select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.lit(feed).alias("table_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("path").alias("address"),
        F.col("length").alias("size"),
    )
    lines = parse_stored_files(add_row_number(files, ["address"], "file_no"))
    reject_counts = rejects(lines).groupBy("reason", F.isnull("line_text")).count()
    for reason, is_file, count in reject_counts.collect():
        if is_file:
            raise ValueError(f"{path} has {count} unusable files: {reason}")
        _log.warning("%s has %d unusable lines: %s", path, count, reason)
    row_no = F.shiftleft("file_no", _POSITION_BITS) + F.col("position")
    return accepted_records(lines, columns).withColumn("row_no", row_no)
