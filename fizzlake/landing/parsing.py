"""Parsing and structural validation of landed files, each against its own header.

Parsing produces a DataFrame of *lines*, which keeps the columns that identify a file and adds:

- ``columns``: the standardized column names from the file's header;
- ``line``: the raw data line, or null in the single *file row* that represents the file itself;
- ``position``: a number that increases monotonically within a file;
- ``fields``: the line's unquoted values;
- ``reason``: the rejection reason for the line (or the file, in a file row); null if accepted.

A rejected file produces only its file row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import first_true_condition_name
from fizzlake.functions.delimited import split_fields, split_lines
from fizzlake.functions.text import empty_to_null, standard_name
from fizzlake.operators.columns import add_pushdown_barrier
from fizzlake.operators.sizes import repartition_if_small

# Sales feeds have this in their name and are tab-separated; all other feeds are comma-separated.
SALES_FEED_MARKER = "sales"

LINES_PER_BLOCK = 2_000


def is_sales_feed() -> Column:
    return F.col("table_name").contains(SALES_FEED_MARKER)


def is_file_row() -> Column:
    return F.col("line").isNull()


def is_accepted() -> Column:
    return F.col("reason").isNull()


def field(name: Column | str) -> Column:
    """Look up a field by standardized column name, returning null if it is empty or missing."""
    position = F.array_position("columns", F.lit(name)).cast("int")
    return empty_to_null(F.get("fields", position - 1))


def read_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its non-empty ``lines`` and parse the first as a header."""
    return _describe_headers(_split_bodies(files))


def parse_files(files: DataFrame, by_feed: bool = False) -> DataFrame:
    """Parse files into lines. Requires ``file_id``, ``table_name`` and the file text in ``body``.

    A single scan splits all bodies into blocks of lines. See :func:`parse_blocks` for ``by_feed``.
    """
    df = _split_bodies(files if by_feed else repartition_if_small(files, "file_id"))
    last_line = F.greatest(F.array_size("lines"), F.lit(1))
    starts = F.sequence(F.lit(1), last_line, F.lit(LINES_PER_BLOCK))
    slices = F.transform(starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK))
    blocks = df.select(
        *df.drop("lines").columns, F.posexplode(slices).alias("block", "lines")
    )
    position = F.col("block").cast("long") * LINES_PER_BLOCK
    return parse_blocks(blocks.withColumn("position", position).drop("block"), by_feed)


def parse_blocks(blocks: DataFrame, by_feed: bool = False) -> DataFrame:
    """Parse blocks of ``lines`` against their file's ``header``.

    The first block of each file has ``position`` 0.

    With ``by_feed``, blocks are rebalanced so that each task handles few feeds and the output can
    be partitioned by feed without another shuffle. Raw blocks are much cheaper to shuffle than
    parsed lines.
    """
    if by_feed:
        blocks = blocks.hint("rebalance", "table_name")
    has_valid_header = F.col("file_reason").isNull()
    numbered = F.posexplode_outer(F.when(has_valid_header, F.col("lines"))).alias(
        "line_no", "text"
    )
    return _validate_lines(
        _describe_headers(blocks)
        .filter((F.col("position") == 0) | has_valid_header)
        .select("*", numbered)
        .withColumn("position", F.col("position") + F.zeroifnull("line_no"))
        .withColumn("line", F.when(F.col("position") > 0, F.col("text")))
        .drop("lines", "line_no", "text")
    )


def accepted_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the accepted data lines, with a string column for each given standardized name."""
    records = lines.filter(~is_file_row() & is_accepted())
    values = {name: field(name) for name in columns}
    return records.withColumns(values).drop("columns", "line", "fields", "reason")


def rejects(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text, and rejected files with a null ``line_text``."""
    return lines.filter(~is_accepted()).select(
        "file_id", "reason", F.col("line").alias("line_text")
    )


def _describe_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``header`` line with ``raw_names``, ``columns`` and ``file_reason``."""
    parsed = files.withColumn("raw_names", _split_by_feed(F.col("header"))).drop(
        "header"
    )
    parsed = parsed.withColumn("columns", F.transform("raw_names", standard_name))
    valid_names = F.array_remove(F.array_distinct("columns"), "")
    reason = first_true_condition_name(
        {
            "no_header": F.col("columns").isNull(),
            "bad_header": F.array_size(valid_names) < F.array_size("columns"),
        }
    )
    return add_pushdown_barrier(parsed, "columns").withColumn("file_reason", reason)


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into fields and validate them against the row's parsed header."""
    parsed = lines.withColumn("fields", _split_by_feed(F.col("line"))).drop("raw_names")
    field_count_diff = F.array_size("fields") - F.array_size("columns")
    line_reason = first_true_condition_name(
        {
            "unclosed_quote": F.col("fields").isNull(),
            "too_few_fields": field_count_diff < 0,
            "too_many_fields": field_count_diff > 0,
        }
    )
    reason = F.when(is_file_row(), F.col("file_reason")).otherwise(line_reason)
    return (
        add_pushdown_barrier(parsed, "fields")
        .withColumn("reason", reason)
        .drop("file_reason")
    )


def _split_bodies(files: DataFrame) -> DataFrame:
    df = files.withColumn("lines", split_lines(F.col("body"))).drop("body")
    return add_pushdown_barrier(df, "lines").withColumn("header", F.get("lines", 0))


def _split_by_feed(line: Column) -> Column:
    return F.when(is_sales_feed(), split_fields(line, "\t")).otherwise(
        split_fields(line, ",")
    )
