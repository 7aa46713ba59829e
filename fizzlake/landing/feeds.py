"""Bronze layer for arbitrary feeds: record storage, schema inference and catalog registration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fizzlake.functions.parsing import (
    MONTH_FIRST_DATE,
    YEAR_FIRST,
    parse_date,
    parse_integer,
    parse_number,
)
from fizzlake.lake import Lake
from fizzlake.landing.parsing import is_accepted, is_file_row
from fizzlake.schemas import BOOLEAN, LONG, STRING, STRING_MAP, struct
from fizzlake.session import map_concurrently
from fizzlake.sources.catalog import catalog_name, sql_identifier, to_sql_literal
from fizzlake.sources.tables import Table

RECORDS_TABLE = "landed_records"
RECORDS = struct(file_id=LONG, is_header=BOOLEAN, record=STRING_MAP, table_name=STRING)
FEED_SCHEMAS = struct(
    table_name=STRING,
    column_name=STRING,
    data_type=STRING,
    file_count=LONG,
    value_count=LONG,
)

# One bit flag per value type. A column's type is inferred from the bitwise OR of its values' flags.
_INTEGER, _NUMBER, _DATE, _TEXT = 1, 2, 4, 8


class FeedRecords:
    """The accepted lines of all feeds as maps from column name to value, partitioned by feed.

    Each file also has a header row without values, so a file with no data still contributes to
    its feed's schema, and a feed whose files were all rejected still appears in the table.

    Records are stored in small files because deduplication holds a task's entire input in memory.
    """

    def __init__(self, lake: Lake):
        path = lake.path("bronze/landed_records")
        self.table = Table(
            lake.spark,
            path,
            RECORDS,
            ("table_name",),
            rebalance=False,
            small_files=True,
        )

    def overwrite(self, lines: DataFrame) -> None:
        """Overwrite the table. Parse ``lines`` with ``by_feed`` to avoid many small files."""
        self.table.overwrite(
            with_record_columns(lines.filter(is_file_row() | is_accepted()))
        )

    def read(self) -> DataFrame:
        # An empty partition value is read back as null.
        return self.table.read().fillna("", "table_name")


def with_record_columns(lines: DataFrame) -> DataFrame:
    """Add the ``is_header`` flag and the ``record`` map, which is null for rejected rows."""
    empty_fields = F.array_repeat(F.lit(""), F.array_size("columns"))
    values = F.transform(
        F.coalesce("fields", empty_fields), lambda text: F.when(text != "", text)
    )
    record = F.when(is_accepted(), F.map_from_arrays("columns", values))
    return lines.withColumns({"is_header": is_file_row(), "record": record})


def feed_columns(records: DataFrame) -> DataFrame:
    """Return each feed's ``rows_read`` and the union of its ``columns``, in header order."""
    names = F.posexplode_outer(F.when(F.col("is_header"), F.map_keys("record")))
    return (
        records.select("table_name", "is_header", names.alias("place", "name"))
        .groupBy("table_name", "name")
        .agg(
            F.min("place").alias("place"),
            F.count_if(~F.col("is_header")).alias("rows_read"),
        )
        .withColumn("column", F.when(F.isnotnull("name"), F.struct("place", "name")))
        .groupBy("table_name")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sort_array(F.collect_list("column"))["name"].alias("columns"),
        )
    )


def records_to_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand record maps into string columns, with null for columns missing from a file."""
    exprs = (
        f"record[{to_sql_literal(name)}] AS {sql_identifier(name)}" for name in columns
    )
    return records.filter(~F.col("is_header")).selectExpr(*exprs)


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer each feed column's type: the first of int, double, date or string to fit all values."""
    value, type_mask = F.col("value"), F.col("kinds")
    type_flag = (
        F.when(value.isNull(), 0)
        # Fast path: most values start with a letter, so they cannot be numbers or dates.
        .when(F.ascii(F.ltrim(value)) > ord("9"), _TEXT)
        .when(parse_integer(value).isNotNull(), _INTEGER)
        .when(parse_number(value).isNotNull(), _NUMBER)
        .when(parse_date(value).isNotNull(), _DATE)
        .otherwise(_TEXT)
    )
    data_type = (
        F.when(type_mask == _INTEGER, "int")
        .when(type_mask.isin(_NUMBER, _NUMBER | _INTEGER), "double")
        .when(type_mask == _DATE, "date")
        .otherwise("string")
    )
    return (
        records.select(
            "table_name", "is_header", F.explode("record").alias("column_name", "value")
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.bit_or(type_flag).alias("kinds"),
            F.count_if("is_header").alias("file_count"),
            F.count("value").alias("value_count"),
        )
        .withColumn("data_type", data_type)
        .select(*FEED_SCHEMAS.names)
    )


def crawl(lake: Lake, lines: DataFrame) -> DataFrame:
    """Store the landed records, infer each feed's schema and register it as ``FEED_bronze``.

    Each catalog entry is a typed view over the feed's partition of the records, so adding a column
    or widening a type does not rewrite any data.
    """
    records = FeedRecords(lake)
    records.overwrite(lines)
    lake.catalog.register(RECORDS_TABLE, records.table)
    schemas = lake.table("bronze/feed_schemas", FEED_SCHEMAS)
    schemas.overwrite(infer_schemas(records.read()))

    def register_feed_view(feed: Row) -> None:
        lake.catalog.register_view(
            f"{catalog_name(feed.table_name)}_bronze",
            f"SELECT {', '.join(_typed_column(*column) for column in feed.typed_columns)} "
            f"FROM {lake.catalog.qualified(RECORDS_TABLE)} "
            f"WHERE coalesce(table_name, '') = {to_sql_literal(feed.table_name)} AND NOT is_header",
        )

    typed_columns = F.sort_array(F.collect_list(F.struct("column_name", "data_type")))
    feeds = (
        schemas.read().groupBy("table_name").agg(typed_columns.alias("typed_columns"))
    )
    map_concurrently(lake.spark, register_feed_view, feeds.toLocalIterator())
    return schemas.read()


def _typed_column(name: str, data_type: str) -> str:
    expr = f"record[{to_sql_literal(name)}]"
    if data_type == "date":
        expr = f"regexp_replace({expr}, {to_sql_literal(MONTH_FIRST_DATE)}, {to_sql_literal(YEAR_FIRST)})"
    return f"try_cast({expr} AS {data_type}) AS {sql_identifier(name)}"
