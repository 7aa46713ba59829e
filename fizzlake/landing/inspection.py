"""Reports on the landing archive: header names, schema drift and file versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.landing.parsing import is_sales_feed, read_headers
from fizzlake.operators.joins import with_group_aggregates
from fizzlake.operators.numbering import add_group_row_number
from fizzlake.schemas import SALES_COLUMNS, STRINGS


def header_names(files: DataFrame) -> DataFrame:
    """Return one row per header field with its standardized name, flagged if empty or duplicate."""
    name = F.col("standard_name")
    occurrences = F.array_size("columns") - F.array_size(
        F.array_remove("columns", name)
    )
    return (
        read_headers(files)
        .select(
            "file_id",
            "columns",
            F.posexplode_outer("raw_names").alias("place", "raw_name"),
        )
        # A non-outer explode would make Spark split every header twice more to check for emptiness.
        .filter(F.isnotnull("place"))
        .withColumn("standard_name", F.get("columns", "place"))
        .select(
            "file_id",
            (F.col("place") + 1).alias("field_no"),
            "raw_name",
            name,
            ((name == "") | (occurrences > 1)).alias("is_conflict"),
        )
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report each sales file's missing and added columns, and whether it conforms to the schema."""
    expected = F.lit(list(SALES_COLUMNS))
    actual = F.coalesce("columns", F.array().cast(STRINGS))
    return read_headers(files.filter(is_sales_feed())).select(
        "file_id",
        F.array_size(actual).alias("column_count"),
        _join_sorted(F.array_except(expected, actual)).alias("missing_columns"),
        _join_sorted(F.array_except(F.array_remove(actual, ""), expected)).alias(
            "added_columns"
        ),
        (actual == expected).alias("conforms"),
    )


def manifest(files: DataFrame) -> DataFrame:
    """List each file's size, version number and the earliest file it duplicates in its feed.

    Bodies are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    entries = files.withColumns(
        {
            "size_bytes": F.octet_length("body").cast("long"),
            "digest": F.sha2("body", 256),
        }
    ).drop("body")
    order_by = ("landed_at", "file_id")
    versions = add_group_row_number(
        entries, ["object_key"], order_by, "version_no", "version_count"
    )
    first_file_id = F.min(F.struct(*order_by))["file_id"]
    return with_group_aggregates(
        versions, ["table_name", "digest"], original=first_file_id
    ).select(
        "file_id",
        "object_key",
        "landed_at",
        "size_bytes",
        F.col("version_no").cast("int"),
        (F.col("version_no") == F.col("version_count")).alias("is_current"),
        F.nullif("original", "file_id").alias("duplicate_of"),
    )


def _join_sorted(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
