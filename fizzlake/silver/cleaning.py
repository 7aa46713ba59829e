"""Validation, deduplication and type casting of raw sales for the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import month_period
from fizzlake.functions.conditions import all_not_null, any_of
from fizzlake.functions.parsing import parse_date, parse_number
from fizzlake.functions.text import conform_label, empty_to_null
from fizzlake.operators.columns import add_pushdown_barrier, cast_columns
from fizzlake.operators.copies import collapse_copies
from fizzlake.schemas import CALENDAR_COLUMNS, REGION, SALES_COLUMNS
from fizzlake.silver.channels import add_trade_group
from fizzlake.sources.storage import ensure_small_splits, materialize_bounded

# A sale is invalid if any of these columns is null.
REQUIRED_COLUMNS = ("sale_date", "brand_nm", REGION, "chnl_group", "volume")
SALES_TYPES = {
    "sale_date": "date",
    "sale_year": "integer",
    "sale_month": "integer",
    "sale_period": "integer",
    "volume": "double",
}
LABEL_COLUMNS = tuple(name for name in SALES_COLUMNS if name not in SALES_TYPES)


def reject_rules() -> dict[str, Column]:
    """Return the rejection rules for raw rows in evaluation order. Negative volumes are valid."""
    volume, date = F.col("volume"), F.col("sale_date")
    return {
        **{f"null_{name}": F.isnull(name) for name in REQUIRED_COLUMNS},
        "bad_volume": volume.isNotNull() & parse_number(volume).isNull(),
        "bad_date": date.isNotNull() & parse_date(date).isNull(),
    }


def is_valid_sale() -> Column:
    """Return a predicate that is true for raw rows matching none of the :func:`reject_rules`."""
    return ~any_of(reject_rules().values())


def cast_sales(raw: DataFrame) -> DataFrame:
    """Cast the date and numeric columns. Unparseable values become null; no rows are dropped."""
    return cast_columns(raw, SALES_TYPES)


def cast_valid_sales(raw: DataFrame) -> DataFrame:
    """Return typed valid rows. Like filtering on :func:`is_valid_sale`, but parses only once."""
    typed = cast_sales(raw.filter(all_not_null(*REQUIRED_COLUMNS)))
    return add_pushdown_barrier(typed, "sale_date", "volume").filter(
        all_not_null("sale_date", "volume")
    )


def deduplicate_sales(bronze: DataFrame) -> DataFrame:
    """Deduplicate rows with identical raw values, keeping the lowest ``row_id``."""
    return collapse_copies(
        ensure_small_splits(bronze), SALES_COLUMNS, row_id=F.min("row_id")
    )


def get_distinct_valid_sales(bronze: DataFrame) -> DataFrame:
    """Deduplicate, validate and cast raw sales, leaving label columns unchanged."""
    return cast_valid_sales(deduplicate_sales(bronze))


def to_silver(distinct_raw: DataFrame, channels: DataFrame) -> DataFrame:
    """Transform already deduplicated raw rows into silver rows."""
    sales = add_trade_group(cast_valid_sales(distinct_raw), channels)
    return sales.withColumn("sale_day", F.dayofmonth("sale_date"))


def clean_sales(bronze: DataFrame, channels: DataFrame) -> DataFrame:
    """Deduplicate, drop invalid rows, cast types and add the trade group."""
    return to_silver(deduplicate_sales(bronze), channels)


def parse_measures(bronze: DataFrame) -> DataFrame:
    """Parse calendar columns and volume, flag returns (negative volume) and add the month."""
    return add_pushdown_barrier(cast_sales(bronze), "sale_date", "volume").select(
        "row_id",
        *CALENDAR_COLUMNS,
        "volume",
        (F.col("volume") < 0).alias("is_negative"),
        month_period("sale_date").alias("month_period"),
    )


def conform_and_deduplicate(bronze: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in case, padding, or date and number formatting."""
    labels = {name: empty_to_null(conform_label(F.col(name))) for name in LABEL_COLUMNS}
    # Separate the casts from label normalization so the generated code is small enough to compile.
    sales = add_pushdown_barrier(
        cast_sales(ensure_small_splits(bronze)), *SALES_TYPES
    ).withColumns(labels)
    deduplicated = collapse_copies(
        sales, SALES_COLUMNS, row_id=F.min("row_id"), source_rows=F.count("*")
    )
    return materialize_bounded(
        deduplicated.select("row_id", *SALES_COLUMNS, "source_rows")
    )
