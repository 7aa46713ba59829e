"""Consistency checks for valid raw sales that would be reported under the wrong period or label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import week_of_month
from fizzlake.functions.parsing import parse_date, parse_integer
from fizzlake.functions.text import conform_label
from fizzlake.operators.columns import explode_variants
from fizzlake.operators.joins import with_group_aggregates
from fizzlake.schemas import CHANNEL, REGION
from fizzlake.sources.storage import materialize

LABEL_COLUMNS = ("brand_nm", REGION, CHANNEL)


def find_calendar_mismatches(bronze: DataFrame) -> DataFrame:
    """Find years, months and week periods that are null, invalid or contradict the sale date."""
    expected_values = {
        "sale_year": F.year("day"),
        "sale_month": F.month("day"),
        "sale_period": week_of_month("day"),
    }
    comparisons = (
        {"column_name": F.lit(name), "raw_value": F.col(name), "expected_value": value}
        for name, value in expected_values.items()
    )
    raw = F.col("raw_value")
    expected = F.col("expected_value")
    # Compare as strings first: nearly all values are in canonical form and can skip parsing.
    is_match = raw.eqNullSafe(expected.cast("string")) | parse_integer(raw).eqNullSafe(
        expected
    )
    return (
        bronze.withColumn("day", parse_date(F.col("sale_date")))
        .select("row_id", explode_variants(*comparisons))
        .filter(expected.isNotNull() & ~is_match)
    )


def find_spelling_variants(
    bronze: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ only in case or whitespace, with their most frequent spelling."""
    spellings = materialize(
        bronze.unpivot([], list(columns), "column_name", "raw_value")
        .filter(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            conform_label(F.col("raw_value")).alias("conformed_value"),
            F.count("*").alias("row_count"),
        )
    )
    labels = with_group_aggregates(
        spellings,
        ["column_name", "conformed_value"],
        usual_value=F.min(F.struct(-F.col("row_count"), "raw_value"))["raw_value"],
        spelling_count=F.count("*"),
    )
    return labels.filter(F.col("spelling_count") > 1).drop("spelling_count")
