"""Evaluate the quality rules configured in the control table for all feeds and files in one job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import first_true_condition_name
from fizzlake.functions.parsing import PARSERS
from fizzlake.functions.text import empty_to_null
from fizzlake.landing.parsing import field, is_accepted, is_file_row
from fizzlake.operators.columns import explode_variants
from fizzlake.operators.joins import lookup_join, with_size_stats
from fizzlake.quality.rules import (
    COLUMN_COUNT,
    COLUMN_DATA_TYPE,
    IS_COMPLETE,
    RULE_PATTERNS,
    UNKNOWN_RULE,
)
from fizzlake.schemas import LAYERS

# Data types that a rule can validate raw string values against.
CHECKED_TYPES = ("integer", "double", "date")


def expand_rules(control: DataFrame) -> DataFrame:
    """Return one row per feed, layer and distinct rule, parsed into type, column and argument."""
    layers = (
        {"layer": F.lit(layer), "texts": F.col("data_quality_rules")[layer]}
        for layer in LAYERS
    )
    text = F.trim("rule_text")
    regexes = {
        rule_type: rf"\A{pattern}\z" for rule_type, pattern in RULE_PATTERNS.items()
    }
    known_type = first_true_condition_name(
        {name: text.rlike(regex) for name, regex in regexes.items()}
    )

    def extract_group(group: int) -> Column:
        matches = (F.regexp_extract(text, regex, group) for regex in regexes.values())
        return empty_to_null(F.concat(*matches))

    return (
        control.select("table_name", explode_variants(*layers))
        .select(
            "table_name",
            "layer",
            F.explode(F.array_distinct("texts")).alias("rule_text"),
        )
        .filter(F.isnotnull("rule_text"))
        .withColumns(
            {
                "rule_type": F.coalesce(known_type, F.lit(UNKNOWN_RULE)),
                "column_name": F.lower(extract_group(1)),
                "argument": extract_group(2),
            }
        )
    )


def check_files(lines: DataFrame, control: DataFrame) -> DataFrame:
    """Evaluate each feed's bronze rules against each of its accepted files.

    The outcome is 'error' if a rule has invalid syntax, an unsupported type or a missing column.
    """
    feed_rules = expand_rules(control).filter(F.col("layer") == "bronze")
    rule_type = F.col("rule_type")
    argument = F.col("argument")
    value = F.col("value")
    is_row_rule = F.array_contains("columns", F.col("column_name")) & (
        (rule_type == IS_COMPLETE)
        | ((rule_type == COLUMN_DATA_TYPE) & argument.isin(*CHECKED_TYPES))
    )
    is_violation = F.when(value.isNull(), rule_type == IS_COMPLETE)
    for dtype in CHECKED_TYPES:
        is_violation = is_violation.when(
            argument == dtype, PARSERS[dtype](value).isNull()
        )
    has_enough_cols = F.array_size("columns") > argument.cast("double")

    # Header-dependent checks run only on the file-level row, to avoid repeating them per line.
    counts = (
        lookup_join(
            lines.filter(is_accepted()),
            with_size_stats(feed_rules),
            ["table_name"],
            "inner",
        )
        .withColumn("value", field(F.col("column_name")))
        .groupBy("table_name", "file_id", "rule_text")
        .agg(
            F.count("line").alias("total_rows"),
            F.count_if(~is_file_row() & is_violation).alias("broken_rows"),
            F.bool_or(is_file_row() & is_row_rule).alias("is_row_rule"),
            F.bool_or(
                F.when(is_file_row() & (rule_type == COLUMN_COUNT), has_enough_cols)
            ).alias("header_passed"),
        )
    )
    failing_rows = F.when(F.col("is_row_rule"), F.col("broken_rows"))
    passed = F.coalesce("header_passed", failing_rows == 0)
    return counts.select(
        "table_name",
        "file_id",
        "rule_text",
        "total_rows",
        failing_rows.alias("failing_rows"),
        F.when(passed, "passed")
        .when(~passed, "failed")
        .otherwise("error")
        .alias("outcome"),
    )
