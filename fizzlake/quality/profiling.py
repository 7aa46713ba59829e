"""Data profiling: column statistics and quality rule recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.parsing import PARSERS
from fizzlake.functions.sketches import distinct_sketch
from fizzlake.operators.columns import explode_variants
from fizzlake.operators.numbering import first_per_group
from fizzlake.quality import rules
from fizzlake.quality.configured import CHECKED_TYPES

# Maximum failure rate at which a rule is still recommended for monitoring.
TOLERANCE = 0.05

_EVIDENCE_COLUMNS = (
    "rule_text",
    "rule_type",
    "column_name",
    "judged_rows",
    "failing_rows",
)


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null count, maximum length and approximate distinct count."""
    profiles = (
        {
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(name)),
            "max_length": F.max(F.length(name)),
            "distinct_estimate": F.hll_sketch_estimate(
                distinct_sketch(name, among=F.isnotnull(name))
            ),
        }
        for name in columns
    )
    return df.select(explode_variants(*profiles))


def recommend_rules(
    df: DataFrame, layer: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Recommend rules for a layer, in control table syntax, from one pass over its rows.

    Every column is tested for completeness and data type; raw strings use the narrowest
    best-fitting type. ``support`` is the fraction of evaluated values that pass the rule. Rules
    with no failures are marked 'gate', and those with failures within ``tolerance`` 'monitor'.
    """
    column_count_rule = rules.Rule(
        rules.COLUMN_COUNT, argument=str(len(df.columns) - 1)
    )
    is_raw = layer == "bronze"
    schema_rules = () if is_raw else rules.build_schema_rules(df.schema)
    candidates = (column_count_rule, *rules.complete(*df.columns), *schema_rules)
    results = rules.evaluate(df, rules.RuleSet(layer, "candidates", candidates))
    evidence = results.withColumnRenamed("total_rows", "judged_rows").select(
        *_EVIDENCE_COLUMNS
    )
    if is_raw:
        evidence = evidence.union(_infer_column_types(df).select(*_EVIDENCE_COLUMNS))
    failing_rows = F.col("failing_rows")
    return evidence.select(
        F.lit(layer).alias("layer"),
        *_EVIDENCE_COLUMNS,
        (1 - F.try_divide(failing_rows, F.col("judged_rows"))).alias("support"),
        F.when(failing_rows == 0, "gate").otherwise("monitor").alias("enforcement"),
    ).filter(F.col("support") >= 1 - tolerance)


def _infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Pick the type rule with the fewest failures per string column, preferring narrower types.

    Each distinct value is parsed once. Nulls are excluded because they pass every type rule.
    """
    value, frequency = F.col("value"), F.col("count")
    type_metrics = (
        {
            "breadth": F.lit(type_rank),
            "argument": F.lit(dtype),
            "judged_rows": F.sum(frequency),
            "failing_rows": F.sum(
                F.when(PARSERS[dtype](value).isNull(), frequency).otherwise(0)
            ),
        }
        for type_rank, dtype in enumerate(CHECKED_TYPES)
    )
    candidates = (
        raw_df.unpivot([], raw_df.columns, "column_name", "value")
        .filter(value.isNotNull())
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(explode_variants(*type_metrics))
    )
    template = rules.Rule(rules.COLUMN_DATA_TYPE, column="%s", argument="%s").text
    text = F.format_string(template, "column_name", "argument")
    best_types = first_per_group(
        candidates, ["column_name"], ["failing_rows", "breadth"]
    )
    return best_types.withColumns(
        {"rule_type": F.lit(rules.COLUMN_DATA_TYPE), "rule_text": text}
    )
