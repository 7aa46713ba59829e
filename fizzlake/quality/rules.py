"""Data quality rules, per-layer rule sets and single-pass rule evaluation."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.functions.conditions import any_of
from fizzlake.functions.constants import struct_array_literal
from fizzlake.functions.parsing import PARSERS
from fizzlake.functions.text import standard_column_name
from fizzlake.schemas import REGION, STRING, TRADE_GROUP, struct

COLUMN_COUNT = "ColumnCount"
IS_COMPLETE = "IsComplete"
COLUMN_DATA_TYPE = "ColumnDataType"
UNKNOWN_RULE = "unknown"

# Regex for each rule type. Group 1 is the column and group 2 the argument; either may be empty.
RULE_PATTERNS = {
    COLUMN_COUNT: "ColumnCount ()> ([0-9]+)",
    IS_COMPLETE: 'IsComplete "([^"]+)"()',
    COLUMN_DATA_TYPE: 'ColumnDataType "([^"]+)" = "([^"]+)"',
}
_RULE_TEMPLATES = {
    COLUMN_COUNT: "ColumnCount > {argument}",
    IS_COMPLETE: 'IsComplete "{column}"',
    COLUMN_DATA_TYPE: 'ColumnDataType "{column}" = "{argument}"',
    UNKNOWN_RULE: "{argument}",
}
_RULE_LABEL_SCHEMA = struct(
    layer=STRING,
    rule_set=STRING,
    rule_text=STRING,
    rule_type=STRING,
    column_name=STRING,
)


@dataclass(frozen=True)
class Rule:
    rule_type: str
    column: str = "*"
    argument: str | None = None

    @classmethod
    def from_text(cls, text: str) -> "Rule":
        """Parse a rule string. The column may be referenced by its source header name."""
        for rule_type, pattern in RULE_PATTERNS.items():
            if match := re.fullmatch(pattern, text.strip(" ")):
                return cls(
                    rule_type, standard_column_name(match[1]) or "*", match[2] or None
                )
        return cls(UNKNOWN_RULE, argument=text)

    @property
    def text(self) -> str:
        return _RULE_TEMPLATES[self.rule_type].format(
            column=self.column, argument=self.argument
        )

    def is_broken(self, schema: StructType, is_raw: bool = False) -> Column:
        """Return a predicate that is true for rows that violate the rule.

        All rows fail if the schema violates the rule or the rule is unknown. In a raw layer every
        column is a string, so a type rule checks whether the values can be parsed.
        """
        if self.rule_type == COLUMN_COUNT:
            return F.lit(len(schema) <= int(self.argument))
        if self.column not in schema.names:
            return F.lit(True)
        value = F.col(self.column)
        actual_type = schema[self.column].dataType
        if self.rule_type == IS_COMPLETE:
            return value.isNull()
        if is_raw and actual_type == STRING and self.argument in PARSERS:
            return value.isNotNull() & PARSERS[self.argument](value).isNull()
        return F.lit(actual_type.typeName() != self.argument)


def complete(*columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(IS_COMPLETE, column) for column in columns)


def build_type_rules(**types: str) -> tuple[Rule, ...]:
    return tuple(
        Rule(COLUMN_DATA_TYPE, column, dtype) for column, dtype in types.items()
    )


def build_schema_rules(schema: StructType) -> tuple[Rule, ...]:
    """Build rules that require every column in the schema to exist with its declared type."""
    return build_type_rules(
        **{field.name: field.dataType.typeName() for field in schema}
    )


@dataclass(frozen=True)
class RuleSet:
    """A group of rules that must all pass for a quality gate to pass."""

    layer: str
    name: str
    rules: tuple[Rule, ...]

    @property
    def is_raw(self) -> bool:
        return self.layer == "bronze"

    def is_broken(self, schema: StructType) -> Column:
        """Return a predicate that is true for rows that violate any rule in the set."""
        return any_of(rule.is_broken(schema, self.is_raw) for rule in self.rules)


HAS_COLUMNS = Rule(COLUMN_COUNT, argument="0")

# The rules that sales must meet in each layer.
BRONZE_RULES = RuleSet(
    "bronze", "raw", (HAS_COLUMNS, *complete("sale_date", "brand_nm"))
)
SILVER_RULES = RuleSet(
    "silver",
    "sales",
    complete("sale_date", "brand_nm", TRADE_GROUP) + build_type_rules(volume="double"),
)
GOLD_FACT_RULES = RuleSet(
    "gold",
    "fact",
    complete("volume", "date_key", "brand_key") + build_type_rules(volume="double"),
)
GOLD_WIDE_RULES = RuleSet(
    "gold",
    "wide",
    complete("sale_date", "brand_nm", TRADE_GROUP, REGION)
    + build_type_rules(volume="double"),
)
STANDARD_RULES = {
    "bronze": (BRONZE_RULES,),
    "silver": (SILVER_RULES,),
    "gold": (GOLD_FACT_RULES, GOLD_WIDE_RULES),
}


def resolve_rule_sets(
    control_item: Row, layer: str, is_sales: bool = True
) -> tuple[RuleSet, ...]:
    """Return the rule sets that a control item configures for a layer.

    If none are configured, sales default to the standard rules, and other feeds only need at
    least one column.
    """
    texts = (
        control_item.data_quality_rules[layer]
        if control_item.data_quality_rules
        else None
    )
    if rules := dict.fromkeys(
        Rule.from_text(text) for text in texts or () if text is not None
    ):
        return (RuleSet(layer, "configured", tuple(rules)),)
    return (
        STANDARD_RULES[layer] if is_sales else (RuleSet(layer, "any", (HAS_COLUMNS,)),)
    )


def evaluate(df: DataFrame, *rule_sets: RuleSet) -> DataFrame:
    """Return one result row per rule, from a single aggregation over only the rules' columns."""
    checks = [(rule_set, rule) for rule_set in rule_sets for rule in rule_set.rules]
    failures = (
        F.count_if(rule.is_broken(df.schema, rule_set.is_raw))
        for rule_set, rule in checks
    )
    counts = df.agg(
        F.count("*").alias("total_rows"), F.array(*failures).alias("failing")
    )
    labels = struct_array_literal(
        (
            (rule_set.layer, rule_set.name, rule.text, rule.rule_type, rule.column)
            for rule_set, rule in checks
        ),
        _RULE_LABEL_SCHEMA,
    )
    return (
        counts.select(
            "total_rows", F.posexplode("failing").alias("rule_no", "failing_rows")
        )
        .withColumn("rule", F.get(labels, "rule_no"))
        .select("rule.*", "total_rows", "failing_rows")
        .withColumn("passed", F.col("failing_rows") == 0)
        .withColumn(
            "gate_passed", F.bool_and("passed").over(Window.partitionBy("rule_set"))
        )
    )
