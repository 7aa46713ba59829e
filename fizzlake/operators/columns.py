"""Column-level DataFrame operators."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.parsing import PARSERS
from fizzlake.functions.text import standard_column_name


def standardize_columns(df: DataFrame) -> DataFrame:
    """Standardize all column names. Raise ValueError if a name would be empty or duplicated."""
    names = [standard_column_name(column) for column in df.columns]
    counts = Counter(names)
    invalid_columns = [
        raw for raw, name in zip(df.columns, names) if not name or counts[name] > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"Columns without a standard name of their own: {invalid_columns}"
        )
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to 'integer', 'double', 'date' or 'timestamp'; null if unparseable."""
    return df.withColumns(
        {name: PARSERS[dtype](F.col(name)) for name, dtype in types.items()}
    )


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so downstream filters do not re-evaluate expensive columns.

    The optimizer pushes a filter below a projection by inlining the projected expressions into it.
    It cannot push one below a generator, so the columns pass through a single-row generator.
    """
    other_columns = [column for column in df.columns if column not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator column emitting one row per variant; all must have the same columns."""
    structs = (
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))
