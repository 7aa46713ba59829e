"""Helpers for combining boolean conditions across multiple columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(F.isnotnull(column) for column in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of true conditions in order, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_true_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
