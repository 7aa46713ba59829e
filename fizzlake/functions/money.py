"""Dollar sums that are deterministic to the cent, regardless of row order or partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount


def is_finite(amount: Column | str) -> Column:
    """Return false for NaN and infinities. Uses a range check for Parquet predicate pushdown."""
    amount = _column(amount)
    return (amount > -math.inf) & (amount < math.inf)


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinities with null.

    Modulo infinity leaves finite values unchanged and turns the rest into NaN. Unlike a
    conditional, it references ``amount`` only once, so an expensive expression is evaluated once.
    """
    return F.nanvl(_column(amount) % math.inf, F.lit(None))


def cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def precise_sum(amount: Column | str) -> Column:
    """Compute an unrounded sum that is accurate to the cent over billions of finite amounts.

    Whole dollars sum exactly in a double as long as their absolute values total less than 2**53,
    and the sum of the fractions stays small enough to keep its rounding error below a cent. Unlike
    a decimal sum, this cannot overflow on an extreme value and avoids per-row object allocation.
    """
    dollars = F.rint(amount)
    return F.sum(dollars) + F.sum(_column(amount) - dollars)


def total(amount: Column | str) -> Column:
    """Sum finite amounts and round to cents, returning 0 if there are none."""
    return F.coalesce(cents(precise_sum(amount)), F.lit(0.0))
