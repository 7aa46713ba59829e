"""Parse raw strings into typed values. Invalid input becomes null instead of failing the job.

Spark's casts accept more than the input formats allow ('NaN' and '12d' as numbers, '2025' as a
date), so each value is validated against its format first. Leading and trailing spaces are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fizzlake.functions.calendar import utc_midnight
from fizzlake.functions.money import finite_or_null

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
MONTH_FIRST_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
YEAR_FIRST = "$3-$1-$2"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer written as digits with an optional sign."""
    return F.when(_matches_pattern(text, _INTEGER), text).try_cast("int")


def parse_number(text: Column) -> Column:
    """Parse a finite double: optional sign, decimal point and exponent; no thousands separators."""
    return finite_or_null(
        F.when(_matches_pattern(text, _NUMBER), text).try_cast("double")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or M/d/yyyy format."""
    year_first_text = F.regexp_replace(text, MONTH_FIRST_DATE, YEAR_FIRST)
    return (
        F.when(_matches_pattern(text, _ISO_DATE), text)
        .when(_matches_pattern(text, MONTH_FIRST_DATE), year_first_text)
        .try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in yyyy-MM-dd HH:mm:ss format, or a date as midnight UTC."""
    utc_timestamp = F.concat(F.trim(text), F.lit("Z")).try_cast("timestamp_ltz")
    has_time = _matches_pattern(text, f"{_ISO_DATE} {_TIME}")
    return F.when(has_time, utc_timestamp).otherwise(utc_midnight(parse_date(text)))


def parse_instant(text: Column) -> Column:
    """A machine-written UTC instant, exactly like 2025-03-08T06:30:00Z."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}T{_TIME}Z\z"), text).try_cast(
        "timestamp_ltz"
    )


# The type names that control items may use in a schema mapping.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "integer": parse_integer,
    "double": parse_number,
    "date": parse_date,
    "timestamp": parse_timestamp,
}
