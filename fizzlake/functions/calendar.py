"""Calendar attributes. Timestamps are interpreted in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding Python time zone conversion."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def utc_day(instant: Column | str) -> Column:
    epoch_days = F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return month_start(utc_day(instant))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def utc_text(instant: Column) -> Column:
    """The instant as text like 2025-03-08T06:30:00.000000.

    ``to_csv`` is the one formatter that takes a time zone; ``date_format`` uses the session's.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return F.when(instant.isNotNull(), F.to_csv(F.struct(instant), options))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_period(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def week_of_month(day: Column | str) -> Column:
    """Return the week of the month (1 to 5), with weeks starting on days 1, 8, 15, 22 and 29."""
    return F.ceil(F.dayofmonth(day) / 7).cast("int")


def month_name(month_no: Column) -> Column:
    """Return the English name for a month number, or null outside 1 to 12."""
    return F.date_format(_day_in_month(month_no), "MMMM")


def quarter_of(month_no: Column) -> Column:
    """Return the quarter for a month number, or null outside 1 to 12."""
    return F.quarter(_day_in_month(month_no))


def _day_in_month(month_no: Column) -> Column:
    return F.make_date(
        F.lit(2000), F.when(month_no.between(1, 12), month_no), F.lit(15)
    )
