"""Normalization of labels and column names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fizzlake.functions.conditions import any_of

# These headers are SQL keywords or ambiguous on their own, so they get CALENDAR_PREFIX.
CALENDAR_HEADERS = ("date", "year", "month", "period")
CALENDAR_PREFIX = "sale_"

_OTHER_SPACES = "\t\r\n\u00a0"


def conform_label(text: Column) -> Column:
    """Uppercase and trim a label, collapsing repeated whitespace. Accents are preserved."""
    # Few labels have irregular whitespace, and a substring check is much cheaper than the regex.
    has_irregular_whitespace = any_of(
        text.contains(space) for space in ("  ", *_OTHER_SPACES)
    )
    collapsed = F.regexp_replace(text, f"[ {_OTHER_SPACES}]+", " ")
    return F.upper(F.trim(F.when(has_irregular_whitespace, collapsed).otherwise(text)))


def standard_name(header: Column) -> Column:
    """Normalize a source header to a column name, e.g. '$ Volume' becomes 'volume'."""
    underscored = F.translate(F.lower(header), " -", "__")
    name = F.btrim(F.regexp_replace(underscored, r"[^\p{L}\p{N}_]", ""), F.lit("_"))
    return F.regexp_replace(
        name, rf"\A({'|'.join(CALENDAR_HEADERS)})\z", f"{CALENDAR_PREFIX}$1"
    )


def standard_column_name(header: str) -> str:
    """Apply the :func:`standard_name` rules to a column name from a DataFrame's schema."""
    name = re.sub(r"\W", "", re.sub("[ -]", "_", header.lower())).strip("_")
    return CALENDAR_PREFIX + name if name in CALENDAR_HEADERS else name


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def text_digest(*columns: str) -> Column:
    """Return the 32-byte SHA-256 of string columns. Null hashes differently from any string."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
