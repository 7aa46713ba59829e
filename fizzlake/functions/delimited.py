"""Split delimited text into lines and fields when each file's header defines its own schema.

Spark's CSV reader takes one schema per scan and silently pads short lines. Landed files have
different headers and malformed lines must be reported verbatim, so column expressions are used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# A line never contains a line feed, so it is a safe sentinel for separators outside quotes.
_BOUNDARY = "\n"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A quoted field "a""b" matches as segments "a" and "b"; each one after the first keeps one quote.
_QUOTED_PIECE = r'(?:"(?<![^\n]")|\G("))([^"]*+)"'


def split_lines(body: Column) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    text = F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))).otherwise(
        body
    )
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and unquote them. Return null if a quote is unterminated.

    A field that starts with a double quote may contain separators and doubled quotes. Quotes
    elsewhere are literal. Lines with no quoted fields, the common case, use a plain split.
    """
    escaped_sep = f"\\{separator}"
    field_pattern = rf'\G((?:{_QUOTED}|(?!"))[^{escaped_sep}]*+){escaped_sep}'
    marked = F.regexp_replace(
        F.concat(line, F.lit(separator)), field_pattern, f"$1{_BOUNDARY}"
    )
    # Replacement stops at an unterminated quote, leaving the text without a trailing sentinel.
    valid_line = F.get(
        F.regexp_extract_all(marked, F.lit(rf"(?s)\A(.*){_BOUNDARY}\z")), 0
    )
    unquoted_fields = F.split(
        F.regexp_replace(valid_line, _QUOTED_PIECE, "$1$2"), _BOUNDARY
    )
    has_quoted_field = line.startswith('"') | line.contains(f'{separator}"')
    return F.when(has_quoted_field, unquoted_fields).otherwise(
        F.split(line, escaped_sep)
    )
