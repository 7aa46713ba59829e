"""A medallion lake for beverage sales on PySpark: landing, bronze, silver, gold and reports."""

from fizzlake.lake import Lake
from fizzlake.session import build_session

__all__ = ["Lake", "build_session"]
