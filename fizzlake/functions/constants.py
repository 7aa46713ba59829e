"""Embed Python values in a query plan as a single literal."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def struct_array_literal(rows: Iterable[tuple], schema: StructType) -> Column:
    """Build an array of structs as one expression, keeping generated code small at any length."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return F.from_json(F.lit(rows_json), ArrayType(schema))
