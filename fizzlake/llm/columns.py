"""Column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD for downstream libraries."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return documents.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )


def schema_with_doc_id(df: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema of the input's ``doc_id``, with its original type, then ``fields_ddl``."""
    return StructType(
        [df.schema["doc_id"], *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def stash_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Add an operator's named inputs and rename the existing columns to avoid name collisions."""
    stashed_names = (f"_input_{index}" for index in range(len(df.columns)))
    return df.select("*", *inputs.values()).toDF(*stashed_names, *inputs)


def restore_columns(
    df: DataFrame,
    original_df: DataFrame,
    outputs: Sequence[str] = (),
    replacing: Mapping[str, str] | None = None,
) -> DataFrame:
    """Restore the stashed columns and append ``outputs``, which replace columns of the same name.

    ``replacing`` maps columns to the source columns whose values overwrite them in place.
    """
    sources = {name.lower(): source for name, source in (replacing or {}).items()}
    restored = (
        F.col(sources.get(name.lower(), f"_input_{index}")).alias(name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in outputs
    )
    return df.select(*restored, *outputs)


def literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even inside a lambda."""
    return F.transform(F.array(value), body)[0]


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer, rounding up."""
    return F.call_function(
        "div", dividend.cast("long") + divisor - 1, F.lit(divisor).cast("long")
    )


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed bucket id in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket id that ``hash_bucket`` can return."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_buckets).cast("long") - 1)
    )
