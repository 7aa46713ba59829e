"""Assign surrogate keys to silver rows and join facts back to their dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.conditions import all_not_null
from fizzlake.functions.money import is_finite, precise_sum
from fizzlake.gold.dimensions import DIMENSIONS, Dimension
from fizzlake.operators.joins import lookup_join
from fizzlake.schemas import DOUBLE, INT, LONG, struct
from fizzlake.sources.catalog import Catalog

FACT_TABLE = "fact_sales"
FACT_SALES = struct(
    sales_id=LONG, **{dimension.key: INT for dimension in DIMENSIONS}, volume=DOUBLE
)
NATURAL_KEYS = tuple(
    column for dimension in DIMENSIONS for column in dimension.natural_key
)


def assign_keys(
    silver: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    start_sales_id: int = 0,
    null_safe: bool = False,
    hot_members: Mapping[Dimension, Column] | None = None,
) -> DataFrame:
    """Add the four surrogate keys and a unique ``sales_id`` to every silver row.

    A null in a natural key yields a null surrogate key unless ``null_safe`` is set, in which case
    nulls compare equal. Dimensions must be read from storage so that facts reference the same keys
    readers will see. Silver is scanned for a large dimension's hot keys only if ``hot_members``
    has no predicate for that dimension.
    """
    facts = silver
    for dim, members in dimensions.items():
        lookup_df = members.select(dim.key, *dim.natural_key)
        is_hot = (hot_members or {}).get(dim)
        facts = lookup_join(
            facts,
            lookup_df,
            dim.natural_key,
            null_safe=null_safe,
            keys_from=silver,
            is_hot=is_hot,
        )
    return facts.withColumn(
        "sales_id", F.monotonically_increasing_id() + start_sales_id
    )


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions, ready to query."""

    facts: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    @classmethod
    def registered_in(cls, catalog: Catalog) -> "Star":
        dimensions = {
            dimension: catalog.read(dimension.table_name) for dimension in DIMENSIONS
        }
        return cls(catalog.read(FACT_TABLE), dimensions)

    def wide(self) -> DataFrame:
        """Join every fact to its dimensions. A null foreign key yields null attributes."""
        wide_df = self.facts
        for dim in DIMENSIONS:
            wide_df = lookup_join(
                wide_df, self._members(dim), [dim.key], keys_from=self.facts
            )
        return wide_df

    def sales(self) -> DataFrame:
        """Return the facts with silver's natural keys in place of the dimension keys."""
        return self.wide().select("sales_id", *NATURAL_KEYS, "volume")

    def volume_by(self, *dimensions: Dimension) -> DataFrame:
        """Sum finite volume by the given dimensions, aggregating on the keys before joining.

        Pre-aggregation removes key skew, so the joins need no salting and the facts are read once.
        """
        keys = [dimension.key for dimension in dimensions]
        facts = self.facts.filter(is_finite("volume") & all_not_null(*keys))
        totals = facts.groupBy(*keys).agg(precise_sum("volume").alias("volume"))
        for dimension in dimensions:
            totals = totals.join(self._members(dimension), dimension.key)
        return totals

    def _members(self, dimension: Dimension) -> DataFrame:
        return self.dimensions[dimension].select(*dimension.schema.names)
