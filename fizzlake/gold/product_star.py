"""The product-level star schema, built directly from raw sales and exported as CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.functions.money import total
from fizzlake.operators.joins import lookup_join
from fizzlake.operators.numbering import add_row_number
from fizzlake.schemas import (
    CHANNEL,
    CHANNEL_MAPPING_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRODUCT_COLUMNS,
    REGION,
    STRING,
    struct,
)
from fizzlake.session import map_concurrently
from fizzlake.silver.channels import filter_complete_mappings
from fizzlake.silver.cleaning import (
    get_distinct_valid_sales,
    cast_sales,
    cast_valid_sales,
)
from fizzlake.sources.delimited import read_delimited, write_delimited
from fizzlake.sources.storage import materialize, temporary_stages

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class ProductStarDimension:
    """A dimension with zero-based IDs in first-seen order, so later input never changes an ID."""

    name: str
    members: StructType
    position: str = "row_id"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> StructType:
        return struct(self.members, **{self.id: LONG})

    def build(self, df: DataFrame) -> DataFrame:
        sort_col = f"first_{self.position}"
        members = df.groupBy(*self.members.names).agg(
            F.min(self.position).alias(sort_col)
        )
        return add_row_number(members, [sort_col], self.id).select(
            self.id, *self.members.names, sort_col
        )


DATES = ProductStarDimension(
    "date", struct(sale_date=DATE, sale_year=INT, sale_month=INT, sale_period=INT)
)
PRODUCTS = ProductStarDimension(
    "product", struct(**dict.fromkeys(PRODUCT_COLUMNS, STRING))
)
LOCATIONS = ProductStarDimension("location", struct(**{REGION: STRING}))
CHANNELS = ProductStarDimension("channel", CHANNEL_MAPPING_SCHEMA, position="line_no")

_DIMENSIONS = (DATES, PRODUCTS, LOCATIONS, CHANNELS)
PRODUCT_FACTS = struct(
    row_id=LONG, **{dim.id: LONG for dim in _DIMENSIONS}, volume=DOUBLE
)


@dataclass(frozen=True)
class FactCounts:
    facts: int
    negative_facts: int


@dataclass(frozen=True)
class ProductStar:
    """A star schema stored in five CSV directories: four dimensions and ``fact_sales``."""

    spark: SparkSession
    folder: str

    def build(self, bronze: DataFrame, channel_groups: DataFrame) -> FactCounts:
        """Clean raw sales and the channel file and overwrite all five tables."""
        with temporary_stages(self.spark):
            return self._write_tables(bronze, channel_groups)

    def facts(self) -> DataFrame:
        return read_delimited(self.spark, f"{self.folder}/fact_sales", PRODUCT_FACTS)

    def dimension(self, dimension: ProductStarDimension) -> DataFrame:
        return read_delimited(
            self.spark, f"{self.folder}/dim_{dimension.name}", dimension.schema
        )

    def channel_usage(self) -> DataFrame:
        """Return the channel dimension with each member's fact count and total volume.

        Both are zero for channels with no sales and for any mapping after a channel's first.
        """
        usage = (
            self.facts()
            .groupBy(CHANNELS.id)
            .agg(F.count("*").alias("fact_rows"), total("volume").alias("total_volume"))
        )
        members = self.dimension(CHANNELS).join(usage, CHANNELS.id, "left")
        return members.fillna(0, ["fact_rows", "total_volume"])

    def wide(self) -> DataFrame:
        """Return the stored facts joined to all four dimensions."""
        facts = wide_df = self.facts()
        for dim in _DIMENSIONS:
            wide_df = lookup_join(
                wide_df, self.dimension(dim), [dim.id], keys_from=facts
            )
        return wide_df

    def _write_tables(self, bronze: DataFrame, channel_groups: DataFrame) -> FactCounts:
        first_seen = _get_first_occurrences(bronze)

        def write_dimension(dim: ProductStarDimension) -> DataFrame:
            source = (
                filter_complete_mappings(channel_groups)
                if dim is CHANNELS
                else first_seen[dim]
            )
            members = dim.build(source).select(*dim.schema.names)
            write_delimited(members, f"{self.folder}/dim_{dim.name}")
            return members

        dim_dfs = dict(
            zip(_DIMENSIONS, map_concurrently(self.spark, write_dimension, _DIMENSIONS))
        )
        # Every join key is unique: a full natural key, or a channel reduced to its first mapping.
        first_id = F.min(CHANNELS.id).alias(CHANNELS.id)
        channel_ids = dim_dfs.pop(CHANNELS).groupBy(CHANNEL).agg(first_id)
        facts = lookup_join(
            get_distinct_valid_sales(bronze), channel_ids, [CHANNEL], keys_from=bronze
        )
        all_sales = cast_sales(bronze)
        for dim, members in dim_dfs.items():
            join_keys = dim.members.names
            facts = lookup_join(
                facts, members, join_keys, null_safe=True, keys_from=all_sales
            )

        observation = Observation()
        observed_df = facts.select(*PRODUCT_FACTS.names).observe(
            observation,
            F.count("*").alias("facts"),
            F.count_if(F.col("volume") < 0).alias("negative_facts"),
        )
        write_delimited(observed_df, f"{self.folder}/fact_sales")
        counts = FactCounts(**observation.get)
        if counts.negative_facts:
            _log.warning(
                "%d facts have a negative volume and were kept", counts.negative_facts
            )
        return counts


def _get_first_occurrences(bronze: DataFrame) -> dict[ProductStarDimension, DataFrame]:
    """Return the dates, products and locations in valid sales with their minimum ``row_id``.

    Uses a single scan. Duplicates don't affect the minimum, so deduplication is skipped. Locations
    have low cardinality, so they share a grouping set with dates.
    """
    grouping_sets = [(*DATES.members.names, REGION), PRODUCT_COLUMNS]
    first_seen = materialize(
        cast_valid_sales(bronze)
        .groupingSets(grouping_sets, *grouping_sets[0], *grouping_sets[1])
        .agg(F.min("row_id").alias("row_id"))
    )
    dates_df = first_seen.filter(F.isnotnull("sale_date"))
    return {
        DATES: dates_df,
        LOCATIONS: dates_df,
        PRODUCTS: first_seen.filter(F.isnull("sale_date")),
    }
