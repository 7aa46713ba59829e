"""The silver-to-gold job: a full rebuild of the five star schema tables."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession

from fizzlake.gold.dimensions import DIMENSIONS, Dimension
from fizzlake.gold.star import FACT_SALES, FACT_TABLE, NATURAL_KEYS, Star, assign_keys
from fizzlake.lake import Lake
from fizzlake.operators.joins import is_top_key
from fizzlake.operators.sizes import fits_broadcast
from fizzlake.schemas import SALES_FEED
from fizzlake.session import map_concurrently
from fizzlake.sources.catalog import Catalog
from fizzlake.sources.storage import require_replaceable, temporary_stages
from fizzlake.sources.tables import Table

WIDE_VIEW = "sales_wide"


@dataclass(frozen=True)
class GoldLocations:
    fact_sales: str
    dim_time: str
    dim_brand: str
    dim_trade_group: str
    dim_region: str

    @classmethod
    def table_names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def under(cls, base_path: str) -> "GoldLocations":
        return cls(*(f"{base_path}/{name}" for name in cls.table_names()))


class StoredStar:
    """The five gold tables.

    A rebuild reassigns surrogate keys, so old facts must never be joined to new dimensions. All
    five tables are therefore staged first and swapped in only after the fact write completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: GoldLocations,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._hot_members: dict[Dimension, Column] = {}
        self.facts = Table(
            spark, locations.fact_sales, FACT_SALES, file_format=file_format
        )
        self.dimensions = {
            dimension: Table(
                spark,
                getattr(locations, dimension.table_name),
                dimension.schema,
                file_format=file_format,
            )
            for dimension in DIMENSIONS
        }

    @property
    def tables(self) -> dict[str, Table]:
        dim_tables = {
            dimension.table_name: table for dimension, table in self.dimensions.items()
        }
        return {FACT_TABLE: self.facts, **dim_tables}

    def write_dimensions(self, silver: DataFrame) -> int:
        """Write the dimension tables and return their total row count.

        Each dimension scans only its own columns, so together they read silver once. The scan also
        counts rows per member, identifying the hot keys that the fact write salts when a dimension
        is too large to broadcast.
        """

        def write_dimension(dimension: Dimension) -> int:
            table = self.dimensions[dimension]
            members = dimension.build_counted(silver)
            write_result = table.overwrite(members)
            if not fits_broadcast(table.read()):
                self._hot_members[dimension] = is_top_key(
                    members, dimension.natural_key
                )
            return write_result.row_count

        return sum(map_concurrently(self._spark, write_dimension, DIMENSIONS))

    def write_facts(self, silver: DataFrame, null_safe: bool = False) -> int:
        dimensions = self._read_dimensions()
        facts = assign_keys(
            silver, dimensions, null_safe=null_safe, hot_members=self._hot_members
        )
        return self.facts.overwrite(facts).row_count

    def write(self, silver: DataFrame, null_safe: bool = False) -> int:
        """Write all tables in place and return the fact count. They must not have readers yet."""
        with temporary_stages(self._spark):
            self.write_dimensions(silver)
            return self.write_facts(silver, null_safe)

    def draft(self, build_id: str | None = None) -> "StoredStar":
        """Return staging tables for building the next version without exposing it to readers."""
        paths = {
            name: table.draft(build_id).path for name, table in self.tables.items()
        }
        return StoredStar(self._spark, GoldLocations(**paths), self.facts.file_format)

    def adopt(self, staging: "StoredStar") -> None:
        """Promote completed staging tables, removing old facts first and adding new facts last."""
        if not staging.facts.exists():
            return
        for table in self.tables.values():
            require_replaceable(self._spark, table.path)
        self.facts.retire()
        for dimension, table in self.dimensions.items():
            table.adopt(staging.dimensions[dimension])
        self.facts.adopt(staging.facts)

    def rebuild(self, silver: DataFrame, null_safe: bool = False) -> int:
        """Replace all five tables and return the number of facts."""
        staging = self.draft()
        fact_count = staging.write(silver, null_safe)
        self.adopt(staging)
        return fact_count

    def register(self, catalog: Catalog) -> None:
        for name, table in self.tables.items():
            catalog.register(name, table)

    def read(self) -> Star:
        return Star(self.facts.read(), self._read_dimensions())

    def _read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}


def run_silver_to_gold(
    lake: Lake,
    silver_table: str,
    locations: GoldLocations,
    table_name: str = SALES_FEED,
    null_safe: bool = False,
    file_format: str = "parquet",
) -> Star:
    """Rebuild gold from a silver table, given as a catalog table name or a path.

    The five tables are registered and the run is logged.
    """
    with lake.run_log.tracking(table_name, "gold") as run:
        star = StoredStar(lake.spark, locations, file_format)
        run.record_count = star.rebuild(lake.read(silver_table), null_safe)
        star.register(lake.catalog)
    return Star.registered_in(lake.catalog)


def build_star(lake: Lake, silver: DataFrame) -> Star:
    """Build the star schema from silver in the lake's gold directory, without registering it."""
    star = StoredStar(lake.spark, GoldLocations.under(lake.path("gold")))
    star.rebuild(silver)
    return star.read()


def register_wide_view(catalog: Catalog) -> None:
    """Register a denormalized view of the catalog's star schema.

    The inner joins drop facts with null keys. A null-safe build retains every fact.
    """
    joins = " ".join(
        f"JOIN {catalog.qualified(dimension.table_name)} USING ({dimension.key})"
        for dimension in DIMENSIONS
    )
    has_null = " OR ".join(f"{column} IS NULL" for column in NATURAL_KEYS)
    catalog.register_view(
        WIDE_VIEW,
        f"SELECT {', '.join(NATURAL_KEYS)}, volume, {has_null} AS needs_null_member "
        f"FROM {catalog.qualified(FACT_TABLE)} {joins}",
    )
