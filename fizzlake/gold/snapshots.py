"""Publish the gold star schema as snapshots, so readers never see a partially written table."""

import uuid
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.gold.job import GoldLocations, StoredStar
from fizzlake.gold.star import Star
from fizzlake.lake import Lake
from fizzlake.schemas import SALES_FEED
from fizzlake.sources.journal import Journal


def versioned_name(table_name: str, version: int) -> str:
    """Return the catalog name of a table in a given snapshot version."""
    return f"{table_name}_v{version}"


class GoldSnapshots:
    """Immutable star schema snapshots, with a journal whose last entry points to the current one.

    A rebuild writes a new directory and commits with a single rename. :meth:`read` returns all five
    tables from the same snapshot. SQL readers use views with the standard table names, each of
    which switches atomically. Joins that need a consistent snapshot across tables should pin a
    version, e.g. ``fact_sales_v3``. Older snapshots remain readable.
    """

    def __init__(self, lake: Lake, table_name: str = SALES_FEED):
        self._lake, self._table_name = lake, table_name
        self._journal = Journal(lake.spark, lake.path("gold/snapshots/_versions"))

    def publish(self, silver: DataFrame) -> int:
        """Rebuild the star schema as a new snapshot and return its 1-based version."""
        snapshot_id = uuid.uuid4().hex
        with self._lake.run_log.tracking(self._table_name, "gold") as run:
            run.record_count = self._star_in(snapshot_id).rebuild(silver)
            return self._make_current(snapshot_id)

    def roll_back(self, version: int) -> int:
        """Restore an earlier snapshot as a new version."""
        return self._make_current(self._journal.entry(version)["folder"])

    def read(self, version: int | None = None) -> Star:
        entry = (
            self._journal.latest() if version is None else self._journal.entry(version)
        )
        if not entry:
            raise LookupError("No gold snapshot has been published")
        return self._star_in(entry["folder"]).read()

    def history(self) -> DataFrame:
        """Return the row count of each table in each version, read through the catalog."""
        current_version = self._journal.entry_count()

        def count_rows(version: int, name: str) -> DataFrame:
            registered_name = (
                name if version == current_version else versioned_name(name, version)
            )
            return self._lake.catalog.read(registered_name).select(
                F.lit(version).alias("version"),
                F.lit(version == current_version).alias("is_current"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )

        table_versions = product(
            range(1, current_version + 1), GoldLocations.table_names()
        )
        return reduce(DataFrame.union, starmap(count_rows, table_versions))

    def _make_current(self, snapshot_id: str) -> int:
        catalog = self._lake.catalog
        tables = self._star_in(snapshot_id).tables
        version = self._journal.entry_count() + 1
        for name, table in tables.items():
            catalog.register(versioned_name(name, version), table)
        self._journal.record(folder=snapshot_id)
        for name in tables:
            source = catalog.qualified(versioned_name(name, version))
            catalog.register_view(name, f"SELECT * FROM {source}")
        return version

    def _star_in(self, snapshot_id: str) -> StoredStar:
        locations = GoldLocations.under(
            self._lake.path(f"gold/snapshots/{snapshot_id}")
        )
        return StoredStar(self._lake.spark, locations)
