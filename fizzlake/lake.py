"""The data lake: one root directory for all layers, with a catalog database and a run log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fizzlake.sources import storage
from fizzlake.sources.catalog import Catalog, catalog_name
from fizzlake.sources.run_log import RunLog
from fizzlake.sources.tables import BatchTable, Table
from fizzlake.sources.versions import VersionedTable

DEFAULT_DATABASE = "fizzlake"


@dataclass(frozen=True)
class Lake:
    """The storage root, catalog database and run log shared by jobs."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake and database in the cluster's shared checkpoint directory."""
        root = storage.new_work_dir(spark, "lake")
        return cls(spark, root, database=root.rpartition("/")[2])

    def of_feed(self, table_name: str) -> "Lake":
        """Return a nested lake with its own database, for processing a feed in isolation."""
        name = catalog_name(table_name)
        return Lake(self.spark, self.path(f"feeds/{name}"), f"{self.database}_{name}")

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.database, self.path("catalog"))

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("control/run_log"))

    def path(self, rel_path: str) -> str:
        return f"{self.root.rstrip('/')}/{rel_path}"

    def read(self, source: str, file_format: str = "parquet") -> DataFrame:
        """Read ``source`` as a path if it contains a slash, otherwise as a catalog table."""
        if "/" in source:
            return self.spark.read.load(source, file_format)
        return self.catalog.read(source)

    def table(
        self, rel_path: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> Table:
        return Table(self.spark, self.path(rel_path), schema, partition_by)

    def batch_table(
        self, rel_path: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> BatchTable:
        return BatchTable(self.spark, self.path(rel_path), schema, partition_by)

    def versioned_table(
        self, rel_path: str, schema: StructType, keys: tuple[str, ...] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(rel_path), schema, keys)
