"""Versioned tables that give readers a consistent snapshot during writes."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.schemas import LONG, struct
from fizzlake.sources.journal import Journal
from fizzlake.sources.tables import Table, create_empty_df

_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with atomic commits.

    Each write goes to a new folder and is committed by a journal entry listing the active folders.
    Readers therefore always see a complete snapshot, a write can read the table it replaces, and
    an interrupted write leaves the table unchanged.

    An upsert stores only the changed rows, which supersede older rows with the same ``keys``. Once
    there are ``max_folders`` folders, the next upsert compacts them into one to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    max_folders: int = 16

    def read(self) -> DataFrame:
        folders = self._live_folders()
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = self._read_folders(folders)
        return (self._newest_per_key(df) if len(folders) > 1 else df).drop(
            _VERSION_COLUMN
        )

    def replace(self, df: DataFrame) -> None:
        self._commit(self._stamped(df), kept=[])

    def upsert(self, changes: DataFrame) -> None:
        """Insert or update rows by key. Keys must be unique within ``changes``."""
        folders = self._live_folders()
        changes = self._stamped(changes)
        if len(folders) < self.max_folders:
            self._commit(changes, kept=folders)
        else:
            merged = self._newest_per_key(
                self._read_folders(folders).unionByName(changes)
            )
            self._commit(merged, kept=[])

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

    @property
    def _stored_schema(self) -> StructType:
        return struct(self.schema, **{_VERSION_COLUMN: LONG})

    def _live_folders(self) -> list[str]:
        return self._journal.latest().get("folders", [])

    def _read_folders(self, folders: list[str]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _stamped(self, df: DataFrame) -> DataFrame:
        version = F.lit(self._journal.entry_count() + 1).alias(_VERSION_COLUMN)
        return df.select(*self.schema.names, version)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        # Each key has at most one row per folder, so window partitions stay small.
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", rank).filter(F.col("_age") == 1).drop("_age")

    def _commit(self, df: DataFrame, kept: list[str]) -> None:
        folder = uuid.uuid4().hex
        Table(self.spark, f"{self.path}/{folder}", self._stored_schema).append(df)
        self._journal.record(folders=[*kept, folder])
