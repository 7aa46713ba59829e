"""Registration of lake tables in the Spark catalog, for SQL users and downstream jobs."""

import hashlib
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fizzlake.sources import storage
from fizzlake.sources.tables import BatchTable, Table

_MAX_NAME_LENGTH = 96
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table properties that store the DDL hash and the number of registered batches.
_DEFINITION_PROPERTY = "fizzlake.definition"
_BATCHES_PROPERTY = "fizzlake.batches"


def catalog_name(feed: str) -> str:
    """Sanitize a feed name for use as a table and directory name.

    Catalog names are case-insensitive, so any altered name gets a hash suffix to avoid collisions.
    """
    sanitized = re.sub("[^a-z0-9_]", "_", feed.lower()).lstrip("_")[:_MAX_NAME_LENGTH]
    if sanitized and sanitized == feed:
        return feed
    return f"{sanitized or 'feed'}_{_digest(feed)}"


def sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote text as a SQL literal, escaping '$' to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


@dataclass(frozen=True)
class Catalog:
    """A database of external tables and views. Replacing an entry only changes metadata."""

    spark: SparkSession
    database: str
    location: str

    def qualified(self, name: str) -> str:
        return f"{sql_identifier(self.database)}.{sql_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def register(self, name: str, table: Table) -> None:
        """Create or update the catalog entry with the table's schema, location and partitions."""
        full_name = self.qualified(name)
        if table.partition_by or not self._properties(full_name, table):
            self._create(full_name, table)
        if table.partition_by and table.exists():
            self.spark.catalog.recoverPartitions(full_name)
        self.spark.catalog.refreshTable(full_name)

    def register_batches(self, name: str, table: BatchTable, batch_count: int) -> None:
        """Register the first ``batch_count`` batches of a table, adding only missing partitions."""
        full_name = self.qualified(name)
        registered_count = self._properties(full_name, table.whole).get(
            _BATCHES_PROPERTY
        )
        if registered_count is None:
            self._create(full_name, table.whole)
        partition_glob = "/*=*" * len(table.partition_by)
        clauses = [
            _partition_clause(path, len(table.whole.partition_by))
            for batch_id in range(int(registered_count or 0), batch_count)
            for path in storage.list_matches(
                self.spark, table.batch(batch_id).path + partition_glob
            )
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self.spark.sql(
            f"ALTER TABLE {full_name} SET TBLPROPERTIES ('{_BATCHES_PROPERTY}' = '{batch_count}')"
        )
        self.spark.catalog.refreshTable(full_name)

    def register_view(self, name: str, query: str) -> None:
        """Create the view, or atomically replace its query."""
        self._create_database()
        full_name = self.qualified(name)
        command = "ALTER" if self.spark.catalog.tableExists(full_name) else "CREATE"
        self.spark.sql(f"{command} VIEW {full_name} AS {query}")

    def _properties(self, full_name: str, table: Table) -> dict[str, str]:
        """Return the table properties, or an empty dict if the entry is missing or outdated."""
        if not self.spark.catalog.tableExists(full_name):
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())
        return (
            properties
            if properties.get(_DEFINITION_PROPERTY) == _digest(_build_table_ddl(table))
            else {}
        )

    def _create(self, full_name: str, table: Table) -> None:
        self._create_database()
        if self.spark.catalog.tableExists(full_name):
            if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{full_name} is not an external table, so it is not replaced"
                )
            self.spark.sql(f"DROP TABLE {full_name}")
        ddl = _build_table_ddl(table)
        properties = f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_digest(ddl)}')"
        self.spark.sql(f"CREATE TABLE {full_name} {ddl} {properties}")

    def _create_database(self) -> None:
        database = sql_identifier(self.database)
        if not self.spark.catalog.databaseExists(database):
            location = to_sql_literal(storage.qualify_path(self.spark, self.location))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )


def _build_table_ddl(table: Table) -> str:
    partition_columns = ", ".join(map(sql_identifier, table.partition_by))
    return (
        f"({table.schema.toDDL()}) USING {table.file_format} "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {to_sql_literal(storage.qualify_path(table.spark, table.path))}"
    )


def _partition_clause(path: str, depth: int) -> str:
    pairs = (map(unquote, segment.split("=")) for segment in path.split("/")[-depth:])
    partition_spec = ", ".join(
        f"{sql_identifier(name)} = {'NULL' if value == _NULL_PARTITION else to_sql_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({partition_spec}) LOCATION {to_sql_literal(path)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
