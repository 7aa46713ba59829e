"""File-backed tables with a declared schema, and their write modes."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.functions.constants import struct_array_literal
from fizzlake.operators.sizes import limit_task_size, small_file_options
from fizzlake.schemas import LONG, struct
from fizzlake.session import get_shuffle_partitions
from fizzlake.sources import storage

BATCH_ID = "batch_id"
MAX_LISTED_PARTITIONS = 10_000
# With fewer buckets, large partitions often hash together. AQE coalesces buckets into even tasks.
MIN_WRITE_BUCKETS = 256


@dataclass(frozen=True)
class WriteMetrics:
    """The row count and custom metrics observed during a write."""

    row_count: int
    metrics: dict[str, Any]


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a small or empty DataFrame from literals.

    It needs no Python worker and gets a small size estimate from the planner.
    """
    return spark.range(1, numPartitions=1).select(
        F.inline(struct_array_literal(rows, schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the plan."""
    return create_literal_df(spark, [], schema).limit(0)


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a pruning predicate that covers every partition in ``df``, including null partitions.

    Falls back to matching all partitions if there are more than ``MAX_LISTED_PARTITIONS``.
    """
    key = F.to_json(F.struct(*partition_by))
    partitions = df.select(*partition_by).distinct().select(key)
    affected = partitions.take(MAX_LISTED_PARTITIONS + 1)
    if len(affected) > MAX_LISTED_PARTITIONS:
        return F.lit(True)
    return F.array_contains(
        F.split(F.lit("\n".join(row[0] for row in affected)), "\n"), key
    )


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of Snappy-compressed columnar files.

    Every write conforms its input to the schema. Keyword arguments to a write are aggregate
    metrics to observe during the write, which avoids a second scan.

    With ``rebalance``, a write shuffles each partition into few files and spreads skewed partitions
    across tasks. Tables with only a few partitions can skip this shuffle.

    Set ``small_files`` when downstream tasks buffer their entire input split in memory.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    rebalance: bool = True
    small_files: bool = False

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(self.path, self.file_format, self.schema)
        return df.select(*self.schema.names) if self.partition_by else df

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions present in ``df``, pruning the rest."""
        return self.read().filter(build_partition_filter(df, self.partition_by))

    def overwrite(self, df: DataFrame, **metrics: Column) -> WriteMetrics:
        storage.require_replaceable(self.spark, self.path)
        return self._write(df, metrics, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame, **metrics: Column) -> WriteMetrics:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, metrics, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame, **metrics: Column) -> WriteMetrics:
        return self._write(df, metrics, "append")

    def draft(self, build_id: str | None = None) -> "Table":
        """Return a staging table for building the next version without exposing it to readers."""
        return replace(self, path=self._beside("_drafts", build_id))

    def adopt(self, staging_table: "Table") -> None:
        """Replace this table with a completed staging table. Repeated calls are no-ops."""
        if staging_table.exists():
            self.retire()
            storage.publish(self.spark, staging_table.path, self.path)

    def retire(self) -> None:
        """Move the current version to ``_retired`` so that it can be restored manually."""
        if self.exists():
            storage.require_replaceable(self.spark, self.path)
            storage.publish(self.spark, self.path, self._beside("_retired"))

    def rebuild(self, df: DataFrame) -> WriteMetrics:
        """Like :meth:`overwrite`, but staged so that a failed write leaves existing data intact."""
        storage.require_replaceable(self.spark, self.path)
        staging_table = self.draft()
        result = staging_table.overwrite(df)
        self.adopt(staging_table)
        return result

    def _beside(self, dir_name: str, suffix: str | None = None) -> str:
        parent, _, name = storage.qualify_path(self.spark, self.path).rpartition("/")
        return f"{parent}/{dir_name}/{name}-{suffix or uuid.uuid4().hex}"

    def _write(
        self, df: DataFrame, metrics: dict[str, Column], mode: str, **options: str
    ) -> WriteMetrics:
        # DataFrame.to would fill a missing column with nulls.
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(f"Rows for {self.path} lack the columns {sorted(missing)}")
        df = df.to(self.schema)
        if self.partition_by and self.rebalance:
            bucket_count = max(get_shuffle_partitions(self.spark), MIN_WRITE_BUCKETS)
            df = df.hint("rebalance", bucket_count, *self.partition_by)
        if self.small_files:
            options |= small_file_options()
        observation = Observation()
        metric_exprs = (expr.alias(name) for name, expr in metrics.items())
        with limit_task_size(df):
            df.observe(
                observation, F.count("*").alias("row_count"), *metric_exprs
            ).write.save(
                self.path,
                self.file_format,
                mode,
                list(self.partition_by),
                compression="snappy",
                **options,
            )
        observed = observation.get
        return WriteMetrics(observed.pop("row_count"), observed)


@dataclass(frozen=True)
class BatchTable:
    """A table written in numbered batches, each in its own ``batch_id=N`` partition.

    Rewriting a batch overwrites it, so retries and micro-batch replays are idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def whole(self) -> Table:
        """All batches as one table, with ``batch_id`` as its first partition column."""
        schema = struct(self.schema, batch_id=LONG)
        return Table(self.spark, self.path, schema, (BATCH_ID, *self.partition_by))

    def batch(self, batch_id: int) -> Table:
        batch_path = f"{self.path}/{BATCH_ID}={batch_id}"
        return Table(self.spark, batch_path, self.schema, self.partition_by)

    def read(self) -> DataFrame:
        return self.whole.read()

    def read_before(self, batch_id: int) -> DataFrame:
        """Read batches before ``batch_id``, excluding partial output from its failed attempts."""
        return self.read().filter(F.col(BATCH_ID) < batch_id)
