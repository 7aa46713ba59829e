"""Incremental loading of the gold star schema with stable surrogate keys."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.gold.dimensions import DIMENSIONS, LABEL_DIMENSIONS, Dimension
from fizzlake.gold.star import FACT_SALES, FACT_TABLE, Star, assign_keys
from fizzlake.lake import Lake
from fizzlake.schemas import SALES_FEED
from fizzlake.session import map_concurrently
from fizzlake.sources.bookmark import Bookmark, Source
from fizzlake.sources.catalog import Catalog
from fizzlake.sources.journal import Journal
from fizzlake.sources.storage import temporary_stages
from fizzlake.sources.tables import BATCH_ID, BatchTable


class IncrementalStar:
    """Five batch tables, plus a journal of the last committed batch and the next available keys.

    Dimensions are written before facts, so readers never see an orphaned foreign key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fact_schema: StructType = FACT_SALES
    ):
        self._spark = spark
        self._journal = Journal(spark, f"{folder}/_batches")
        self.facts = BatchTable(spark, f"{folder}/{FACT_TABLE}", fact_schema)
        self.dimensions = {
            dimension: BatchTable(
                spark, f"{folder}/{dimension.table_name}", dimension.schema
            )
            for dimension in DIMENSIONS
        }

    def append(self, silver: DataFrame, batch_id: int) -> int:
        """Append a batch's new dimension members and facts; return the number of facts added.

        Committed batches are skipped. An incomplete batch is rewritten with the same keys.
        """
        state = self._journal.latest()
        if batch_id <= state.get(BATCH_ID, -1):
            return 0
        with temporary_stages(self._spark):
            next_keys = map_concurrently(
                self._spark,
                lambda dim: (
                    dim.key,
                    self._extend(dim, silver, batch_id, state.get(dim.key, 0)),
                ),
                DIMENSIONS,
            )
        start_id = state.get("sales_id", 0)
        write_result = self.facts.batch(batch_id).overwrite(
            assign_keys(silver, self._read_dimensions(), start_id),
            next_id=F.max("sales_id") + 1,
        )
        next_id = write_result.metrics["next_id"] or start_id
        self._journal.record(batch_id=batch_id, sales_id=next_id, **dict(next_keys))
        return write_result.row_count

    def register(self, catalog: Catalog) -> None:
        batch_count = self._journal.latest().get(BATCH_ID, -1) + 1
        for dimension, table in self.dimensions.items():
            catalog.register_batches(dimension.table_name, table, batch_count)
        catalog.register_batches(FACT_TABLE, self.facts, batch_count)

    def read(self) -> Star:
        return Star(self.facts.read(), self._read_dimensions())

    def _read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def _extend(
        self, dimension: Dimension, silver: DataFrame, batch_id: int, next_key: int
    ) -> int:
        table = self.dimensions[dimension]
        existing = table.read_before(batch_id).select(*dimension.natural_key)
        new_members = dimension.with_keys(
            dimension.members(silver).subtract(existing), next_key
        )
        batch = table.batch(batch_id)
        # Most batches have no new members, so skip the write to avoid empty files. Output from an
        # earlier attempt must still be overwritten, or its keys would be assigned twice.
        if not batch.exists() and new_members.isEmpty():
            return next_key
        return next_key + batch.overwrite(new_members).row_count


class IncrementalGold:
    """The gold job that loads only the silver rows processed since its last run."""

    def __init__(self, lake: Lake, table_name: str = SALES_FEED):
        self._lake, self._table_name = lake, table_name
        self.star = IncrementalStar(lake.spark, lake.path("gold/incremental"))
        self.bookmark = Bookmark(
            lake.spark, lake.path("progress/gold"), "processed_timestamp"
        )

    def run(self, silver: Source, as_of: datetime | None = None) -> int:
        """Load new rows (processed before ``as_of``, if set); return the number of facts added.

        Every run consumes a batch ID, even with no new data, so the ID identifies the run.
        """
        with self._lake.run_log.tracking(self._table_name, "gold") as run:
            increment = self.bookmark.take(silver, as_of)
            if increment.file_count:
                run.record_count = self.star.append(increment.rows, increment.batch_id)
            self.star.register(self._lake.catalog)
            self.bookmark.advance(increment)
        return run.record_count


def member_history(star: Star) -> DataFrame:
    """Report the load history of each label in an incremental star schema.

    Includes the run that added the label, its fact count in run 1 and its total fact count.
    """

    def get_dimension_history(dimension: Dimension) -> DataFrame:
        fact_counts = star.facts.groupBy(dimension.key).agg(
            F.count_if(F.col(BATCH_ID) == 0).alias("first_run_facts"),
            F.count("*").alias("fact_rows"),
        )
        return (
            star.dimensions[dimension]
            .join(fact_counts, dimension.key)
            .select(
                F.lit(dimension.name).alias("dim_name"),
                F.col(*dimension.natural_key).alias("label"),
                F.col(dimension.key).alias("member_key"),
                (F.col(BATCH_ID) + 1).cast("int").alias("first_run"),
                "first_run_facts",
                "fact_rows",
            )
        )

    return reduce(DataFrame.union, map(get_dimension_history, LABEL_DIMENSIONS))
