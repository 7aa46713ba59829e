"""Bronze-to-silver sales job, run as a full rebuild or incrementally with a bookmark."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import silver_name
from fizzlake.functions.money import total
from fizzlake.lake import Lake
from fizzlake.quality.quarantine import QUARANTINED_SALES_SCHEMA, find_invalid_sales
from fizzlake.schemas import (
    LINEAGE_SCHEMA,
    LONG,
    MONTH_PARTITIONS,
    SALE_SCHEMA,
    SALES_BRONZE_SCHEMA,
    SALES_FEED,
    STRING,
    struct,
)
from fizzlake.session import run_concurrently
from fizzlake.silver.cleaning import clean_sales
from fizzlake.silver.lineage import stamp_sales
from fizzlake.sources.bookmark import Bookmark, Source
from fizzlake.sources.catalog import catalog_name
from fizzlake.sources.storage import temporary_stages
from fizzlake.sources.tables import Table

JOB_NAME = "bronze_to_silver"

# Keep the channel in silver so lookup changes can be applied without rereading bronze.
CLEANED_SALE_SCHEMA = struct(
    SALE_SCHEMA, struct(trade_chnl_desc=STRING), LINEAGE_SCHEMA
)
SILVER_OUTPUT_SCHEMA = struct(struct(row_id=LONG), CLEANED_SALE_SCHEMA)


def sales_silver(lake: Lake) -> Table:
    """Return the lake's main silver sales table."""
    return lake.table("silver/sales", SILVER_OUTPUT_SCHEMA, MONTH_PARTITIONS)


def register_sales_silver(lake: Lake, table_name: str = SALES_FEED) -> str:
    """Register the main silver table in the (possibly empty) catalog and return its name."""
    silver = sales_silver(lake)
    if not silver.exists():
        raise FileNotFoundError(f"Silver has not been built yet: {silver.path}")
    lake.catalog.register(silver_name(table_name), silver)
    return silver_name(table_name)


@contextmanager
def changing_silver(lake: Lake, table_name: str = SALES_FEED) -> Iterator[Table]:
    """Yield the main silver table to modify in a logged run, then refresh its catalog entry."""
    silver = sales_silver(lake)
    with lake.run_log.tracking(table_name, "silver") as run:
        yield silver
        run.record_count = silver.read().count()
        register_sales_silver(lake, table_name)


def write_silver(
    bronze: DataFrame, channels: DataFrame, silver: Table, quarantine: Table
) -> int:
    """Overwrite silver with the cleaned rows and the quarantine table with the rejected rows."""
    with temporary_stages(bronze.sparkSession):
        write_result, _ = run_concurrently(
            bronze.sparkSession,
            lambda: silver.rebuild(
                stamp_sales(clean_sales(bronze, channels), JOB_NAME)
            ),
            lambda: quarantine.rebuild(find_invalid_sales(bronze)),
        )
    return write_result.row_count


def run_bronze_to_silver(
    lake: Lake, table_name: str, bronze_path: str, silver_path: str, channels: DataFrame
) -> Table:
    """Rebuild a feed's silver table, register it as ``FEED_silver`` and log the run."""
    silver = Table(lake.spark, silver_path, SILVER_OUTPUT_SCHEMA, MONTH_PARTITIONS)
    quarantine = lake.table(
        f"quarantine/{catalog_name(table_name)}", QUARANTINED_SALES_SCHEMA
    )
    with lake.run_log.tracking(table_name, "silver") as run:
        bronze = lake.spark.read.schema(SALES_BRONZE_SCHEMA).parquet(bronze_path)
        run.record_count = write_silver(bronze, channels, silver, quarantine)
        lake.catalog.register(silver_name(table_name), silver)
    return silver


class LoadCounts(NamedTuple):
    loads_read: int = 0
    rows_read: int = 0
    rows_written: int = 0


class IncrementalSilver:
    """Incremental loader that appends new bronze data to silver on each run.

    Deduplication applies only within a run, so a sale resent in a later run is written again.
    """

    def __init__(self, lake: Lake, table_name: str = SALES_FEED):
        self._lake, self._table_name = lake, table_name
        folder = f"{catalog_name(table_name)}_increments"
        self.silver = lake.batch_table(
            f"silver/{folder}", SILVER_OUTPUT_SCHEMA, MONTH_PARTITIONS
        )
        self.quarantine = lake.batch_table(
            f"quarantine/{folder}", QUARANTINED_SALES_SCHEMA
        )
        bookmark_path = lake.path(f"progress/{folder}")
        self.bookmark = Bookmark(lake.spark, bookmark_path, "loaded_at")

    def run(
        self, bronze: Source, channels: DataFrame, as_of: datetime | None = None
    ) -> LoadCounts:
        """Load new bronze rows. If ``as_of`` is set, defer rows loaded since to a later run."""
        counts = LoadCounts()
        with self._lake.run_log.tracking(self._table_name, "silver") as run:
            increment = self.bookmark.take(bronze, as_of)
            batch_df = increment.rows
            batch_id = increment.batch_id
            if increment.file_count:
                targets = (self.silver.batch(batch_id), self.quarantine.batch(batch_id))
                run.record_count = write_silver(batch_df, channels, *targets)
                read_counts = batch_df.agg(
                    F.count_distinct("load_id"), F.count("*")
                ).first()
                counts = LoadCounts(*read_counts, run.record_count)
            self.bookmark.advance(increment)
            name = silver_name(self._table_name)
            self._lake.catalog.register_batches(name, self.silver, batch_id + 1)
        return counts

    def finished(self) -> Source:
        """Return the committed batches for downstream reads, excluding any a retry will rewrite."""
        return Source(self.silver.whole, self.bookmark.finished_runs())

    def table_totals(self) -> tuple[int, float]:
        """Return the row count and total volume of the committed silver batches."""
        committed = self.silver.read_before(self.bookmark.finished_runs())
        return tuple(committed.agg(F.count("*"), total("volume")).first())
