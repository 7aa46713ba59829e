"""Incremental ingestion of landed sales files into the bronze table, exactly once per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.lake import Lake
from fizzlake.landing.parsing import field, is_accepted, is_file_row, is_sales_feed
from fizzlake.landing.zone import LandingZone, parse_stored_files
from fizzlake.schemas import (
    LONG,
    SALES_BRONZE_SCHEMA,
    SALES_COLUMNS,
    SALES_FEED,
    STRING,
    STRING_MAP,
    TIMESTAMP,
    struct,
)
from fizzlake.sources import storage
from fizzlake.sources.journal import Journal
from fizzlake.sources.tables import BATCH_ID, BatchTable, Table

_FILE = struct(file_id=LONG, table_name=STRING)
BRONZE_ROWS = struct(_FILE, SALES_BRONZE_SCHEMA, extra_columns=STRING_MAP)
_ARRIVAL_METADATA = struct(object_key=STRING, landed_at=TIMESTAMP, reason=STRING)
_ALL_PARTS = struct(
    BRONZE_ROWS, _ARRIVAL_METADATA, line_text=STRING, part=STRING, batch_id=LONG
)


class SalesBronze:
    """Three tables stored as sibling partitions, so one pass over the raw text writes them all.

    ``rows`` holds the accepted lines in the schema the silver job reads, with one load per file.
    Undeclared columns are stored by name in the ``extra_columns`` map, so schema drift in a feed
    never changes the table's schema. ``rejected_lines`` holds the remaining lines, and ``files``
    lists every processed file, with a reason if the entire file was rejected.
    """

    def __init__(self, lake: Lake, name: str = "sales"):
        self._lake = lake
        self.catalog_name = f"{name}_bronze"
        self._parts = Table(
            lake.spark,
            lake.path(f"bronze/{name}"),
            _ALL_PARTS,
            ("part", BATCH_ID),
            rebalance=False,
        )
        self._journal = Journal(lake.spark, lake.path(f"progress/{self.catalog_name}"))
        self.rows = self._part("rows", BRONZE_ROWS)
        self.rejected_lines = self._part(
            "rejects", struct(_FILE, reason=STRING, line_text=STRING)
        )
        self.files = self._part("files", struct(_FILE, _ARRIVAL_METADATA))

    def batch_count(self) -> int:
        """Return the number of committed batches. Batch IDs start at 0."""
        return self._journal.entry_count()

    def finished_rows(self) -> DataFrame:
        """Return committed rows for downstream reads, excluding any batch a retry will rewrite."""
        return self.rows.read_before(self.batch_count())

    def new_lines(self, zone: LandingZone, feed: str | None = None) -> DataFrame | None:
        """Parse the sales files not yet in a committed batch, or return None if there are none."""
        feed_filter = is_sales_feed() if feed is None else F.col("table_name") == feed
        batch_count = self.batch_count()
        if not batch_count:
            return zone.lines(feed_filter)
        landed = zone.files.filter(feed_filter)
        new_files = storage.materialize(
            landed.join(self.files.read_before(batch_count), "file_id", "anti")
        )
        return (
            None
            if new_files.isEmpty()
            else parse_stored_files(new_files, zone.split_bytes)
        )

    def append(self, lines: DataFrame) -> int:
        """Write the next batch, overwriting any uncommitted attempt; return the added row count."""
        first_row_id = self._journal.latest().get("next_row_id", 0)
        part = (
            F.when(is_file_row(), "files")
            .when(is_accepted(), "rows")
            .otherwise("rejects")
        )
        routed = lines.withColumns(
            {
                "part": part,
                BATCH_ID: F.lit(self.batch_count()),
                "row_id": F.monotonically_increasing_id() + first_row_id,
                "load_id": F.col("file_id"),
                "loaded_at": F.current_timestamp(),
                "fields": F.when(is_accepted(), F.col("fields")),
                "line_text": F.when(~is_accepted(), F.col("line")),
            }
        )
        values = {name: field(name) for name in SALES_COLUMNS}
        metrics = self._parts.replace_partitions(
            routed.withColumns({**values, "extra_columns": _extra_columns()}),
            accepted=F.count_if(F.col("part") == "rows"),
            next_row_id=F.max("row_id") + 1,
        ).metrics
        storage.make_folder(self._lake.spark, self.rows.path)
        self._journal.record(next_row_id=metrics["next_row_id"] or first_row_id)
        return metrics["accepted"]

    def register(self) -> None:
        self._lake.catalog.register_batches(
            self.catalog_name, self.rows, self.batch_count()
        )

    def _part(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self._lake.spark, f"{self._parts.path}/part={name}", schema)


def run_landing_to_bronze(
    lake: Lake, landing_path: str, feed: str | None = None
) -> int:
    """Ingest files that landed since the last run into bronze and return the added row count.

    Processes only the given sales ``feed``, or all sales feeds by default.
    """
    run_tracker = lake.run_log.tracking(feed or SALES_FEED, "bronze")
    with run_tracker as run, storage.temporary_stages(lake.spark):
        bronze = SalesBronze(lake)
        lines = bronze.new_lines(LandingZone(lake.spark, landing_path), feed)
        if lines is not None:
            run.record_count = bronze.append(lines)
        bronze.register()
    return run.record_count


def _extra_columns() -> Column:
    """Map undeclared columns to their non-empty values; null if the header is the declared one."""
    extras = F.map_filter(
        F.map_from_arrays("columns", "fields"),
        lambda name, value: ~name.isin(*SALES_COLUMNS) & (value != ""),
    )
    return F.when(F.col("columns") != F.lit(list(SALES_COLUMNS)), extras)
