"""Job bookmarks that track processed rows for incremental loads from append-only tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.operators.joins import lookup_join
from fizzlake.schemas import LONG, STRING, struct
from fizzlake.sources.journal import Entry, Journal
from fizzlake.sources.tables import BATCH_ID, BatchTable, Table, create_empty_df

# For each file, a run processes the rows with an arrival time in ``[_since, _until)``.
_FILE_SCHEMA = struct(_file=STRING, _modified=LONG)
_CLAIM_SCHEMA = struct(_FILE_SCHEMA, _since=LONG, _until=LONG)
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Source:
    """An append-only source table. ``batches`` limits a batch table to its first N batches."""

    table: Table
    batches: int | None = None

    def files(self) -> DataFrame:
        """List the table's files without opening them."""
        spark = self.table.spark
        if not self.table.exists():
            return create_empty_df(spark, _FILE_SCHEMA)
        listing = spark.read.load(
            self.table.path, "binaryFile", recursiveFileLookup=True
        )
        files = listing.withColumns(_file_identity()).select(*_FILE_SCHEMA.names)
        if self.batches is not None:
            batch_id = F.regexp_extract("_file", rf".*/{BATCH_ID}=(\d+)/", 1).cast(
                "long"
            )
            files = files.filter(batch_id < self.batches)
        return files.coalesce(spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class Increment:
    """The input rows for one run, with the zero-based batch ID to use for its output."""

    batch_id: int
    rows: DataFrame
    file_count: int


class Bookmark:
    """A persistent record of which files in a table have been processed.

    Unlike a high-water mark, tracking files also picks up late-arriving data and the remainder of
    a partially visible delivery. A run claims its files first and commits the bookmark after
    writing its output. A retry before the commit gets the same rows and batch ID, so it overwrites
    the partial output. If there are no new files, no source files are opened.
    """

    def __init__(self, spark: SparkSession, path: str, arrival_column: str):
        self._arrived_at = arrival_column
        self._ledger = BatchTable(spark, f"{path}/files", _CLAIM_SCHEMA)
        self._claims = Journal(spark, f"{path}/claims")
        self._commits = Journal(spark, f"{path}/commits")

    def finished_runs(self) -> int:
        return self._commits.entry_count()

    def take(self, source: Source, as_of: datetime | None = None) -> Increment:
        """Return rows no committed run has processed, up to ``as_of`` (exclusive) if given."""
        batch_id = self.finished_runs()
        is_retry = self._claims.entry_count() > batch_id
        claim = (
            self._claims.latest() if is_retry else self._claim(source, as_of, batch_id)
        )
        if not claim["file_count"]:
            return Increment(
                batch_id, create_empty_df(source.table.spark, source.table.schema), 0
            )
        # The modification time filter is pushed down to the scan, which skips older files.
        source_df = source.table.read().withColumns(_file_identity())
        recent = source_df.filter(
            F.col("_modified").between(claim["first"], claim["last"])
        )
        arrival_time = F.coalesce(F.unix_micros(self._arrived_at), F.lit(_EARLIEST))
        df = (
            lookup_join(
                recent, self._ledger.batch(batch_id).read(), _FILE_SCHEMA.names, "inner"
            )
            .filter(
                (arrival_time >= F.col("_since")) & (arrival_time < F.col("_until"))
            )
            .drop(*_CLAIM_SCHEMA.names)
        )
        return Increment(batch_id, df, claim["file_count"])

    def advance(self, increment: Increment) -> None:
        self._commits.record(batch_id=increment.batch_id)

    def _claim(self, source: Source, as_of: datetime | None, batch_id: int) -> Entry:
        prior_claims = self._ledger.read_before(batch_id).groupBy(*_FILE_SCHEMA.names)
        cutoff = F.unix_micros(F.lit(as_of)) if as_of else F.lit(_LATEST)
        pending = (
            source.files()
            .join(
                prior_claims.agg(F.max("_until").alias("_since")),
                _FILE_SCHEMA.names,
                "left",
            )
            .withColumns(
                {"_since": F.coalesce("_since", F.lit(_EARLIEST)), "_until": cutoff}
            )
            .filter(F.col("_since") < F.col("_until"))
        )
        ledger_batch = self._ledger.batch(batch_id)
        result = ledger_batch.overwrite(
            pending, first=F.min("_modified"), last=F.max("_modified")
        )
        claim = {"file_count": result.row_count, **result.metrics}
        self._claims.record(**claim)
        return claim


def _file_identity() -> dict[str, Column]:
    modified_at = F.unix_micros("_metadata.file_modification_time")
    return {"_file": F.col("_metadata.file_path"), "_modified": modified_at}
