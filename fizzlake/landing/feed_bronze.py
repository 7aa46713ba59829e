"""Per-feed bronze tables at the paths set in the control table. Each file is ingested once."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import layer_folder
from fizzlake.lake import Lake
from fizzlake.landing.feeds import RECORDS, with_record_columns
from fizzlake.landing.parsing import is_accepted, is_file_row
from fizzlake.operators.joins import lookup_join
from fizzlake.schemas import LONG, STRING, struct
from fizzlake.sources import storage
from fizzlake.sources.journal import Journal
from fizzlake.sources.tables import BATCH_ID, Table, create_empty_df, create_literal_df

_FILES = struct(file_id=LONG, table_name=STRING, reason=STRING)
_PARTS = struct(RECORDS, reason=STRING, line_text=STRING, part=STRING)


class FeedBronze:
    """Bronze storage for feed records, processed ``files`` and their ``rejected_lines``.

    A single job stages a batch for any number of feeds. The batch can be validated in staging and
    takes effect on commit. Its partitions are then moved to their target tables; if the move is
    interrupted, the next ``FeedBronze`` created on the lake completes it.
    """

    def __init__(self, lake: Lake, control: DataFrame):
        self._lake = lake
        items = control.select("table_name", "bronze_path").collect()
        self._folders = {
            item.table_name: layer_folder(item, "bronze") for item in items
        }
        self._journal = Journal(lake.spark, lake.path("progress/feed_bronze"))
        self.files = lake.batch_table("bronze/feed_files", _FILES)
        self.rejected_lines = lake.batch_table(
            "quarantine/feed_lines", struct(_FILES, line_text=STRING)
        )
        self._move_committed_parts()

    def records(self, table_name: str) -> DataFrame:
        df = self._lake.batch_table(self._folders[table_name], RECORDS).read()
        return df.filter(F.col("table_name") == table_name).drop(BATCH_ID)

    def records_of_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the records added by the given batches, across all feeds."""
        entries = (self._journal.entry(batch_id + 1) for batch_id in batch_ids)
        paths = [path for entry in entries for path in entry["feeds"].values()]
        if not paths:
            return create_empty_df(self._lake.spark, RECORDS)
        return self._lake.spark.read.schema(RECORDS).parquet(*paths)

    def stage(self, lines: DataFrame) -> Table:
        """Write the lines of configured feeds to a staging table that is not visible to readers."""
        partition_ids = self._folder_numbers()
        feed_parts = (
            (feed, partition_ids[folder]) for feed, folder in self._folders.items()
        )
        feeds = create_literal_df(
            self._lake.spark, feed_parts, struct(table_name=STRING, own=STRING)
        )
        audit_part = F.when(is_file_row(), "files").when(~is_accepted(), "rejects")
        parts = F.array_compact(
            F.array(F.when(is_accepted(), F.col("own")), audit_part)
        )
        routed = with_record_columns(
            lookup_join(lines, feeds, ["table_name"], "inner")
        ).select(
            *RECORDS.names,
            "reason",
            F.when(~is_accepted(), F.col("line")).alias("line_text"),
            F.explode(parts).alias("part"),
        )
        batch = self._lake.table("bronze/feed_batch", _PARTS, ("part",)).draft()
        replace(batch, rebalance=False).overwrite(routed)
        return batch

    @staticmethod
    def staged_records(batch: Table) -> DataFrame:
        return (
            batch.read()
            .filter(~F.col("part").isin("files", "rejects"))
            .select(*RECORDS.names)
        )

    def commit(self, batch: Table) -> None:
        batch_id = self._journal.entry_count()
        staged_paths = storage.list_matches(self._lake.spark, f"{batch.path}/part=*")
        staged_parts = {path.rpartition("=")[2] for path in staged_paths}
        feed_paths = {
            part: self._lake.batch_table(folder, RECORDS).batch(batch_id).path
            for folder, part in self._folder_numbers().items()
            if part in staged_parts
        }
        audit_tables = {"files": self.files, "rejects": self.rejected_lines}
        audit_paths = {
            part: table.batch(batch_id).path for part, table in audit_tables.items()
        }
        self._journal.record(staged=batch.path, feeds=feed_paths, lists=audit_paths)
        self._move_committed_parts()

    def _folder_numbers(self) -> dict[str, str]:
        return {
            folder: str(i)
            for i, folder in enumerate(sorted(set(self._folders.values())))
        }

    def _move_committed_parts(self) -> None:
        entry = self._journal.latest()
        for part, target_path in (
            entry.get("feeds", {}) | entry.get("lists", {})
        ).items():
            if storage.exists(
                self._lake.spark, staged_path := f"{entry['staged']}/part={part}"
            ):
                storage.publish(self._lake.spark, staged_path, target_path)
