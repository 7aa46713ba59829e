"""Remove sales of superseded files from silver and gold so corrections aren't double-counted."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.money import total
from fizzlake.lake import Lake
from fizzlake.operators.joins import lookup_join, with_group_aggregates
from fizzlake.plans.medallion import MedallionRun
from fizzlake.schemas import DOUBLE, LONG, SALES_FEED, struct
from fizzlake.session import map_concurrently
from fizzlake.sources.journal import Journal
from fizzlake.sources.storage import materialize, temporary_stages
from fizzlake.sources.tables import BATCH_ID, BatchTable

_REMOVAL_SCHEMA = struct(file_id=LONG, removed_rows=LONG, removed_volume=DOUBLE)


class FileWithdrawal:
    """Delete superseded rows from :class:`MedallionRun` tables, rewriting only affected batches.

    Rewritten batches are staged as drafts next to the originals, committed with a journal entry,
    and only then swapped in. A run that fails before the commit changes nothing, and one that
    fails after it is completed by the next run. Remaining facts keep their ids and keys.
    """

    def __init__(self, lake: Lake):
        self._lake, self._sales = lake, MedallionRun(lake)
        self._tables = {"facts": self._sales.star.facts, "silver": self._sales.silver}
        self._journal = Journal(lake.spark, lake.path("progress/withdrawals"))
        self._removals = lake.batch_table("control/withdrawals", _REMOVAL_SCHEMA)

    def run(self, table_name: str = SALES_FEED) -> int:
        """Delete the rows of all superseded files and return the number of fact rows removed."""
        spark = self._lake.spark
        with self._lake.run_log.tracking(table_name, "gold") as run, temporary_stages(
            spark
        ):
            self._switch_to_drafts()
            versions = self.versions().filter(F.isnotnull("replaced_by"))
            replaced = materialize(versions.select("file_id"))
            build_id = uuid.uuid4().hex
            batches = {
                name: self._draft_without(table, replaced, build_id)
                for name, table in self._tables.items()
            }
            run.record_count = self._note_removals(replaced)
            self._journal.record(build_id=build_id, batches=batches)
            self._switch_to_drafts()
            self._sales.register()
        return run.record_count

    def versions(self) -> DataFrame:
        """Map each accepted file to its latest version in ``replaced_by`` (null if current)."""
        files = self._finished(self._sales.bronze.files).filter(F.isnull("reason"))
        latest = F.max(F.struct("landed_at", "file_id"))["file_id"]
        versions = with_group_aggregates(
            files, ["table_name", "object_key"], last_version=latest
        )
        return versions.select(
            "file_id", F.nullif("last_version", "file_id").alias("replaced_by")
        )

    def report(self) -> DataFrame:
        """Report the last run's removals and remaining silver and gold rows per accepted file."""
        metric_dfs = (
            self._removals.batch(self._journal.entry_count() - 1).read(),
            self._sales.silver.read()
            .groupBy("file_id")
            .agg(F.count("*").alias("silver_rows")),
            _aggregate_by_file(self._sales.star.facts.read(), "fact"),
        )
        files = self.versions()
        for metric_df in metric_dfs:
            files = files.join(metric_df, "file_id", "left").fillna(
                0, metric_df.columns
            )
        return files

    def _finished(self, table: BatchTable) -> DataFrame:
        return table.read_before(self._sales.batch_count())

    def _draft_without(
        self, table: BatchTable, replaced: DataFrame, build_id: str
    ) -> list[int]:
        def write_draft(batch_id: int) -> None:
            batch = table.batch(batch_id)
            batch.draft(build_id).overwrite(
                lookup_join(batch.read(), replaced, ["file_id"], "anti")
            )

        stale = lookup_join(self._finished(table), replaced, ["file_id"], "semi")
        batch_ids = stale.agg(F.collect_set(BATCH_ID)).first()[0]
        map_concurrently(self._lake.spark, write_draft, batch_ids)
        return batch_ids

    def _note_removals(self, replaced: DataFrame) -> int:
        stale = lookup_join(
            self._finished(self._sales.star.facts), replaced, ["file_id"], "semi"
        )
        removals = self._removals.batch(self._journal.entry_count())
        result = removals.overwrite(
            _aggregate_by_file(stale, "removed"), facts=F.sum("removed_rows")
        )
        return result.metrics["facts"] or 0

    def _switch_to_drafts(self) -> None:
        entry = self._journal.latest()
        for name, batch_ids in entry.get("batches", {}).items():
            for batch in map(self._tables[name].batch, batch_ids):
                batch.adopt(batch.draft(entry["build_id"]))


def _aggregate_by_file(facts: DataFrame, prefix: str) -> DataFrame:
    return facts.groupBy("file_id").agg(
        F.count("*").alias(f"{prefix}_rows"), total("volume").alias(f"{prefix}_volume")
    )
