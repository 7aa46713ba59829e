"""Full rebuild from bronze to gold, checkpointed so that retries skip completed steps."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import silver_name
from fizzlake.functions.money import total
from fizzlake.gold.job import GoldLocations, StoredStar
from fizzlake.lake import Lake
from fizzlake.quality.quarantine import QUARANTINED_SALES_SCHEMA
from fizzlake.schemas import SALES_FEED
from fizzlake.silver.job import sales_silver, write_silver
from fizzlake.sources.catalog import catalog_name
from fizzlake.sources.journal import Journal
from fizzlake.sources.storage import temporary_stages
from fizzlake.sources.tables import Table

_log = logging.getLogger(__name__)


class Rebuild:
    """Rebuilds silver, dimensions and facts in order, checkpointing each completed step.

    Attempts with the same ``run_id`` share the checkpoint, even across processes. Readers see the
    previous gold tables until the new ones are complete.
    """

    def __init__(self, lake: Lake, run_id: str, table_name: str = SALES_FEED):
        self._lake, self._table_name = lake, table_name
        self._progress = Journal(
            lake.spark, lake.path(f"progress/rebuild/{catalog_name(run_id)}")
        )
        self.silver = sales_silver(lake)
        self.quarantine = lake.table(
            f"quarantine/{catalog_name(table_name)}", QUARANTINED_SALES_SCHEMA
        )
        self.star = StoredStar(lake.spark, GoldLocations.under(lake.path("gold")))
        self.draft = self.star.draft(catalog_name(run_id))

    def run(
        self, bronze_df: DataFrame, channels_df: DataFrame, retries: int = 1
    ) -> int:
        """Run the rebuild, retrying up to ``retries`` times, and return the fact row count."""
        for _ in range(retries):
            try:
                return self.attempt(bronze_df, channels_df)
            except Exception as error:
                _log.warning("Rebuild failed and will be resumed: %.200s", error)
        return self.attempt(bronze_df, channels_df)

    def attempt(self, bronze_df: DataFrame, channels_df: DataFrame) -> int:
        """Run the remaining steps and log this attempt as completed or failed."""
        run_tracker = self._lake.run_log.tracking(self._table_name, "gold")
        with run_tracker as run, temporary_stages(self._lake.spark):
            targets = (self.silver, self.quarantine)
            self._once("silver", lambda: write_silver(bronze_df, channels_df, *targets))
            silver_df = self.silver.read()
            self._once("dimensions", lambda: self.draft.write_dimensions(silver_df))
            run.record_count = self._once(
                "facts", lambda: self.draft.write_facts(silver_df)
            )
            self.star.adopt(self.draft)
            self._lake.catalog.register(silver_name(self._table_name), self.silver)
            self.star.register(self._lake.catalog)
        return run.record_count

    def table_totals(self) -> DataFrame:
        """Return each table's row count and, if it has a volume column, its total volume."""

        def summarize_table(name: str, table: Table) -> DataFrame:
            volume = total("volume") if "volume" in table.schema.names else F.lit(None)
            return table.read().select(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                volume.cast("double").alias("total_volume"),
            )

        tables = {"silver": self.silver, **self.star.tables}
        return reduce(DataFrame.union, map(summarize_table, tables, tables.values()))

    def _once(self, step: str, write: Callable[[], int]) -> int:
        completed_steps = self._progress.latest()
        if step not in completed_steps:
            completed_steps[step] = write()
            self._progress.record(**completed_steps)
        return completed_steps[step]
