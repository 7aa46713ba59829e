"""Process sales files from landing to gold, with a quality gate after each layer.

Each file is tracked as a separate run that stops at its first failure, but all files in a batch
go through each step together as one Spark job.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import NO_CONFIGURATION, flag_configured
from fizzlake.functions.conditions import any_of, first_true_condition_name
from fizzlake.functions.money import total
from fizzlake.gold.incremental import IncrementalStar
from fizzlake.gold.star import FACT_SALES, NATURAL_KEYS
from fizzlake.lake import Lake
from fizzlake.landing.bronze import BRONZE_ROWS, SalesBronze
from fizzlake.landing.parsing import is_file_row
from fizzlake.landing.zone import LandingZone
from fizzlake.operators.copies import collapse_copies
from fizzlake.operators.joins import lookup_join
from fizzlake.operators.sizes import fits_broadcast
from fizzlake.quality import rules
from fizzlake.quality.gates import QUALITY_FAILURE, store_results
from fizzlake.quality.quarantine import find_invalid_sales
from fizzlake.schemas import (
    DOUBLE,
    LAYERS,
    LONG,
    MONTH_PARTITIONS,
    SALES_COLUMNS,
    STRING,
    struct,
)
from fizzlake.session import run_concurrently
from fizzlake.silver.cleaning import to_silver
from fizzlake.silver.job import CLEANED_SALE_SCHEMA
from fizzlake.silver.lineage import stamp_sales
from fizzlake.sources.journal import Journal
from fizzlake.sources.run_log import COMPLETED, FAILED
from fizzlake.sources.storage import ensure_small_splits, materialize, temporary_stages

JOB_NAME = "medallion_run"
SILVER_TABLE = "landed_sales_silver"
FILE_RUN_SCHEMA = struct(
    file_id=LONG,
    status=STRING,
    stopped_at=STRING,
    bronze_rows=LONG,
    silver_rows=LONG,
    published_rows=LONG,
    published_volume=DOUBLE,
    table_name=STRING,
    message=STRING,
)

# Missing natural keys are detected before surrogate keys are assigned, so a file that fails the
# gold check adds no dimension members either.
KEY_RULES = rules.RuleSet("gold", "keys", rules.complete(*NATURAL_KEYS, "volume"))

_NOT_CONFIGURED = "not_configured"


class MedallionRun:
    """Processes each landed file once. An interrupted batch is completed by the next run."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._finished = Journal(lake.spark, lake.path("progress/medallion"))
        self.bronze = SalesBronze(lake, "landed_sales")
        self.silver = lake.batch_table(
            "silver/landed_sales",
            struct(CLEANED_SALE_SCHEMA, file_id=LONG),
            MONTH_PARTITIONS,
        )
        self.quarantine = lake.batch_table(
            "quarantine/landed_sales", struct(BRONZE_ROWS, reasons=STRING)
        )
        self.star = IncrementalStar(
            lake.spark, lake.path("gold/landed"), struct(FACT_SALES, file_id=LONG)
        )
        self.file_runs = lake.batch_table("control/file_runs", FILE_RUN_SCHEMA)

    def run(
        self, landing_path: str, control_df: DataFrame, channels_df: DataFrame
    ) -> DataFrame:
        """Process new files in the landing zone and return the outcomes of all files to date."""
        with temporary_stages(self._lake.spark):
            lines_df = self.bronze.new_lines(
                LandingZone(self._lake.spark, landing_path)
            )
            if lines_df is not None:
                self.bronze.append(_reject_unconfigured_feeds(lines_df, control_df))
            self._finish_batches(self._promote, channels_df)
        return self.file_runs.read()

    def load_unchecked(self, lines_df: DataFrame, channels_df: DataFrame) -> None:
        """Backfill a new lake from parsed historical files, skipping the quality gates."""
        if self.batch_count():
            raise FileExistsError("Only a lake without runs can be loaded unchecked")
        if not self.bronze.batch_count():
            self.bronze.append(lines_df)
        self._finish_batches(self._promote_unchecked, channels_df)

    def batch_count(self) -> int:
        """Return the number of batches that have completed all layers."""
        return self._finished.entry_count()

    def register(self) -> None:
        self.bronze.register()
        self._lake.catalog.register_batches(
            SILVER_TABLE, self.silver, self.batch_count()
        )
        self.star.register(self._lake.catalog)

    def _finish_batches(self, promote: Callable, channels_df: DataFrame) -> None:
        for batch_id in range(self.batch_count(), self.bronze.batch_count()):
            promote(batch_id, channels_df)
            self._finished.record(batch_id=batch_id)
        self.register()

    def _promote_unchecked(self, batch_id: int, channels_df: DataFrame) -> None:
        bronze_df = self.bronze.rows.batch(batch_id).read()
        self.star.append(self._write_silver(bronze_df, channels_df, batch_id), batch_id)

    def _promote(self, batch_id: int, channels_df: DataFrame) -> None:
        bronze_df = self.bronze.rows.batch(batch_id).read()
        violates_bronze_rules = rules.BRONZE_RULES.is_broken(bronze_df.schema)
        bronze_gate = _FileQualityGate(
            bronze_df, "bronze_rows", bronze=violates_bronze_rules
        )
        silver_df = self._write_silver(
            bronze_gate.admit(bronze_df), channels_df, batch_id
        )

        publish_gate = _FileQualityGate(
            silver_df,
            "silver_rows",
            silver=rules.SILVER_RULES.is_broken(silver_df.schema),
            gold=KEY_RULES.is_broken(silver_df.schema),
        )
        sales_df = publish_gate.admit(
            silver_df.select("file_id", *NATURAL_KEYS, "volume")
        )
        # Each star schema table rereads this input, so materialize to avoid repeating a shuffle.
        if not fits_broadcast(publish_gate.failed):
            sales_df = materialize(sales_df)
        results_df = rules.evaluate(bronze_df, rules.BRONZE_RULES).union(
            rules.evaluate(silver_df, rules.SILVER_RULES, KEY_RULES)
        )
        run_concurrently(
            self._lake.spark,
            lambda: self.star.append(sales_df, batch_id),
            lambda: store_results(self._lake, JOB_NAME, results_df),
        )
        self._record_outcomes(batch_id, bronze_gate.verdicts, publish_gate.verdicts)

    def _write_silver(
        self, bronze_df: DataFrame, channels_df: DataFrame, batch_id: int
    ) -> DataFrame:
        deduplicated_df = collapse_copies(
            ensure_small_splits(bronze_df), ["file_id", *SALES_COLUMNS]
        )
        cleaned_df = stamp_sales(to_silver(deduplicated_df, channels_df), JOB_NAME)
        run_concurrently(
            self._lake.spark,
            lambda: self.silver.batch(batch_id).overwrite(cleaned_df),
            lambda: self.quarantine.batch(batch_id).overwrite(
                find_invalid_sales(bronze_df)
            ),
        )
        return self.silver.batch(batch_id).read()

    def _record_outcomes(self, batch_id: int, *gate_results: DataFrame) -> None:
        published_df = (
            self.star.facts.batch(batch_id)
            .read()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("published_rows"),
                total("volume").alias("published_volume"),
            )
        )
        files_df = self.bronze.files.batch(batch_id).read()
        for metrics_df in (*gate_results, published_df):
            files_df = files_df.join(metrics_df, "file_id", "left")
        failure_conditions = {
            "config": F.col("reason") == _NOT_CONFIGURED,
            "landing": F.isnotnull("reason"),
            **{layer: F.col(f"{layer}_failed") for layer in LAYERS},
        }
        has_failed = F.isnotnull("stopped_at")
        message = (
            F.when(failure_conditions["config"], NO_CONFIGURATION)
            .when(
                failure_conditions["landing"],
                F.concat(F.lit("File rejected: "), "reason"),
            )
            .when(has_failed, QUALITY_FAILURE)
        )
        outcomes_table = self.file_runs.batch(batch_id)
        outcomes_table.overwrite(
            files_df.fillna(0)
            .withColumn("stopped_at", first_true_condition_name(failure_conditions))
            .withColumn("status", F.when(has_failed, FAILED).otherwise(COMPLETED))
            .withColumn("message", message)
        )
        statuses_df = _to_status_updates(outcomes_table.read())
        self._lake.run_log.record_all(statuses_df, "file_id", f"{JOB_NAME}-{batch_id}")


class _FileQualityGate:
    """File-level quality gate that rejects a file if any of its rows violates a layer's rules.

    ``verdicts`` holds each file's row count in ``count_col`` and a ``LAYER_failed`` flag per layer.
    """

    def __init__(self, df: DataFrame, count_col: str, **violations: Column):
        flags = {
            f"{layer}_failed": F.bool_or(violation)
            for layer, violation in violations.items()
        }
        self.verdicts = materialize(
            df.groupBy("file_id").agg(
                F.count("*").alias(count_col),
                *(flag.alias(name) for name, flag in flags.items()),
            )
        )
        self.failed = self.verdicts.filter(any_of(map(F.col, flags))).select("file_id")

    def admit(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.failed, ["file_id"], "anti")


def _reject_unconfigured_feeds(lines_df: DataFrame, control_df: DataFrame) -> DataFrame:
    """Reject entire files from feeds that have no control item."""
    is_configured = F.col("is_configured")
    filtered_df = flag_configured(lines_df, control_df).filter(
        is_configured | is_file_row()
    )
    return filtered_df.withColumn(
        "reason", F.when(is_configured, F.col("reason")).otherwise(_NOT_CONFIGURED)
    )


def _to_status_updates(outcomes_df: DataFrame) -> DataFrame:
    last_stage = F.coalesce("stopped_at", F.lit("gold"))
    return outcomes_df.select(
        "file_id",
        "table_name",
        F.when(last_stage.isin("silver", "gold"), last_stage)
        .otherwise("bronze")
        .alias("layer"),
        F.col("status").alias("processing_status"),
        F.col("published_rows").alias("record_count"),
        F.col("message").alias("error_message"),
    )
