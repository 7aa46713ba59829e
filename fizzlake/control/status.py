"""Derive each feed's current status and outage history from status updates.

Updates may be duplicated or arrive out of order, so runs are ordered by event time and update id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import utc_text
from fizzlake.lake import Lake
from fizzlake.operators.numbering import add_exclusive_prefix_sum
from fizzlake.schemas import BOOLEAN, CONTROL_ITEMS_SCHEMA, struct
from fizzlake.sources.run_log import COMPLETED, FAILED
from fizzlake.sources.versions import VersionedTable

JOB = ("table_name", "layer")
RUN_ORDER = ("last_processed", "update_id")
STATUS_COLUMNS = (
    "processing_status",
    "last_processed",
    "record_count",
    "error_message",
)


def latest_status(updates: DataFrame) -> DataFrame:
    """Return the latest update per feed and layer, unchanged. Supports streaming DataFrames."""
    latest = _latest_run_values("processing_status", "record_count", "error_message")
    columns = (f"latest.{name}" for name in ("update_id", *STATUS_COLUMNS))
    return updates.groupBy(*JOB).agg(latest.alias("latest")).select(*JOB, *columns)


def apply_updates(control: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each feed's latest status into ``control``, adding unknown feeds flagged ``is_new``.

    A successful run doesn't clear ``error_message``, which retains the feed's most recent error.
    """
    last_error = _latest_run_values("error_message", among=F.col("error_message") != "")
    latest_updates = updates.groupBy("table_name").agg(
        _latest_run_values("processing_status", "record_count").alias("latest"),
        last_error["error_message"].alias("last_error"),
    )
    new_values = {
        "processing_status": F.col("latest.processing_status"),
        "last_processed": utc_text(F.col("latest.last_processed")),
        "record_count": F.col("latest.record_count"),
        "error_message": F.col("last_error"),
    }
    return (
        control.withColumn("is_new", F.lit(False))
        .join(latest_updates, "table_name", "full")
        .withColumns(
            {name: F.coalesce(value, name) for name, value in new_values.items()}
        )
        .fillna(True, "is_new")
        .drop("latest", "last_error")
    )


def control_copy(lake: Lake) -> VersionedTable:
    """Return the lake's versioned copy of the control table."""
    return lake.versioned_table(
        "control/items", struct(CONTROL_ITEMS_SCHEMA, is_new=BOOLEAN)
    )


def upsert_status(lake: Lake, control: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates and replace the lake's control table, even if ``control`` was read from it."""
    control_table = control_copy(lake)
    control_table.replace(apply_updates(control, updates))
    return control_table.read()


def summarize_runs(updates: DataFrame) -> DataFrame:
    """Summarize runs, failures, rows written, last success and top error per feed and layer."""
    is_failed = _has_status(FAILED)
    is_completed = _has_status(COMPLETED)
    error = F.when(is_failed & (F.col("error_message") != ""), F.col("error_message"))
    stats_by_error = (
        updates.distinct()
        .groupBy(*JOB, error.alias("error"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_failed).alias("failures"),
            F.sum(F.when(is_completed, F.col("record_count")).otherwise(0)).alias(
                "records"
            ),
            F.max(F.when(is_completed, F.col("last_processed"))).alias("success_at"),
        )
    )
    most_frequent_error = F.min(
        F.when(F.isnotnull("error"), F.struct(-F.col("runs"), "error"))
    )
    return stats_by_error.groupBy(*JOB).agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        (F.sum("failures") / F.sum("runs")).alias("failure_rate"),
        F.sum("records").alias("records_written"),
        F.max("success_at").alias("last_success_at"),
        most_frequent_error["error"].alias("usual_error"),
    )


def failure_streaks(updates: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per feed and layer, with each streak's recovery time.

    Uses gaps-and-islands grouping: a streak's failures and its recovery run share the same count
    of preceding non-failed runs. That count is a distributed prefix sum, so a skewed feed is not
    forced into a single task.
    """
    is_failed = F.col("failed")
    runs = updates.select(
        *JOB, *RUN_ORDER, _has_status(FAILED).alias("failed")
    ).distinct()
    first_failure = F.min(F.when(is_failed, F.struct(*RUN_ORDER)))
    return (
        add_exclusive_prefix_sum(
            runs, [*JOB, *RUN_ORDER], (~is_failed).cast("long"), "good_runs_before"
        )
        .groupBy(*JOB, "good_runs_before")
        .agg(
            first_failure["update_id"].alias("first_update_id"),
            first_failure["last_processed"].alias("started_at"),
            F.count_if(is_failed).alias("failed_runs"),
            F.max(F.when(~is_failed, F.col("last_processed"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") >= min_length)
        .select("first_update_id", *JOB, "started_at", "failed_runs", "recovered_at")
    )


def _has_status(status: str) -> Column:
    return F.col("processing_status").eqNullSafe(status)


def _latest_run_values(*columns: str, among: Column | None = None) -> Column:
    run = F.struct(*RUN_ORDER, *columns)
    return F.max(run if among is None else F.when(among, run))
