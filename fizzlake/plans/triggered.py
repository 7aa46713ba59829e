"""Process stored run requests by ingesting each requested file version into its feed's bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.control.config import NO_CONFIGURATION, flag_configured
from fizzlake.functions.conditions import first_true_condition_name
from fizzlake.lake import Lake
from fizzlake.landing.feed_bronze import FeedBronze
from fizzlake.landing.parsing import parse_files
from fizzlake.operators.joins import lookup_join
from fizzlake.operators.numbering import add_exclusive_prefix_sum
from fizzlake.quality.gates import QUALITY_FAILURE
from fizzlake.schemas import LONG, STRING, struct
from fizzlake.sources.journal import Journal
from fizzlake.sources.run_log import COMPLETED, FAILED
from fizzlake.sources.storage import materialize, temporary_stages
from fizzlake.sources.tables import BATCH_ID

FILE_NOT_FOUND = "File not found"
REQUEST_OUTCOME_SCHEMA = struct(
    event_id=LONG,
    table_name=STRING,
    file_id=LONG,
    status=STRING,
    message=STRING,
    record_count=LONG,
)

_OBJECT_KEY_COLUMNS = ["table_name", "object_key"]


class TriggeredIngest:
    """Records one outcome per request and ingests each file once, even if requested repeatedly.

    Pending requests are processed as one batch. A failed request is recorded as an outcome row and
    doesn't block the others.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._finished = Journal(lake.spark, lake.path("progress/triggered_ingest"))
        self._outcomes = lake.batch_table(
            "control/request_outcomes", REQUEST_OUTCOME_SCHEMA
        )

    def outcomes(self) -> DataFrame:
        return self._outcomes.read_before(self._finished.entry_count()).drop(BATCH_ID)

    def run(
        self, requests_df: DataFrame, archive_df: DataFrame, control_df: DataFrame
    ) -> int:
        """Process the requests that have no outcome yet and return the number processed."""
        with temporary_stages(self._lake.spark):
            pending_df = materialize(
                requests_df.join(self.outcomes(), "event_id", "anti")
            )
            if pending_df.isEmpty():
                return 0
            flagged_df = flag_configured(
                with_requested_file(pending_df, archive_df), control_df
            )
            configured_file_id = F.when(F.col("is_configured"), F.col("file_id"))
            resolved_df = materialize(
                flagged_df.withColumn("file_id", configured_file_id)
            )
            loaded_df = self._load(
                resolved_df.select("file_id").distinct(), archive_df, control_df
            )
            batch = self._outcomes.batch(self._finished.entry_count())
            processed_count = batch.overwrite(
                _with_request_outcome(lookup_join(resolved_df, loaded_df, ["file_id"]))
            ).row_count
            self._finished.record(requests=processed_count)
            return processed_count

    def _load(
        self, file_ids_df: DataFrame, archive_df: DataFrame, control_df: DataFrame
    ) -> DataFrame:
        """Load new files and return each requested file's rejection ``reason`` and record count."""
        bronze = FeedBronze(self._lake, control_df)
        new_file_ids_df = materialize(
            file_ids_df.join(bronze.files.read(), "file_id", "anti")
        )
        lines_df = parse_files(
            lookup_join(archive_df, new_file_ids_df, ["file_id"], "semi"), by_feed=True
        )
        bronze.commit(bronze.stage(lines_df))

        files_df = bronze.files.read().join(file_ids_df, "file_id", "semi")
        batch_ids = files_df.agg(F.collect_set(BATCH_ID)).first()[0]
        records_df = bronze.records_of_batches(batch_ids).filter("NOT is_header")
        counts_df = records_df.groupBy("file_id").count()
        return materialize(
            files_df.select("file_id", "reason").join(counts_df, "file_id", "left")
        )


def with_requested_file(requests_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Resolve each request's ``file_id`` to the latest version of its object as of the event time.

    This as-of join sorts requests and versions into one timeline, where each request follows its
    version. The cost of a frequently overwritten object therefore scales with its row count,
    whereas a range join would pair every request with every version.
    """
    versions_df = archive_df.select(
        *_OBJECT_KEY_COLUMNS, F.col("landed_at").alias("event_time"), "file_id"
    )
    request_events_df = requests_df.select(
        "event_id", *_OBJECT_KEY_COLUMNS, "event_time"
    )
    is_version = F.isnotnull("file_id")
    timeline_df = add_exclusive_prefix_sum(
        versions_df.unionByName(request_events_df, allowMissingColumns=True),
        [
            *_OBJECT_KEY_COLUMNS,
            F.asc_nulls_last("event_time"),
            F.asc_nulls_last("file_id"),
        ],
        is_version.cast("long"),
        "version_no",
    )
    version_no = (F.col("version_no") + 1).alias("version_no")
    numbered_df = timeline_df.filter(is_version).select(
        *_OBJECT_KEY_COLUMNS, version_no, "file_id"
    )
    resolved_df = lookup_join(
        timeline_df.filter(~is_version).drop("file_id"),
        numbered_df,
        [*_OBJECT_KEY_COLUMNS, "version_no"],
    )
    return resolved_df.select("event_id", "table_name", "file_id")


def _with_request_outcome(requests_df: DataFrame) -> DataFrame:
    message = first_true_condition_name(
        {
            NO_CONFIGURATION: ~F.col("is_configured"),
            FILE_NOT_FOUND: F.isnull("file_id"),
            QUALITY_FAILURE: F.isnotnull("reason"),
        }
    )
    status = F.when(message.isNull(), COMPLETED).otherwise(FAILED)
    outcome_cols = {
        "status": status,
        "message": message,
        "record_count": F.zeroifnull("count"),
    }
    return requests_df.withColumns(outcome_cols)
