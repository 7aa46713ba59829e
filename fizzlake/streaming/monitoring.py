"""Streaming jobs that monitor the lake's landing events, run statuses and raw data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.control.status import JOB, STATUS_COLUMNS, latest_status
from fizzlake.functions.calendar import timestamp_literal, utc_day
from fizzlake.functions.parsing import parse_number
from fizzlake.lake import Lake
from fizzlake.landing.triggers import filter_landing_events
from fizzlake.operators.joins import exclude_existing_keys
from fizzlake.schemas import (
    BOOLEAN,
    DATE,
    LANDING_EVENTS_SCHEMA,
    LONG,
    SALES_BRONZE_SCHEMA,
    STATUS_UPDATES_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
    select_fields,
)
from fizzlake.session import cached
from fizzlake.streaming.job import StreamingAggregateTable, StreamingJob

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"
RUN_REQUESTS = struct(
    event_id=LONG,
    bucket_name=STRING,
    object_key=STRING,
    table_name=STRING,
    event_time=TIMESTAMP,
    received_at=TIMESTAMP,
)


class RunRequestStream(StreamingJob):
    """Stores one run request per landing event, deduplicating redelivered events.

    The stored requests are the only state. A redelivered event keeps its ``received_at``, so each
    batch is compared only with requests in its own time range and Parquet statistics skip the rest.
    """

    name = "stream_landing_triggers"
    arrival_schema = LANDING_EVENTS_SCHEMA

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.requests = lake.batch_table("control/run_requests", RUN_REQUESTS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_landing_events(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.distinct()
        with cached(events):
            received_micros = F.unix_micros("received_at")
            bounds = events.agg(F.min(received_micros), F.max(received_micros)).first()
            in_range = F.col("received_at").between(
                *(timestamp_literal(micros) for micros in bounds)
            )
            existing = self.requests.read_before(batch_id).filter(in_range)
            self.requests.batch(batch_id).overwrite(
                exclude_existing_keys(events, existing, ["event_id"])
            )

    def result(self) -> DataFrame:
        """Return total and late request counts per feed and UTC day."""
        is_late = F.col("received_at") > F.col("event_time") + F.expr(
            LATENESS_THRESHOLD
        )
        return (
            self.requests.read()
            .groupBy("table_name", utc_day("event_time").alias("event_day"))
            .agg(
                F.count("*").alias("trigger_count"),
                F.count_if(is_late).alias("late_count"),
            )
        )


class LatestRunStatus(StreamingAggregateTable):
    """Tracks the latest status per feed and layer; older updates never overwrite newer ones."""

    name = "stream_run_status"
    arrival_schema = STATUS_UPDATES_SCHEMA
    keys = JOB
    schema = STATUS_UPDATES_SCHEMA

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_status(stream_df)

    def result(self) -> DataFrame:
        return self.table.read().select(*JOB, "update_id", *STATUS_COLUMNS)


class DailyQuality(StreamingAggregateTable):
    """Tracks raw sales data quality metrics and the quality gate result per UTC load date."""

    name = "stream_quality_monitor"
    arrival_schema = select_fields(
        SALES_BRONZE_SCHEMA, "loaded_at", "sale_date", "brand_nm", "volume"
    )
    keys = ("load_day",)
    schema = struct(
        load_day=DATE,
        row_count=LONG,
        null_dates=LONG,
        null_brands=LONG,
        bad_volumes=LONG,
        negative_volumes=LONG,
        gate_passed=BOOLEAN,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        volume = F.col("volume")
        return (
            stream_df.withColumn("volume", parse_number(volume))
            .groupBy(utc_day("loaded_at").alias("load_day"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull("sale_date")).alias("null_dates"),
                F.count_if(F.isnull("brand_nm")).alias("null_brands"),
                F.count_if(volume.isNull()).alias("bad_volumes"),
                F.count_if(volume < 0).alias("negative_volumes"),
            )
            .withColumn("gate_passed", F.col("null_dates") + F.col("null_brands") == 0)
        )
