"""Run requests from object store events, and checks that every landed file triggers a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fizzlake.control.config import flag_configured
from fizzlake.functions.conditions import all_not_null
from fizzlake.functions.parsing import parse_instant
from fizzlake.operators.columns import add_pushdown_barrier
from fizzlake.operators.joins import lookup_join, with_size_stats
from fizzlake.operators.sizes import repartition_if_small
from fizzlake.schemas import STRING, struct
from fizzlake.sources.run_log import COMPLETED

# An event triggers a run if it matches this source, one of these event names and this bucket.
EVENT_SOURCE = "object.store"
OBJECT_CREATED_EVENTS = ("PutObject", "CompleteMultipartUpload")
LANDING_BUCKET = "lake-landing"

EVENT = struct(
    source=STRING,
    time=STRING,
    detail=struct(
        eventName=STRING, requestParameters=struct(bucketName=STRING, key=STRING)
    ),
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_landing_events(events: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Return the bucket's object-created events, including redeliveries. Supports streaming."""
    # from_json returns partial results on error and ignores trailing text. To detect malformed
    # JSON, parse the payload as the first element of an array, followed by a sentinel. The sentinel
    # is the payload's own hash, which the payload cannot contain.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"seal":'), sentinel, F.lit("}]")
    )
    parsed = F.from_json(
        wrapped_json, ArrayType(struct(EVENT, seal=STRING)), _STRICT_JSON
    )
    event = F.get("parsed", 0)
    request_params = event["detail"]["requestParameters"]
    key = request_params["key"]
    return (
        add_pushdown_barrier(events.withColumn("parsed", parsed), "parsed")
        .filter(
            (F.get("parsed", 1)["seal"] == sentinel)
            & (event["source"] == EVENT_SOURCE)
            & event["detail"]["eventName"].isin(*OBJECT_CREATED_EVENTS)
            & (request_params["bucketName"] == bucket)
        )
        .select(
            "event_id",
            request_params["bucketName"].alias("bucket_name"),
            key.alias("object_key"),
            F.when(key.contains("/"), F.substring_index(key, "/", 1)).alias(
                "table_name"
            ),
            parse_instant(event["time"]).alias("event_time"),
            "received_at",
        )
    )


def run_requests(events: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Return one run request per matching event, deduplicating redeliveries."""
    deliveries = filter_landing_events(repartition_if_small(events, "event_id"), bucket)
    return deliveries.drop("received_at").distinct()


def audit_triggers(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare file and trigger counts per object key to find missed or extra runs."""
    file_counts = files.groupBy("object_key").agg(F.count("*").alias("file_count"))
    trigger_counts = requests.groupBy("object_key").agg(
        F.count("*").alias("trigger_count"),
        F.min("event_time").alias("first_trigger_at"),
    )
    count_diff = F.col("trigger_count") - F.col("file_count")
    outcome = (
        F.when(count_diff < 0, "missed").when(count_diff > 0, "extra").otherwise("ok")
    )
    joined = file_counts.join(trigger_counts, "object_key", "left").fillna(
        0, "trigger_count"
    )
    return joined.withColumn("outcome", outcome)


def backlog(requests: DataFrame, updates: DataFrame, control: DataFrame) -> DataFrame:
    """Summarize each feed's run requests pending since its last successful silver run."""
    last_successes = (
        updates.filter(
            (F.col("layer") == "silver") & (F.col("processing_status") == COMPLETED)
        )
        .groupBy("table_name")
        .agg(F.max("last_processed").alias("last_success_at"))
    )
    valid_requests = requests.filter(all_not_null("table_name", "event_time"))
    is_pending = F.coalesce(F.col("event_time") > F.col("last_success_at"), F.lit(True))
    feeds = (
        lookup_join(valid_requests, with_size_stats(last_successes), ["table_name"])
        .groupBy("table_name")
        .agg(
            F.count("*").alias("trigger_count"),
            F.max("last_success_at").alias("last_success_at"),
            F.count_if(is_pending).alias("pending_count"),
            F.min(F.when(is_pending, F.col("event_time"))).alias("oldest_pending_at"),
        )
    )
    return flag_configured(feeds, control).select(
        "table_name", "is_configured", *feeds.columns[1:]
    )
