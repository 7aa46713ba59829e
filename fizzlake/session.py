"""Spark session settings, and helpers for sharing one session between jobs."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Results never depend on these settings; they only make jobs faster and output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Per session: the number of active ``shared_settings`` contexts and the stack that reverts them.
_ref_counts: Counter[SparkSession] = Counter()
_cleanup_stacks: dict[SparkSession, ExitStack] = {}
_shared_state_lock = Lock()


def build_session(
    app_name: str = "fizzlake",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally on ``local_cores`` threads."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": str(local_cores),
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_settings(
    spark: SparkSession, changes: Callable[[], Mapping[str, str]]
) -> Iterator[None]:
    """Apply settings like :func:`scoped_settings`, for contexts that overlap across threads.

    The ``changes`` callback sees settings applied by other active contexts. All settings are
    restored when the last context exits.
    """
    with _shared_state_lock:
        _cleanup_stacks.setdefault(spark, ExitStack()).enter_context(
            scoped_settings(spark, changes())
        )
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _shared_state_lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                _cleanup_stacks.pop(spark).close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so small jobs don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
