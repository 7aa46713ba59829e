"""Table size estimates and size-based tuning of broadcasts, partitions and tasks."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.session import shared_settings

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Compressed bytes that a size-limited task reads from files or from a shuffle.
TASK_BYTES = 16 * 1024 * 1024
# Maximum rows read from files by a task that holds them all in memory, regardless of compression.
TASK_ROWS = 1_000_000
# Spark counts each file as at least MIN_SPLIT_BYTES, which caps the files per size-limited task.
FILES_PER_TASK = TASK_BYTES // MIN_SPLIT_BYTES
# Approximate ratio of shuffle size to columnar file size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 4
# More partitions than this strain the driver, so higher counts must be set on the session.
MAX_SHUFFLE_PARTITIONS = 32_768
# Concurrent output writers per task. A task sorts by output partition only if it needs more.
OPEN_FILES_PER_TASK = 32


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the total size of the stored tables that ``df`` reads, regardless of any joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    stored_sources = (
        source for source in sources if source.nodeName() == "LogicalRelation"
    )
    return sum(source.relation().sizeInBytes() for source in stored_sources)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's automatic broadcast threshold."""
    return (
        estimate_plan_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` so that expensive parsing uses all cores.

    An input that already has enough splits is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * estimate_plan_bytes(df) > num_cores * MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_cores, key)


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size for ``df``, so more input means more tasks.

    Spark sizes tasks by compressed bytes. Sales data has low-cardinality labels, so it expands
    about 20x in a hash table or a sort, and a default-sized task would hold gigabytes. Session
    settings that already produce smaller tasks are preserved.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        estimate_scan_bytes(df) * SHUFFLE_EXPANSION_FACTOR / TASK_BYTES
    )
    lower_bounds = {
        "spark.sql.shuffle.partitions": min(num_partitions, MAX_SHUFFLE_PARTITIONS),
        "spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK,
    }
    upper_bounds = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }

    def get_overrides() -> dict[str, str]:
        as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        raised = {
            key: n for key, n in lower_bounds.items() if int(spark.conf.get(key)) < n
        }
        lowered = {
            key: n
            for key, n in upper_bounds.items()
            if as_bytes(spark.conf.get(key)) > n
        }
        return {key: str(n) for key, n in (raised | lowered).items()}

    return shared_settings(spark, get_overrides)


def small_file_options() -> dict[str, str]:
    """Return write options that keep reads under :func:`limit_task_size` to TASK_ROWS per task."""
    return {"maxRecordsPerFile": str(TASK_ROWS // FILES_PER_TASK)}


def has_large_splits(df: DataFrame) -> bool:
    """Return whether any input split exceeds TASK_ROWS under :func:`limit_task_size`.

    Rows are only counted if the total file size exceeds TASK_BYTES.
    """
    if estimate_scan_bytes(df) <= TASK_BYTES:
        return False
    with limit_task_size(df):
        split_counts_df = (
            df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
        )
        return not split_counts_df.filter(F.col("count") > TASK_ROWS).isEmpty()
