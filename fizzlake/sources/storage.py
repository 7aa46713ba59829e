"""Staging, directory and small-file utilities for any Hadoop-compatible file system.

This module only deletes staging directories, and only from the context that created them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fizzlake.operators.sizes import (
    limit_task_size,
    has_large_splits,
    small_file_options,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Matches Spark output in a table directory: hidden entries, data files and partition directories.
_SPARK_OUTPUT_GLOB = "{[._]*,part-*,[!._]*=*}"

# Staging directories created in the innermost ``temporary_stages`` block.
_staging_dirs: ContextVar[list[str]] = ContextVar("stages")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data shared by all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Local sessions fall back to a temporary
    directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fizzlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/fizzlake/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back to avoid recomputation.

    The copy survives executor loss, allows column pruning downstream, and gives the planner an
    accurate size when choosing between a broadcast join and a shuffle join.
    """
    return _write_and_reload(df, _new_staging_dir(df.sparkSession))


def materialize_bounded(df: DataFrame) -> DataFrame:
    """Materialize under :func:`limit_task_size`, for steps that buffer most input rows in memory.

    If evaluated lazily, such a step would use whatever task size the downstream consumer sets.
    """
    with limit_task_size(df):
        return materialize(df)


def ensure_small_splits(df: DataFrame) -> DataFrame:
    """Return ``df`` with small input splits, for steps that buffer a task's entire input.

    Spark cannot split a Parquet row group, and a typical one holds ten million sales. Inputs with
    large splits are staged as small files first; other inputs are returned unchanged.
    """
    if not has_large_splits(df):
        return df
    with limit_task_size(df):
        return _write_and_reload(
            df, _new_staging_dir(df.sparkSession), **small_file_options()
        )


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staging directories on exit. The block must write its output elsewhere."""
    staging_dirs: list[str] = []
    token = _staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            fs, hadoop_path = _resolve(spark, staging_dir)
            fs.delete(hadoop_path, True)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate staging directories."""
    result_dir = _new_staging_dir(spark)
    with temporary_stages(spark):
        return _write_and_reload(compute(), result_dir)


def _new_staging_dir(spark: SparkSession) -> str:
    staging_dir = new_work_dir(spark, "stage")
    _staging_dirs.get([]).append(staging_dir)
    return staging_dir


def _write_and_reload(df: DataFrame, folder: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    return len(_glob(spark, pattern))


def list_matches(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but Spark output, to prevent accidental data loss."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return
    spark_entry_count = count_matches(spark, f"{path}/{_SPARK_OUTPUT_GLOB}")
    if fs.isFile(hadoop_path) or spark_entry_count < count_matches(spark, f"{path}/*"):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is not replaced"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target = _resolve(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_resolve(spark, staging_path)[1], target):
        raise FileExistsError(f"Cannot publish {staging_path} as {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
