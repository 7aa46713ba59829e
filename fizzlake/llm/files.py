"""Direct file I/O from tasks, for formats that have no Spark writer."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fizzlake.sources import storage
from fizzlake.sources.task_files import resolve_arrow_path

MANIFEST = "_manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it is not empty."""
    if storage.count_matches(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def commit_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes ``files`` and save the manifest, marking the folder as complete.

    Spark commits only one attempt per task, so the manifest lists each file exactly once
    regardless of task retries.
    """
    files.write.parquet(f"{folder}/{MANIFEST}/files")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed output folder, which lists each file with its ``path``."""
    return spark.read.parquet(f"{folder}/{MANIFEST}/files")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file list across tasks, since each row is small but expensive to process."""
    return files.repartitionByRange(max(1, files.count()), "path")


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the output of its previous attempt."""
    file_system, path = resolve_arrow_path(address)
    tmp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(tmp_path, path)


def open_file(address: str) -> pa.NativeFile:
    file_system, path = resolve_arrow_path(address)
    return file_system.open_input_file(path)
