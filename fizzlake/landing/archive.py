"""Restore files for replay from the landing archive, which stores one row per source file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.calendar import utc_day
from fizzlake.sources import storage
from fizzlake.sources.task_files import resolve_arrow_path


def restore_files(archive: DataFrame, landing_path: str) -> int:
    """Restore archived files to ``table_name=FEED/YYYY/MM/file_id=N.csv``; return the byte count.

    Spark's writers can't set file names, and per-file partition directories would be committed
    sequentially, so tasks write the files directly. Task retries are idempotent because they write
    the same paths and content.
    """
    spark = archive.sparkSession
    storage.make_folder(spark, landing_path)
    landing_uri = storage.qualify_path(spark, landing_path)
    encoded_feed = F.regexp_replace(F.url_encode("table_name"), r"\+", "%20")
    month = F.date_format(utc_day("landed_at"), "yyyy/MM")
    files = archive.select(
        F.format_string("table_name=%s/%s", encoded_feed, month).alias("folder"),
        "file_id",
        F.col("body").cast("binary").alias("content"),
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(landing_uri)
        for batch in batches:
            for folder in batch["folder"].unique():
                file_system.create_dir(f"{root}/{folder}")
            for folder, file_id, content in zip(*batch.columns):
                path = f"{root}/{folder}/file_id={file_id}.csv"
                with file_system.open_output_stream(path) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"written": [batch["content"].total_values_length]})

    byte_counts = files.mapInArrow(write_files, "written bigint")
    return byte_counts.agg(F.zeroifnull(F.sum("written"))).first()[0]
