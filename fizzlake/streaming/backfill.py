"""Backfill a new streaming job from an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.operators.sizes import limit_task_size
from fizzlake.session import get_shuffle_partitions
from fizzlake.sources import storage
from fizzlake.streaming.job import MAX_FILES_PER_BATCH, StreamingJob

_CHUNK_COLUMN = "instalment"


def backfill(job: StreamingJob, history: DataFrame, instalments: int = 3) -> DataFrame:
    """Stream ``history`` through the lake's ``inbox/JOB`` folder in ``instalments`` chunks.

    The stream stops after each chunk and resumes from its checkpoint for the next, as it does
    between scheduled runs. Rows are assigned to chunks regardless of event time or content.
    Returns the job's result.
    """
    spark = history.sparkSession
    inbox = job.lake.path(f"inbox/{job.name}")
    staging = job.lake.path(f"inbox/_waiting/{job.name}")
    chunk_col = F.pmod(F.monotonically_increasing_id(), F.lit(instalments)).alias(
        _CHUNK_COLUMN
    )
    chunked_df = history.select(*job.arrival_schema.names, chunk_col)
    with limit_task_size(chunked_df):
        chunked_df.write.partitionBy(_CHUNK_COLUMN).parquet(staging)
    # The state partition count is fixed, so size batches to give each about one write task's rows.
    max_files = min(instalments * get_shuffle_partitions(spark), MAX_FILES_PER_BATCH)
    storage.make_folder(spark, inbox)
    for chunk_id in range(instalments):
        chunk_path = f"{staging}/{_CHUNK_COLUMN}={chunk_id}"
        if storage.exists(spark, chunk_path):
            storage.publish(spark, chunk_path, f"{inbox}/history-{chunk_id}")
            job.catch_up(inbox, max_files)
    return job.result()
