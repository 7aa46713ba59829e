"""Base classes for streaming jobs, providing checkpointing and micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fizzlake.lake import Lake
from fizzlake.session import scoped_settings
from fizzlake.sources.storage import temporary_stages

MAX_FILES_PER_BATCH = 2_000

# Keep state that grows with the data on disk, and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for jobs that transform a stream and write each micro-batch idempotently.

    Input rows are read from Parquet files under an inbox folder, using ``arrival_schema``.

    On restart, Spark replays the in-flight batch with the same batch ID, and ``store`` must produce
    the same table. No job uses a watermark, because arbitrarily late rows must still be included.
    """

    name: str
    arrival_schema: StructType
    output_mode = "append"
    state_settings: dict[str, str] = {}

    def __init__(self, lake: Lake):
        self.lake = lake
        self.checkpoint = lake.path(f"progress/streams/{self.name}")

    def arrivals(self, input_path: str, max_files: int) -> DataFrame:
        reader = self.lake.spark.readStream.options(maxFilesPerTrigger=max_files)
        return reader.schema(self.arrival_schema).parquet(
            input_path, recursiveFileLookup=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Triggers every ``interval`` if given; otherwise processes the available data and stops.
        The state partition count is fixed by the session's shuffle partitions on the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with scoped_settings(self.lake.spark, self.state_settings):
            return (
                self.transform(self.arrivals(input_path, max_files))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self._store_adaptively)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, input_path: str, max_files: int = MAX_FILES_PER_BATCH) -> None:
        """Process all available data, then stop."""
        self.start(input_path, max_files=max_files).awaitTermination()

    def _store_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the writes need it to handle skew.
        aqe_scope = scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_scope, temporary_stages(batch_df.sparkSession):
            self.store(batch_df, batch_id)


class StreamingAggregateTable(StreamingJob):
    """A streaming aggregation whose updated rows are upserted into a versioned table."""

    output_mode = "update"
    keys: tuple[str, ...]
    schema: StructType

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = lake.versioned_table(f"live/{self.name}", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
