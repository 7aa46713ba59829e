"""Watch the landing folders and trigger a pipeline run through to gold when files arrive."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.gold.star import NATURAL_KEYS
from fizzlake.lake import Lake
from fizzlake.landing.archive import restore_files
from fizzlake.landing.zone import LandingZone
from fizzlake.plans.medallion import MedallionRun
from fizzlake.schemas import STRING, TIMESTAMP, struct
from fizzlake.sources import storage
from fizzlake.streaming.job import StreamingJob

# How often a running stream polls for notifications, which are only a few files in one folder.
POLL_INTERVAL = "5 seconds"

_VERSION_KEY_COLUMNS = ["object_key", "landed_at"]


class LandingStream(StreamingJob):
    """Runs the quality-gated medallion pipeline for each micro-batch of new landing files.

    Spark's file source would send every file's status to the driver on each poll, keep all names
    there, and skip those that start with ``_`` or ``.``. Instead, tasks list the folders and append
    a notification for each new file to the ``notices`` table, which is the stream's source.

    Each run ingests only files not yet recorded in bronze, so replaying a batch is idempotent.
    """

    name = "stream_landing_to_gold"
    arrival_schema = struct(object_key=STRING, landed_at=TIMESTAMP)

    def __init__(
        self, lake: Lake, landing_path: str, control: DataFrame, channels: DataFrame
    ):
        super().__init__(lake)
        self.landing_path = landing_path
        self._inputs = (control, channels)
        self.notices = lake.table(f"inbox/{self.name}", self.arrival_schema)
        self.medallion = MedallionRun(lake)
        self._running = Lock()

    def announce(self) -> None:
        """Append a notification for each file or file version not yet in ``notices``."""
        spark = self.lake.spark
        storage.make_folder(spark, self.notices.path)
        with storage.temporary_stages(spark):
            files = LandingZone(spark, self.landing_path).files.select(
                *_VERSION_KEY_COLUMNS
            )
            new_files = storage.materialize(
                files.join(self.notices.read(), _VERSION_KEY_COLUMNS, "anti")
            )
            if not new_files.isEmpty():
                self.notices.append(new_files)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sweep()

    def result(self) -> DataFrame:
        facts = self.medallion.star.read().wide()
        return facts.select("file_id", "sales_id", *NATURAL_KEYS, "volume")

    def sweep(self) -> None:
        with self._running:
            self.medallion.run(self.landing_path, *self._inputs)

    def watch(self, interval: str | None = None) -> None:
        """Poll for files indefinitely every ``interval``; if unset, process existing files once."""
        self.announce()
        if interval:
            interval_seconds = _parse_interval_seconds(self.lake.spark, interval)
            query = self.start(self.notices.path, POLL_INTERVAL)
            try:
                while not query.awaitTermination(interval_seconds):
                    self.announce()
            finally:
                query.stop()
        else:
            self.catch_up(self.notices.path)
        self.sweep()

    def replay(self, archive: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Restore archived files to the landing zone in chunks, resuming the stream after each."""
        chunk_col = F.pmod(F.xxhash64("file_id"), F.lit(num_chunks))
        for chunk_id in range(num_chunks):
            restore_files(archive.filter(chunk_col == chunk_id), self.landing_path)
            self.watch()
        return self.result()


def _parse_interval_seconds(spark: SparkSession, interval: str) -> int:
    """Convert a trigger interval such as '5 minutes' to seconds, with a minimum of one."""
    end = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
    return max(
        1, spark.range(1, numPartitions=1).select(F.unix_seconds(end)).first()[0]
    )
