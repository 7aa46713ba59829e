"""The run log: one status message for every completed or failed run."""

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.schemas import STATUS_UPDATES_SCHEMA
from fizzlake.sources import storage
from fizzlake.sources.tables import create_empty_df

COMPLETED = "completed"
FAILED = "failed"

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_log = logging.getLogger(__name__)


@dataclass
class Run:
    """A run in progress. The job sets ``record_count`` to the number of rows written."""

    record_count: int = 0


@dataclass(frozen=True)
class RunLog:
    """A JSON status log that uses the ``status_updates`` schema so run reports can query it.

    Each write goes to its own file or directory, so jobs can log concurrently.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all logged status messages."""
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, STATUS_UPDATES_SCHEMA)
        return self._messages_in(self.path)

    @contextmanager
    def tracking(self, table_name: str, layer: str) -> Iterator[Run]:
        """Log 'completed' with the record count, or log 'failed' with the error and re-raise."""
        run = Run()
        with self.reporting_errors(table_name, layer):
            yield run
        self.record(table_name, layer, COMPLETED, run.record_count)

    @contextmanager
    def reporting_errors(self, table_name: str, layer: str) -> Iterator[None]:
        """If the block raises, log 'failed' with the error and re-raise."""
        try:
            yield
        except Exception as error:
            self.record(table_name, layer, FAILED, 0, str(error))
            raise

    def record(
        self,
        table_name: str,
        layer: str,
        status: str,
        record_count: int,
        error_message: str | None = None,
    ) -> None:
        """Log one run. Writes from the driver, so it works even if the executors have failed."""
        message = {
            "update_id": secrets.randbits(63),
            "table_name": table_name,
            "layer": layer,
            "processing_status": status,
            "last_processed": datetime.now(UTC).isoformat(timespec="microseconds"),
            "record_count": record_count,
            "error_message": error_message,
        }
        file_path = f"{self.path}/{message['update_id']}.json"
        storage.write_text(self.spark, file_path, json.dumps(message))
        _log.info("%s %s %s with %d rows", table_name, layer, status, record_count)

    def record_all(
        self, statuses: DataFrame, run_key: str, report_id: str | None = None
    ) -> DataFrame:
        """Log runs in bulk and return their messages with IDs and timestamps added.

        ``run_key`` names the column that uniquely identifies each run. Reusing a ``report_id``
        overwrites that report with the same update IDs, which makes retries idempotent.
        """
        report_id = report_id or secrets.token_hex(16)
        audit_columns = {
            "update_id": F.xxhash64(F.lit(report_id), run_key),
            "last_processed": F.current_timestamp(),
        }
        messages = statuses.withColumns(audit_columns).select(
            *STATUS_UPDATES_SCHEMA.names
        )
        messages.write.json(
            f"{self.path}/{report_id}", "overwrite", timestampFormat=_TIME_FORMAT
        )
        return self._messages_in(f"{self.path}/{report_id}")

    def _messages_in(self, path: str) -> DataFrame:
        return self.spark.read.json(
            path,
            STATUS_UPDATES_SCHEMA,
            timestampFormat=_TIME_FORMAT,
            pathGlobFilter="*.json",
            recursiveFileLookup=True,
        )
