"""An append-only journal that persists job progress across runs."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from fizzlake.sources import storage

Entry = dict[str, Any]


@dataclass(frozen=True)
class Journal:
    """A directory of sequentially numbered JSON entries. Not safe for concurrent writers.

    Jobs record an entry only after writing the data it describes, so retries and readers can rely
    on the latest entry to identify committed data.
    """

    spark: SparkSession
    path: str

    def entry_count(self) -> int:
        return storage.count_matches(self.spark, f"{self.path}/*.json")

    def entry(self, sequence_number: int) -> Entry:
        """Return the entry with the given one-based sequence number."""
        return json.loads(storage.read_text(self.spark, self._file(sequence_number)))

    def latest(self) -> Entry:
        """Return the latest entry, or an empty dict if there are none."""
        sequence_number = self.entry_count()
        return self.entry(sequence_number) if sequence_number else {}

    def record(self, **entry: Any) -> int:
        """Append an entry and return its sequence number."""
        sequence_number = self.entry_count() + 1
        storage.write_text(self.spark, self._file(sequence_number), json.dumps(entry))
        return sequence_number

    def _file(self, sequence_number: int) -> str:
        return f"{self.path}/{sequence_number:010d}.json"
