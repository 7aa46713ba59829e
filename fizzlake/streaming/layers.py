"""Streaming jobs that load bronze, silver and gold, sharing their logic with the batch jobs."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.text import text_digest
from fizzlake.gold.incremental import IncrementalStar
from fizzlake.gold.star import NATURAL_KEYS
from fizzlake.lake import Lake
from fizzlake.landing.bronze import SalesBronze
from fizzlake.landing.parsing import is_sales_feed, parse_files
from fizzlake.quality.quarantine import find_invalid_sales
from fizzlake.schemas import (
    LANDING_FILES_SCHEMA,
    MONTH_PARTITIONS,
    SALE_SCHEMA,
    SALES_COLUMNS,
    SALES_FEED,
    SALES_TEXT_SCHEMA,
    STRING,
    struct,
    select_fields,
)
from fizzlake.session import cached
from fizzlake.silver.cleaning import is_valid_sale, to_silver
from fizzlake.silver.job import CLEANED_SALE_SCHEMA
from fizzlake.silver.lineage import stamp_sales
from fizzlake.streaming.job import ROCKSDB_STATE_SETTINGS, StreamingJob


class BronzeStream(StreamingJob):
    """Parses incoming sales files into bronze and quarantines the rejects."""

    name = "stream_landing_ingest"
    arrival_schema = LANDING_FILES_SCHEMA

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.bronze = SalesBronze(lake, "streamed_sales")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_sales_feed())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.bronze.batch_count():
            self.bronze.append(parse_files(batch_df))

    def result(self) -> DataFrame:
        return self.bronze.rows.read().select("file_id", *SALES_COLUMNS)


class SilverStream(StreamingJob):
    """Deduplicates and cleans incoming raw sales, then writes them to silver.

    A duplicate may arrive years after the original, so row digests are kept indefinitely in the
    on-disk state store. Each batch looks up only its own digests and never scans the silver table.
    """

    name = "stream_silver"
    arrival_schema = SALES_TEXT_SCHEMA
    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, lake: Lake, channels: DataFrame, table_name: str = SALES_FEED):
        super().__init__(lake)
        self._channels = channels
        self._table_name = table_name
        self.silver = lake.batch_table(
            "silver/streamed_sales", CLEANED_SALE_SCHEMA, MONTH_PARTITIONS
        )
        self.quarantine = lake.batch_table(
            "quarantine/streamed_sales", struct(SALES_TEXT_SCHEMA, reasons=STRING)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return deduplicated valid rows plus all invalid rows, whose ``digest`` is null."""
        valid = stream_df.filter(is_valid_sale()).withColumn(
            "digest", text_digest(*SALES_COLUMNS)
        )
        deduped = valid.mapInArrow(_drop_local_duplicates, valid.schema).dropDuplicates(
            ["digest"]
        )
        return deduped.unionByName(
            stream_df.filter(~is_valid_sale()), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = to_silver(batch_df.filter(F.isnotnull("digest")), self._channels)
        invalid_sales = find_invalid_sales(batch_df.filter(F.isnull("digest")))
        with self.lake.run_log.tracking(self._table_name, "silver") as run, cached(
            batch_df
        ):
            write_result = self.silver.batch(batch_id).overwrite(
                stamp_sales(sales, self.name)
            )
            self.quarantine.batch(batch_id).overwrite(invalid_sales)
            run.record_count = write_result.row_count

    def result(self) -> DataFrame:
        return self.silver.read().select(*SALE_SCHEMA.names)


class GoldStream(StreamingJob):
    """Loads incoming silver rows into the star schema: new dimension members first, then facts."""

    name = "stream_gold_star"
    arrival_schema = select_fields(SALE_SCHEMA, *NATURAL_KEYS, "volume")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.star = IncrementalStar(lake.spark, lake.path("gold/streamed"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.star.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.star.read().sales()


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to the state store, to avoid hot keys."""
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
