"""Write pages to WARC archives, deduplicate payloads with revisit records, and resolve revisits.

Only headers are shuffled, by payload digest. Payloads stream from one archive into the next inside
a task, so memory is bounded by the largest record. Functions take and return archive manifests:
DataFrames with a ``path`` column.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fizzlake.llm import warc_format
from fizzlake.llm.arrays import BLOCK_BYTES, text_blocks
from fizzlake.llm.files import create_output_folder, commit_manifest, repartition_files
from fizzlake.llm.warc_format import Record, create_archive, read_archive
from fizzlake.operators.joins import lookup_join
from fizzlake.sources.storage import materialize, temporary_stages

_ARCHIVES = pa.schema({"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()})
_HEADERS = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "original_id": pa.string(),
    }
)
_RECORDS = _HEADERS.append(pa.field("payload", pa.binary()))
_RECORD_BATCH_SIZE = 4096


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the WARC files in a directory written by an external tool."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
        .select("path")
    )


def write_pages(
    pages_df: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one response record per row to a new directory and return the archive manifest.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null page ID is
    omitted. Rows are not deduplicated. Other columns are ignored; empty input writes no archives.
    """
    target_dir = create_output_folder(pages_df.sparkSession, output_dir)
    date = _warc_date(captured_at)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_format.build_response_record(
                page["id"], page["url"], page["text"], date
            )
            for block in text_blocks(batches)
            for page in block.to_pylist()
        )
        for file_no, first_record in enumerate(records):
            path = f"{target_dir}/part-{TaskContext.get().partitionId():05d}-{file_no:04d}.warc.gz"
            yield _write_archive(
                path, chain([first_record], records), date, archive_bytes
            )

    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    input_df = pages_df.select(
        F.col(id_column).cast("long"), F.make_valid_utf8(url_column), payload
    )
    manifest_df = input_df.toDF("id", "url", "text").mapInArrow(
        write_partition, from_arrow_schema(_ARCHIVES)
    )
    return commit_manifest(manifest_df, target_dir)


def deduplicate_archives(
    archives_df: DataFrame, output_dir: str, min_payload_bytes: int = 1000
) -> DataFrame:
    """Copy archives to a new directory, deduplicating payloads, and return the new manifest.

    Among responses with identical payloads of at least ``min_payload_bytes``, the one with the
    largest page ID is retained and the others become revisits of it. Null IDs rank lowest, and ties
    go to the last record. Existing revisits are updated to reference the retained response, or left
    unchanged if no response matches their digest. Other records are copied. Lengths and digests
    are recomputed for every record.
    """
    spark = archives_df.sparkSession
    target_dir = create_output_folder(spark, output_dir)
    date = _warc_date(None)

    def rewrite_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_path, revisits in zip(
                batch["path"].to_pylist(), batch["revisits"]
            ):
                originals = {
                    entry.pop("record_no"): entry for entry in revisits.as_py() or []
                }
                records = (
                    (
                        warc_format.build_revisit_record(record, **originals[record_no])
                        if record_no in originals
                        else record
                    )
                    for record_no, record in enumerate(read_archive(source_path))
                )
                path_hash = hashlib.sha1(source_path.encode()).hexdigest()
                yield _write_archive(
                    f"{target_dir}/part-{path_hash}.warc.gz", records, date
                )

    with temporary_stages(spark):
        revisits_df = _plan_revisits(
            materialize(read_records(archives_df)), min_payload_bytes
        )
        plans_df = materialize(
            archives_df.select("path").distinct().join(revisits_df, "path", "left")
        )
        manifest_df = repartition_files(plans_df).mapInArrow(
            rewrite_archives, from_arrow_schema(_ARCHIVES)
        )
        return commit_manifest(manifest_df, target_dir)


def read_records(archives_df: DataFrame, payloads: bool = False) -> DataFrame:
    """Return one row per stored record, optionally including its ``payload``.

    A response's digest and length are computed from its payload. A revisit has its declared digest,
    a null length, and the ID of the referenced record in ``original_id``.
    """
    schema = _RECORDS if payloads else _HEADERS

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            rows, buffered_bytes = [], 0
            for record_no, record in enumerate(read_archive(path)):
                rows.append({"path": path, "record_no": record_no, **_describe(record)})
                buffered_bytes += len(record.block)
                if buffered_bytes >= BLOCK_BYTES or len(rows) >= _RECORD_BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = repartition_files(archives_df.select("path").distinct())
    return files_df.mapInArrow(read_files, from_arrow_schema(schema))


def resolve_revisits(archives_df: DataFrame, payloads: bool = False) -> DataFrame:
    """Return the ``read_records`` output with each revisit joined to its original response.

    A revisit inherits that response's ``payload_bytes`` and ``payload``, and holds its page ID in
    ``refers_to``. All three are null if the response is not in these archives.
    """
    records_df = materialize(read_records(archives_df, payloads))
    payload_columns = ["payload_bytes", "payload"] if payloads else ["payload_bytes"]
    join_keys = ["payload_digest", "original_id"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*payload_columns)
    responses_df = records_df.where(F.col("record_type") == "response")
    originals_df = (
        responses_df.withColumn("original_id", F.col("record_id"))
        .join(revisits_df.select(*join_keys).distinct(), join_keys, "semi")
        .groupBy(*join_keys)
        .agg(
            F.max("page_id").alias("refers_to"),
            *(F.max(name).alias(name) for name in payload_columns),
        )
    )
    resolved_df = lookup_join(revisits_df, materialize(originals_df), join_keys)
    return records_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _plan_revisits(headers_df: DataFrame, min_payload_bytes: int) -> DataFrame:
    """List, per archive, the records to rewrite as revisits and the original each references."""
    is_response = F.col("record_type") == "response"
    candidate = F.struct("page_id", "path", "record_no", "record_id", "url", "date")
    originals_df = (
        headers_df.where(is_response)
        .groupBy("payload_digest")
        .agg(F.max(candidate).alias("original"))
    )
    is_large_response = is_response & (F.col("payload_bytes") >= min_payload_bytes)
    eligible_df = headers_df.where(
        is_large_response | (F.col("record_type") == "revisit")
    )
    is_duplicate = F.struct("path", "record_no") != F.struct(
        "original.path", "original.record_no"
    )
    revisits_df = lookup_join(
        eligible_df, originals_df, ["payload_digest"], "inner"
    ).where(is_duplicate)
    reference = F.struct(
        "record_no", "original.record_id", "original.url", "original.date"
    )
    return revisits_df.groupBy("path").agg(F.collect_list(reference).alias("revisits"))


def _write_archive(
    path: str, records: Iterable[Record], date: str, max_bytes: float = float("inf")
) -> pa.RecordBatch:
    """Write records until the input ends or ``max_bytes`` is reached; return the manifest row."""
    with create_archive(path, date) as archive:
        for record in records:
            archive.write(record)
            if archive.bytes >= max_bytes:
                break
    return pa.record_batch([[path], [archive.records], [archive.bytes]], _ARCHIVES)


def _describe(record: Record) -> dict:
    page_id = record.field(warc_format.PAGE_ID)
    metadata = {
        "record_id": record.field("WARC-Record-ID"),
        "record_type": record.field("WARC-Type"),
        "page_id": int(page_id) if page_id else None,
        "url": record.field("WARC-Target-URI"),
        "date": record.field("WARC-Date"),
    }
    if metadata["record_type"] == "revisit":
        digest = warc_format.digest_to_hex(record.field("WARC-Payload-Digest"))
        return metadata | {
            "payload_digest": digest,
            "original_id": record.field("WARC-Refers-To"),
        }
    _, payload = record.http_parts()
    digest = hashlib.sha1(payload).hexdigest()
    return metadata | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _warc_date(timestamp: datetime | None) -> str:
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
