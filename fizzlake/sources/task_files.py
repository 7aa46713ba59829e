"""File listing and reading performed directly in Spark tasks.

Spark's readers skip empty files and names that start with ``_`` or ``.``, which a landing zone
must account for. These functions include every file and handle all file sizes the same way.
"""

import io
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fizzlake.functions.delimited import BYTE_ORDER_MARK
from fizzlake.schemas import BOOLEAN, LONG, STRING, struct
from fizzlake.sources import storage
from fizzlake.sources.tables import create_literal_df

# Number of directory levels to repartition, so that many tasks list a large feed in parallel.
PARALLEL_LISTING_DEPTH = 3
BLOCK_BYTES = 1024 * 1024

# Magic bytes that identify each compression codec.
_CODECS = {b"\x1f\x8b": "gzip", b"\x28\xb5\x2f\xfd": "zstd"}
_ENTRY_SCHEMA = struct(
    object_key=STRING, is_folder=BOOLEAN, size=LONG, modified_ms=LONG
)


class TextBlock(NamedTuple):
    """Complete lines of a file, plus its header. The block at position 0 starts with the header."""

    position: int
    header: bytes | None
    text: bytes
    is_readable: bool = True


def resolve_arrow_path(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path.

    Hadoop paths are not percent-encoded and use their own S3 schemes (``s3a``, ``s3n``).
    """
    if hadoop_path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", hadoop_path)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe=":/@")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with their relative ``object_key``, ``size`` and ``modified_ms``."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    expand = partial(_expand_folders, storage.qualify_path(spark, folder))
    entries = create_literal_df(spark, [("", True, 0, 0)], _ENTRY_SCHEMA)
    for _ in range(PARALLEL_LISTING_DEPTH):
        entries = entries.mapInArrow(partial(expand, False), _ENTRY_SCHEMA)
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    files = entries.mapInArrow(partial(expand, True), _ENTRY_SCHEMA)
    return files.where("NOT is_folder").drop("is_folder")


def read_split(
    hadoop_path: str, size: int, start: int, end: float
) -> Iterator[TextBlock]:
    """Yield blocks of the lines that begin within the byte range ``[start, end)``.

    Compressed files are not splittable, so the first split yields all lines. A corrupt compressed
    file, or a file whose header isn't valid UTF-8, yields a single unreadable block.
    """
    file_system, path = resolve_arrow_path(hadoop_path)
    with file_system.open_input_file(path) as file:
        if file.size() != size:
            raise OSError(f"{hadoop_path} has changed since it was listed")
        magic = file.read(4)
    codec = next(
        (name for prefix, name in _CODECS.items() if magic.startswith(prefix)), None
    )
    if codec and start:
        return
    open_text = partial(_open_text, file_system, path, codec)
    if codec and not _can_decompress(open_text):
        yield TextBlock(0, None, b"", is_readable=False)
        return
    with open_text() as stream:
        yield from _read_blocks(stream, start, math.inf if codec else end)


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through unchanged."""
    file_system, base_path = resolve_arrow_path(root)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(
            to_arrow_schema(_ENTRY_SCHEMA)
        )
        for key in batch["object_key"].filter(batch["is_folder"]).to_pylist():
            selector = fs.FileSelector(
                f"{base_path}/{key}".rstrip("/"), recursive=recursive
            )
            entries = file_system.get_file_info(selector)
            columns = [
                [entry.path[len(base_path) + 1 :] for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
                [entry.size or 0 for entry in entries],
                [(entry.mtime_ns or 0) // 10**6 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=to_arrow_schema(_ENTRY_SCHEMA))


@contextmanager
def _open_text(
    file_system: fs.FileSystem, path: str, codec: str | None
) -> Iterator[BinaryIO]:
    with file_system.open_input_file(path) as file:
        yield io.BufferedReader(
            pa.CompressedInputStream(file, codec) if codec else file
        )


def _can_decompress(open_text: partial) -> bool:
    """Check that the whole file decompresses.

    Corruption may only surface at the end of the file, when lines would already have been emitted.
    """
    try:
        with open_text() as stream:
            while stream.read(BLOCK_BYTES):
                pass
    except OSError as error:
        # Arrow also raises OSError for storage failures, which must not cause a file's rejection.
        if not re.search("inflate|compress", str(error), re.IGNORECASE):
            raise
        return False
    return True


def _read_blocks(stream: BinaryIO, start: int, end: float) -> Iterator[TextBlock]:
    first_line = stream.readline()
    header_line = first_line.removeprefix(BYTE_ORDER_MARK.encode())
    position = len(first_line)
    while header_line in (b"\n", b"\r\n"):
        header_line = stream.readline()
        position += len(header_line)
    header = re.sub(rb"\r?\n", b"", header_line)
    is_readable = header.decode(errors="ignore").encode() == header
    if not start:
        yield TextBlock(0, header or None, header_line, is_readable)
    elif start > position:
        stream.seek(start - 1)
        position = start - 1 + len(stream.readline())
    while is_readable and position < end:
        if not (text := stream.read(min(BLOCK_BYTES, end - position))):
            break
        if not text.endswith(b"\n"):
            text += stream.readline()
        yield TextBlock(position, header, text)
        position += len(text)
