"""Training shards: token ids bin-packed by best fit into matrices readable with ``numpy.load``.

Each shard is one ``.npz`` file. A segment is a document piece or a row's trailing padding.

- ``input_ids``, ``position_ids``: shape ``(rows, capacity)``. Positions restart at 0 per segment.
- ``cu_seqlens``: cumulative segment lengths over the flattened matrix, starting at 0, as expected
  by variable-length attention kernels. No segment spans two rows.
- ``doc_ids``, ``has_doc_id``, ``pieces``, ``starts``: per segment. Padding has piece index -1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.arrays import as_binaries
from fizzlake.llm.best_fit import best_fit_decreasing
from fizzlake.llm.columns import hash_bucket
from fizzlake.llm.files import (
    create_output_folder,
    commit_manifest,
    create_file,
    repartition_files,
    open_file,
)
from fizzlake.llm.tokenizer import ByteLevelTokenizer, token_pieces

PADDING = -1

_SHARDS = "path string, shard int, sequences long, pieces long, tokens long"
_PIECES = "doc_id long, piece int, start long, length long, ids binary, shard int, row long, offset long"
_SEGMENT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings: ``capacity`` tokens per row and about ``text_bytes`` of text per shard."""

    end_id: int
    pad_id: int
    capacity: int = 2048
    text_bytes: int = 16 * 1024 * 1024


def write_token_shards(
    documents: DataFrame,
    tokenizer: ByteLevelTokenizer,
    folder: str,
    layout: ShardLayout,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize, pack and write all documents to a new folder, and return one row per shard.

    Long documents are split by ``token_pieces`` without dropping tokens. Pieces are assigned to
    shards individually, so neither a very large document nor a large group of duplicates causes
    skew. Token ids use 16 bits if the vocabulary allows, and are shuffled once.

    Null or empty text is stored as just the end token. Document ids are integers, and may be null
    or duplicated. Other columns are ignored, and empty input produces no shards.
    """
    output_dir = create_output_folder(documents.sparkSession, folder)
    texts = documents.select(F.col(id_column).cast("long"), text_column).toDF(
        "doc_id", "text"
    )
    total_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()[0]
    num_shards = max(1, math.ceil((total_bytes or 0) / layout.text_bytes))
    id_type = (
        "<u2"
        if max(tokenizer.largest_id, layout.end_id, layout.pad_id) < 1 << 16
        else "<u4"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (shard_batches := list(batches)):
            return
        # Sort deterministically so that a retried task writes the same file.
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "piece", "start", "ids")
        ]
        pieces = pa.Table.from_batches(shard_batches).sort_by(sort_keys)
        shard = pieces["shard"][0].as_py()
        path = f"{output_dir}/shard-{shard:06d}.npz"
        arrays = _pack(pieces, layout, id_type)
        _save(path, arrays)
        counts = (
            len(arrays["input_ids"]),
            len(pieces),
            pieces["length"].to_numpy().sum(),
        )
        columns = [
            [path],
            pa.array([shard], pa.int32()),
            *([count] for count in counts),
        ]
        yield pa.record_batch(
            columns, ["path", "shard", "sequences", "pieces", "tokens"]
        )

    pieces_df = token_pieces(
        texts, tokenizer, layout.capacity, layout.end_id, id_type=id_type
    )
    shard_id = hash_bucket(
        num_shards, "doc_id", "piece", "ids", F.spark_partition_id()
    ).cast("int")
    by_shard = pieces_df.withColumn("shard", shard_id).repartitionById(
        num_shards, "shard"
    )
    return commit_manifest(by_shard.mapInArrow(write_shard, _SHARDS), output_dir)


def read_token_pieces(manifest: DataFrame) -> DataFrame:
    """Read pieces in the ``token_pieces`` schema, plus ``shard``, ``row`` and ``offset``."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard_pieces(entry["path"], entry["shard"])

    return repartition_files(manifest.select("path", "shard")).mapInArrow(
        read_shards, _PIECES
    )


def _pack(pieces: pa.Table, layout: ShardLayout, id_type: str) -> dict[str, np.ndarray]:
    capacity = layout.capacity
    rows, offsets, loads = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    padded_rows = np.flatnonzero(loads < capacity)
    flat_starts = np.append(
        rows * capacity + offsets, padded_rows * capacity + loads[padded_rows]
    )
    order = np.argsort(flat_starts)
    bounds = np.append(flat_starts[order], len(loads) * capacity)

    input_ids = np.full(bounds[-1], layout.pad_id, id_type)
    for start, piece in zip(flat_starts, pieces["ids"]):
        ids = np.frombuffer(piece.as_buffer(), id_type)
        input_ids[start : start + len(ids)] = ids
    positions = np.arange(capacity, dtype=np.min_scalar_type(capacity - 1))
    position_ids = np.concatenate([positions[:length] for length in np.diff(bounds)])

    def align_to_segments(values: pa.ChunkedArray, pad_value: int) -> np.ndarray:
        return np.pad(
            values.to_numpy(), (0, len(padded_rows)), constant_values=pad_value
        )[order]

    return {
        "input_ids": input_ids.reshape(-1, capacity),
        "position_ids": position_ids.reshape(-1, capacity),
        "cu_seqlens": pa.array(bounds, pa.int32()).to_numpy(),
        "doc_ids": align_to_segments(pieces["doc_id"].fill_null(0), 0),
        "has_doc_id": align_to_segments(pieces["doc_id"].is_valid(), False),
        "pieces": align_to_segments(pieces["piece"], PADDING),
        "starts": align_to_segments(pieces["start"], 0),
    }


def _save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write an ``.npz`` file, compressing every array except ``input_ids``.

    Token ids compress poorly, whereas positions compress very well.
    """
    with create_file(path) as file, ZipFile(file, "w", compresslevel=1) as archive:
        for name, array in arrays.items():
            archive.compression = ZIP_STORED if name == "input_ids" else ZIP_DEFLATED
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.save(member, array)


def _read_shard_pieces(path: str, shard: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file, np.load(file) as archive:
        input_ids = archive["input_ids"]
        bounds = archive["cu_seqlens"].astype(np.int64)
        doc_ids = pa.array(archive["doc_ids"], mask=~archive["has_doc_id"])
        pieces = archive["pieces"]
        starts = archive["starts"]
    rows, offsets = np.divmod(bounds[:-1], input_ids.shape[1])
    segments = pa.record_batch(
        {
            "doc_id": doc_ids,
            "piece": pieces,
            "start": starts,
            "length": np.diff(bounds),
            "ids": as_binaries(input_ids.astype("<u4").ravel(), bounds),
            "shard": np.full(len(pieces), shard, np.int32),
            "row": rows,
            "offset": offsets,
        }
    )
    for batch_start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
        yield segments[batch_slice].filter(pieces[batch_slice] != PADDING)
