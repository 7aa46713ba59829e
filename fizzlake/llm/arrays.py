"""Task-local helpers for ragged arrays, represented as flat values and row start offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, which bounds its memory usage.
BLOCK_BYTES = 8 * 1024 * 1024


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the byte size of their ``text`` column, keeping rows intact."""
    for batch in batches:
        for start, stop in block_bounds(batch["text"], block_bytes):
            yield batch[start:stop]
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, as a reused worker would retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Return the half-open ``(start, stop)`` row range of each block of texts."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // block_bytes
    return pairwise(run_offsets(block_ids).tolist())


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null texts."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def as_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy view of a ragged array's values, with one binary value per row."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of identical keys. All ``keys`` must have the same length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's index within its row of a ragged array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums
