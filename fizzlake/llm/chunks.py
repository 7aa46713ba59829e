"""Dictionary-encode texts as chunks, so each distinct chunk is split and encoded once per block.

No match of the byte-level split pattern crosses from non-whitespace into whitespace. Texts can
therefore be split at those boundaries, and the chunks tokenized independently or in any order.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fizzlake.llm.arrays import (
    as_binaries,
    as_lists,
    flatten_text_bytes,
    lengths_to_offsets,
)

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, the second-to-last byte of any non-ASCII whitespace character is one of these.
_BEFORE_END_OF_SPACE = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class Chunks:
    """The chunks of a block of non-null texts. ``runs`` contains each distinct chunk once."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_text_bytes(texts)
        is_boundary = _split_point_mask(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = as_binaries(data, bounds).dictionary_encode()
        self._codes = encoded.indices
        self._text_offsets = np.searchsorted(bounds, offsets)

        distinct, self._bounds = flatten_text_bytes(encoded.dictionary)
        run_bounds = self._bounds[~_split_point_mask(distinct)[self._bounds]]
        self.runs = [
            distinct[start:end].tobytes().decode()
            for start, end in pairwise(run_bounds)
        ]

    def spell_out(self, tokens: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Reconstruct each text's tokens from the runs' ordered tokens and their byte lengths."""
        distinct_chunk_tokens = as_lists(
            tokens, np.searchsorted(lengths_to_offsets(lengths), self._bounds)
        )
        chunk_tokens = distinct_chunk_tokens.take(self._codes)
        return as_lists(
            chunk_tokens.values, chunk_tokens.offsets.to_numpy()[self._text_offsets]
        )


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Mark offsets where a space or newline follows a character known not to be whitespace."""
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[spaces - 1]
    maybe_whitespace = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], _BEFORE_END_OF_SPACE
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[spaces[(prev_bytes > ord(" ")) & ~maybe_whitespace]] = True
    return mask
