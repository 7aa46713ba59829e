"""Tokenize documents and split them losslessly into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fizzlake.llm.arrays import (
    as_binaries,
    lengths_to_offsets,
    positions_within_rows,
    text_blocks,
)
from fizzlake.llm.chunks import SPLIT_PATTERN, Chunks
from fizzlake.llm.columns import select_id_and_text, schema_with_doc_id

# tokenizer.json maps these bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Equivalent to SPLIT_PATTERN, but consumes whitespace in fixed-size strides. Otherwise tiktoken's
# regex engine would overflow its stack on a run of a million spaces.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*\s+(?!\S)"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """Byte-level BPE tokenizer that matches the ``tokenizers`` library's ids but is much faster.

    Each distinct chunk in a block is encoded once with tiktoken. Special token strings in the
    input are treated as ordinary text.
    """

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelTokenizer":
        """Load a GPT-2-style tokenizer.json. Executors don't need the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or config["normalizer"]
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        merged_ids = [model["vocab"][token] for token in merged_tokens]
        if merged_ids != sorted(set(merged_ids)):
            raise ValueError(f"The ids of {path} are not in the order of its merges")
        tokens = [*char_to_byte, *merged_tokens]
        return cls(
            {
                bytes(map(char_to_byte.get, token)): model["vocab"][token]
                for token in tokens
            }
        )

    @property
    def largest_id(self) -> int:
        return max(self.ranks.values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = Chunks(texts)
        runs = [
            self._encoding.encode_to_numpy(run, disallowed_special=())
            for run in chunks.runs
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *runs])
        return chunks.spell_out(ids, self._token_bytes[ids])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_level",
            pat_str=_STRIDING_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.largest_id + 1, np.int32)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return lengths


def token_pieces(
    documents: DataFrame,
    tokenizer: ByteLevelTokenizer,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``capacity``.

    Only documents that exceed ``capacity`` are split, and only their first piece may be shorter
    than it. Each row has ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in
    the document, its ``length``, and the token ``ids`` as bytes of the NumPy dtype ``id_type``.

    Null or empty text produces one piece containing only ``end_id``. Document ids are passed
    through, so they may be null or duplicated. Other columns are ignored, and empty input produces
    no pieces.
    """
    if capacity < 1 or max(end_id, tokenizer.largest_id) > np.iinfo(id_type).max:
        raise ValueError(
            f"The capacity must be positive, and all ids must fit {id_type}"
        )
    texts = select_id_and_text(documents, id_column, text_column)
    tokenizer_bc = texts.sparkSession.sparkContext.broadcast(
        ByteLevelTokenizer(tokenizer.ranks)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            encoded = tokenizer_bc.value.encode(block["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(id_type), offsets[1:], end_id
            )
            extra_pieces, remainders = np.divmod(
                np.diff(offsets).astype(np.int64), capacity
            )
            doc_indices = np.repeat(np.arange(len(block)), extra_pieces + 1)
            pieces = positions_within_rows(extra_pieces + 1)
            first_lengths = remainders[doc_indices] + 1
            lengths = np.where(pieces == 0, first_lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "piece": pieces.astype(np.int32),
                    "start": first_lengths + pieces * capacity - lengths,
                    "length": lengths,
                    "ids": as_binaries(ids, lengths_to_offsets(lengths)),
                }
            )

    fields = "piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema_with_doc_id(texts, fields))
