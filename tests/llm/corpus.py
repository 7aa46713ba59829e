"""Small test corpora and related helpers. All text is synthetic."""

import random
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.sources.inputs import input_path

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_input_0 a.b `odd` bucket component_id count evidence fingerprint group hash host id ids item "
    "kept keys Language length n_tokens n_words node offset piece rank score shard size slot words"
).split()

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ),
    *(
        "'s",
        "'ll",
        "'",
        "the",
        "aaa",
        "ing",
        "É",
        "é",
        "ß",
        "12",
        "٣",
        ".",
        "!!",
        "#",
        "日本語",
    ),
    *("😀", "e\u0301", "<|endoftext|>"),
]
PIECE_COLUMNS = ["doc_id", "piece", "start", "length"]


def generate_text(seed: object, n_words: int, line_words: int = 20) -> str:
    """Generate deterministic random text. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents with null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, generate_text("twice", 60)),
        (5, generate_text("twice", 60)),
        (6, generate_text("twice", 60)),
        (7, generate_text("first of an id", 70)),
        (7, generate_text("second of an id", 70)),
        (None, generate_text("no id", 80)),
        (-8, "Ünïcödé 😀 日本語\xa0text's  <|endoftext|>\x00 ends\n\n"),
        (2**62, generate_text("long", 30_000)),
        (9, "ab" * 50_000),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    return add_conflicting_columns(
        spark.createDataFrame(list(documents), "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(input_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_validated_sequence_lengths(
    placements: Iterable[tuple[object, int, int]], capacity: int
) -> list[int]:
    """Return sequence lengths from (sequence, offset, length) rows, asserting no gap, overlap or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return list(sequence_lengths.values())


def compute_expected_pieces(
    documents: Iterable[Document], encode: Callable, capacity: int, eos_token_id: int
) -> list[tuple]:
    """Return each piece's ``PIECE_COLUMNS`` values and token IDs as little-endian 32-bit integers."""
    pieces = []
    for doc_id, text in documents:
        token_ids = [*encode(text), eos_token_id]
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, stop - capacity)
            packed_ids = struct.pack(f"<{stop - start}I", *token_ids[start:stop])
            pieces.append((doc_id, piece_index, start, stop - start, packed_ids))
    return pieces


def checksum_pieces(pieces: list[tuple]) -> list[tuple]:
    return [(*piece, zlib.crc32(packed_ids)) for *piece, packed_ids in pieces]
