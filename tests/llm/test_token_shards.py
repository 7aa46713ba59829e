from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fizzlake.llm.best_fit import best_fit_decreasing
from fizzlake.llm.queries import END_OF_TEXT, stored_token_pieces
from fizzlake.llm.token_shards import (
    PADDING,
    ShardLayout,
    read_token_pieces,
    write_token_shards,
)
from fizzlake.llm.tokenizer import ByteLevelTokenizer, token_pieces, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    PIECE_COLUMNS,
    checksum_pieces,
    create_documents_df,
    get_validated_sequence_lengths,
    make_edge_case_documents,
    compute_expected_pieces,
    read_sample_rows,
)
from tests.support import assert_rows_equal

LAYOUT = ShardLayout(end_id=END_OF_TEXT, pad_id=7, capacity=100, text_bytes=100_000)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_chunked_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("blanks", [255, 256, 257, 258, 513, 1_100_000])
def test_long_whitespace_runs_match_reference_tokenizer(tokenizer, library_ids, blanks):
    text = "a" + "\n" * blanks + "b" + "\n" * (blanks % 1000)
    assert tokenizer.encode(pa.array([text])).values.to_numpy().tolist() == library_ids(
        text
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def test_splits_only_oversized_documents_with_remainder_first(spark, tokenizer):
    documents_df = create_documents_df(
        spark, [(word_count, " a" * word_count) for word_count in (0, 3, 4, 7)]
    )
    assert_rows_equal(
        token_pieces(documents_df, tokenizer, 4, end_id=0).drop("ids"),
        [
            (0, 0, 0, 1),
            (3, 0, 0, 4),
            (4, 0, 0, 1),
            (4, 1, 1, 4),
            (7, 0, 0, 4),
            (7, 1, 4, 4),
        ],
    )


@given(st.integers(1, 40), st.lists(st.integers(0, 1000)))
def test_segment_tree_best_fit_matches_brute_force(capacity, raw_lengths):
    lengths = [length % (capacity + 1) for length in raw_lengths]
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    packing = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(packing.loads) == sorted(loads)
    assert get_validated_sequence_lengths(
        zip(packing.bins, packing.offsets, lengths), capacity
    ) == [*packing.loads]


def test_shards_store_all_token_ids_with_segments_and_positions(
    spark, tokenizer, library_ids, tmp_path
):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    shards_df = write_token_shards(documents_df, tokenizer, str(tmp_path), LAYOUT)
    expected = compute_expected_pieces(
        make_edge_case_documents(), library_ids, LAYOUT.capacity, END_OF_TEXT
    )
    assert_rows_equal(
        read_token_pieces(shards_df).select(*PIECE_COLUMNS, "ids"), expected
    )
    assert shards_df.count() == len(list(tmp_path.glob("*.npz"))) > 1
    for file in tmp_path.glob("*.npz"):
        shard = dict(np.load(file))
        ids = shard["input_ids"]
        positions = shard["position_ids"]
        assert ids.dtype == np.uint16 and ids.shape == positions.shape == (
            len(ids),
            100,
        )
        assert set(range(0, ids.size + 1, 100)) <= set(shard["cu_seqlens"])
        segments = zip(shard["pieces"], pairwise(shard["cu_seqlens"]), strict=True)
        for piece, (start, stop) in segments:
            assert positions.flat[start:stop].tolist() == list(range(stop - start))
            assert piece != PADDING or set(ids.flat[start:stop]) == {LAYOUT.pad_id}


def test_large_token_ids_use_32_bits(spark, tokenizer, tmp_path):
    layout = ShardLayout(end_id=70_000, pad_id=0, capacity=2)
    write_token_shards(
        create_documents_df(spark, [(1, "")]), tokenizer, str(tmp_path), layout
    )
    assert np.load(tmp_path / "shard-000000.npz")["input_ids"].tolist() == [[70_000, 0]]


def test_empty_input_writes_no_shards(spark, tokenizer, tmp_path):
    shards_df = write_token_shards(
        create_documents_df(spark, []), tokenizer, str(tmp_path), LAYOUT
    )
    assert shards_df.isEmpty() and read_token_pieces(shards_df).isEmpty()


def test_sample_documents_round_trip(spark, sample_dir, library_ids):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    actual_df = stored_token_pieces(spark, sample_dir).select(
        *PIECE_COLUMNS, "ids_crc32"
    )
    assert_rows_equal(
        actual_df,
        checksum_pieces(
            compute_expected_pieces(documents, library_ids, 2048, END_OF_TEXT)
        ),
    )
