import random
import string
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from fizzlake.llm.byte_bpe import ByteBpe
from fizzlake.llm.chunks import SPLIT_PATTERN
from fizzlake.llm.queries import MULTILINGUAL_RANKS, byte_bpe_round_trip
from fizzlake.llm.tokenizer import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    create_documents_df,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("shared_word_bytes", [0, 10**6])
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, library, shared_word_bytes
):
    rng = random.Random(shared_word_bytes)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    documents = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n)))
        for n in range(150)
        for fragments in (EDGE_CASE_FRAGMENTS, tokens)
    ]
    documents_df = create_documents_df(spark, documents)
    encoded_df = vocabulary.encode(documents_df, shared_word_bytes=shared_word_bytes)
    texts = [(doc_id, text or "") for doc_id, text in documents]
    assert_rows_equal(
        encoded_df.withColumn("decoded", vocabulary.decode(F.col("ids"))),
        [
            (doc_id, library.encode_ordinary(text), text.encode())
            for doc_id, text in texts
        ],
    )


def test_splitting_long_words_preserves_token_ids(spark, vocabulary, library):
    rng = random.Random(1)
    ideographs = list(map(chr, range(0x4E00, 0x5200)))
    alphabets = [
        (string.ascii_lowercase, 100_000),
        (ideographs, 10_000),
        ("ACGT", 5000),
    ]
    alphabets += [
        (string.digits, 2000),
        (string.punctuation, 2000),
        (["the", "ing", "é"], 2000),
    ]
    words = ["".join(rng.choices(alphabet, k=length)) for alphabet, length in alphabets]
    encoded_df = vocabulary.encode(create_documents_df(spark, enumerate(words)))
    assert_rows_equal(encoded_df, list(enumerate(map(library.encode_ordinary, words))))


def test_encode_preserves_order_of_block_local_and_shared_words(
    spark, vocabulary, library
):
    templates = [
        "{} and so on",
        "and so {} on",
        "and so on {}",
        "{0} {0} {0}",
        "{}",
        "",
        "and",
    ]
    partitions = [
        [template.format(word) for template in templates]
        for word in ("zyzzyva", "Ærøskøbing")
    ]
    first_df, second_df = (
        create_documents_df(spark, enumerate(texts)).coalesce(1) for texts in partitions
    )
    expected = [
        row
        for texts in partitions
        for row in enumerate(map(library.encode_ordinary, texts))
    ]
    assert_rows_equal(vocabulary.encode(first_df.union(second_df)), expected)


def test_all_null_or_empty_texts_encode_to_empty_arrays(spark, vocabulary):
    encoded_df = vocabulary.encode(create_documents_df(spark, [(1, None), (2, "")]))
    assert_rows_equal(encoded_df, [(1, []), (2, [])])


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [([lead_byte_id],), ([-1, 10**6, None],), (None,)], "ids array<int>"
    )
    decoded_df = ids_df.select(vocabulary.decode(F.col("ids")))
    assert_rows_equal(decoded_df, [(b"\xc3",), ("�".encode() * 3,), (None,)])


def test_empty_input_returns_empty_result_without_shuffle(spark, vocabulary):
    encoded_df = vocabulary.encode(create_documents_df(spark, []))
    assert encoded_df.isEmpty()
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_rejects_vocabulary_with_token_unreachable_by_merges(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    with pytest.raises(ValueError, match="abc"):
        ByteBpe(ranks).encode_word(F.col("word"))


def test_sample_documents_round_trip(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(byte_bpe_round_trip(spark, sample_dir), expected)
