import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fizzlake.llm.queries import PIECE_VOCABULARY, word_piece_counts
from fizzlake.llm.tokenizer import vocabulary_path
from fizzlake.llm.word_pieces import (
    WordPieceAutomaton,
    count_word_pieces,
    read_vocabulary,
)
from tests.llm.corpus import (
    Document,
    create_documents_df,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.support import assert_rows_equal

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=5)
)


@pytest.fixture(scope="module")
def vocabulary() -> list[str]:
    return read_vocabulary(vocabulary_path(PIECE_VOCABULARY))


def get_reference_token_counts(
    vocabulary: list[str], documents: list[Document]
) -> list[tuple]:
    token_ids = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**9))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = ((doc_id, tokenizer.encode(text or "")) for doc_id, text in documents)
    return [
        (doc_id, len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0))
        for doc_id, enc in encodings
    ]


def count_greedy_pieces(pieces: set[str], word: str, prefix: str = "") -> int | None:
    if not word:
        return 0
    match_ends = (
        end for end in range(len(word), 0, -1) if prefix + word[:end] in pieces
    )
    suffix_count = (
        count_greedy_pieces(pieces, word[end:], "##")
        if (end := next(match_ends, 0))
        else None
    )
    return None if suffix_count is None else 1 + suffix_count


@given(
    st.sets(PIECES, min_size=8),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=9),
)
def test_automaton_counts_match_greedy_reference(pieces, words):
    for vocab in (pieces, pieces | {"a", "b", "##a", "##b"}):
        count_pieces = WordPieceAutomaton(vocab).count
        assert [count_pieces(word) for word in words] == [
            count_greedy_pieces(vocab, word) for word in words
        ]


def test_handles_edge_case_documents_and_very_long_word(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "\n".join(["a", "abab", "##abab", "##abc", "one", "'"])
    )
    pieces = read_vocabulary(f"{tmp_path}/vocab.txt")
    *other_documents, (long_doc_id, long_word) = make_edge_case_documents()
    expected = get_reference_token_counts(pieces, other_documents) + [
        (long_doc_id, 1, len(long_word) // 4, 0)
    ]
    assert_rows_equal(
        count_word_pieces(
            create_documents_df(spark, make_edge_case_documents()), pieces
        ),
        expected,
    )


def test_empty_input_returns_empty_result(spark):
    assert count_word_pieces(create_documents_df(spark, []), ["a"]).isEmpty()


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir, vocabulary):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        word_piece_counts(spark, sample_dir),
        get_reference_token_counts(vocabulary, documents),
    )
