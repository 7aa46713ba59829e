"""Count WordPiece tokens in linear time, without materializing the tokens.

Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece Tokenization" (EMNLP 2021). The vocabulary
is a trie. When a character has no edge, greedy longest-match would emit some tokens and continue
with the remaining suffix. Each node stores that token count (its failure pops) and a failure link
to the suffix's node, so no character is read twice.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from fizzlake.llm.arrays import row_sums, text_blocks
from fizzlake.llm.columns import select_id_and_text, schema_with_doc_id

CONTINUATION_PREFIX = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# As in BERT, split on whitespace and treat each punctuation mark as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_SENTENCEPIECE_START = "\N{LOWER ONE EIGHTH BLOCK}"

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces rather than continuation pieces. It can start a word
    with any of its single-character pieces, so these are also added as word-initial pieces.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(_SENTENCEPIECE_START):
            pieces.add(piece.lstrip(_SENTENCEPIECE_START))
        else:
            pieces.add(CONTINUATION_PREFIX + piece)
            pieces.update(piece if len(piece) == 1 else ())
    return sorted(pieces - {""})


class WordPieceAutomaton:
    """A vocabulary trie with a failure link and a failure pop count at each node."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _INSIDE_WORD, 1
                else:
                    self._link(parent, character, node)
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the token count of a non-empty word, or None if greedy matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, n_tokens = _WORD_START, 0
        for character in word:
            while (child := edges[node].get(character)) is None:
                n_tokens += pops[node]
                if (node := links[node]) == _NO_LINK:
                    return None
            node = child
        while node != _INSIDE_WORD:
            n_tokens += pops[node]
            if (node := links[node]) == _NO_LINK:
                return None
        return n_tokens

    def tally(self, text: str) -> tuple[int, int, int]:
        """Count words, tokens and unknown words. An unknown word counts as one token."""
        n_words = n_tokens = n_unknown = 0
        for piece_count in map(self.count, _WORD_PATTERN.findall(text)):
            n_words += 1
            n_tokens += piece_count or 1
            n_unknown += piece_count is None
        return n_words, n_tokens, n_unknown

    def _insert(self, piece: str) -> int:
        node = _INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, parent: int, character: str, node: int) -> None:
        """Set the failure link and pop count by following the parent's links to a matching edge."""
        suffix_node = self._links[parent]
        pop_count = self._pops[parent]
        while suffix_node != _NO_LINK and character not in self._edges[suffix_node]:
            suffix_node, pop_count = (
                self._links[suffix_node],
                pop_count + self._pops[suffix_node],
            )
        if suffix_node != _NO_LINK:
            self._links[node], self._pops[node] = (
                self._edges[suffix_node][character],
                pop_count,
            )


def count_word_pieces(
    documents_df: DataFrame,
    vocabulary: Iterable[str],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Matching is case-sensitive, with no word length limit. Null or empty text has zero counts. IDs
    are passed through, so they may be null or duplicated. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts_df = select_id_and_text(documents_df, id_column, text_column)
    automaton = texts_df.sparkSession.sparkContext.broadcast(
        WordPieceAutomaton(vocabulary)
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            chunks = pc.ascii_split_whitespace(block["text"])
            encoded = chunks.flatten().dictionary_encode()
            unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
            chunk_counts = np.array(
                list(map(automaton.value.tally, unique_chunks)), np.int64
            )
            indices, offsets = encoded.indices.to_numpy(), chunks.offsets.to_numpy()
            doc_counts = (
                row_sums(counts[indices], offsets) for counts in chunk_counts.T
            )
            yield pa.record_batch(
                [block["doc_id"], *doc_counts], ["doc_id", *COUNT_COLUMNS]
            )

    fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return texts_df.mapInArrow(count_pieces, schema_with_doc_id(texts_df, fields))
