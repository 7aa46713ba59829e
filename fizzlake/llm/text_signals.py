"""Per-document text quality signals, computed as column expressions without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.columns import restore_columns, stash_columns
from fizzlake.operators.columns import add_pushdown_barrier

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_signals(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add quality signal counts for each document, replacing any columns with the same names.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their code points.
    - ``n_symbols``: characters that are typical of markup and spam.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by word trigrams that occur more than once.

    All counts are zero for null or empty text. The output has one row per input row.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = stash_columns(documents, text=F.coalesce(text_column, F.lit("")))
    df = df.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), 0))
    df = df.withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    )
    df = df.withColumn("windows", _sorted_windows(words))
    df = df.withColumn("repeat_starts", _repeat_starts(F.col("windows")))
    counts = (
        F.size(words),
        F.length(F.array_join(words, "")),
        F.regexp_count(text, F.lit(SYMBOL)),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _count_covered_words(F.col("repeat_starts")),
    )
    signals = df.withColumns(
        {name: count.cast("long") for name, count in zip(SIGNALS, counts)}
    )
    return restore_columns(add_pushdown_barrier(signals, *SIGNALS), documents, SIGNALS)


def _sorted_windows(words: Column) -> Column:
    """Return each word window's hash and start index, sorted so that duplicates are adjacent."""

    def hash_window(first_word: Column, start: Column) -> Column:
        next_words = (words[start + step] for step in range(1, WINDOW_WORDS))
        return F.struct(
            F.xxhash64(first_word, *next_words).alias("hash"), start.alias("start")
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    return F.sort_array(F.transform(first_words, hash_window))


def _repeat_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        before = F.get(windows, index - 1)
        after = F.get(windows, index + 1)
        return (window["hash"] == before["hash"]) | (window["hash"] == after["hash"])

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )
