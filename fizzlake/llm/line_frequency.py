"""Boilerplate removal and quality filtering by line frequency, using only DataFrame functions.

Menus, footers and notices repeat across a host's pages. Lines are normalised and hashed, and their
document frequency is computed per host. Lines above the thresholds are removed, and documents with
too little remaining text are rejected. Aggregations run on hashes only. Text is shuffled at most
once, to join it with its removed line numbers, and only if the caller selects a text column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.columns import restore_columns, let, stash_columns
from fizzlake.llm.key_filter import might_match
from fizzlake.llm.text_signals import SIGNALS, SPACE, WORD, with_text_signals
from fizzlake.operators.joins import lookup_join
from fizzlake.operators.sizes import fits_broadcast
from fizzlake.sources.storage import materialize, materialize_result

VERDICT_COLUMNS = (
    "base_failed",
    "n_removed_lines",
    "n_removed_words",
    "depleted",
    "kept",
    "clean_text",
)

_TEXT_KEY = ["host", "text_hash", "text_bytes"]
_LINE_KEY = ["host", "line_hash"]


@dataclass(frozen=True)
class LineRules:
    """Thresholds for ``evaluate_document_quality``.

    A line is removed from a host's documents if it appears in more than ``max_documents`` of them
    and in a fraction greater than ``max_host_share``. The relative threshold prevents an article
    with many revisions on a large host from being removed as boilerplate.
    """

    max_documents: int = 10
    max_host_share: float = 0.005
    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_left: int = 25
    min_percent_left: int = 30


def evaluate_document_quality(
    documents: DataFrame,
    rules: LineRules = LineRules(),
    text_column: str = "text",
    host_column: str = "source",
    prefilter: bool = False,
) -> DataFrame:
    """Add text signals and quality columns, replacing existing columns with the same names.

    - ``base_failed``: the original text has too few words or is too repetitive.
    - ``clean_text``, ``n_removed_lines``, ``n_removed_words``: the text without frequent lines,
      and the number of lines and words removed.
    - ``depleted``: lines were removed, and the remaining word count or percentage is too low.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Line comparison ignores differences in case, whitespace and digit values. Blank lines are never
    removed. Documents are keyed by text rather than id, so duplicate rows and exact copies on a
    host count once and get the same result. Rows with a null host are grouped as one host. Null
    text stays null and fails like empty text. Empty input returns an empty result.

    ``prefilter`` is an optimisation for callers that select a text column and does not affect the
    result. It costs one extra scan but avoids shuffling most texts that have no lines to remove.
    """
    text = F.col(text_column)
    keyed_df = stash_columns(
        documents,
        text=text,
        host=F.xxhash64(host_column),
        text_hash=F.xxhash64(text),
        text_bytes=F.coalesce(F.octet_length(text), F.lit(0)),
    )
    removals_df = materialize_result(
        documents.sparkSession, lambda: _removals(keyed_df, rules)
    )
    df = _with_signals_and_removals(keyed_df, removals_df, prefilter)

    n_words = F.col("n_words")
    n_removed = F.coalesce("removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_left = n_words - n_removed
    is_too_short = (n_left < rules.min_words_left) | (
        100 * n_left < rules.min_percent_left * n_words
    )
    is_depleted = (n_removed > 0) & is_too_short
    output_cols = (
        base_failed,
        F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast("long"),
        n_removed,
        is_depleted,
        ~base_failed & ~is_depleted,
        _remove_lines(F.col("text"), F.col("removed_lines")),
    )
    quality_df = df.withColumns(dict(zip(VERDICT_COLUMNS, output_cols)))
    return restore_columns(quality_df, documents, [*SIGNALS, *VERDICT_COLUMNS])


def drop_low_quality(
    documents: DataFrame,
    rules: LineRules = LineRules(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return rows passing ``evaluate_document_quality``, with the input schema and cleaned text."""
    input_df = stash_columns(
        documents, text=F.col(text_column), source=F.col(host_column)
    )
    filtered_df = evaluate_document_quality(input_df, rules, prefilter=True).filter(
        "kept"
    )
    return restore_columns(
        filtered_df, documents, replacing={text_column: "clean_text"}
    )


def _with_signals_and_removals(
    keyed_df: DataFrame, removals_df: DataFrame, prefilter: bool
) -> DataFrame:
    def join_removals(df: DataFrame) -> DataFrame:
        return lookup_join(with_text_signals(df), removals_df, _TEXT_KEY, keys_from=df)

    if not prefilter or fits_broadcast(removals_df):
        return join_removals(keyed_df)
    is_candidate = might_match(removals_df, _TEXT_KEY)
    unmatched_df = with_text_signals(keyed_df.filter(~is_candidate))
    return join_removals(keyed_df.filter(is_candidate)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _removals(keyed_df: DataFrame, rules: LineRules) -> DataFrame:
    """Return the line numbers and word count to remove for each affected (host, text) pair."""
    lines_df = materialize(_hashed_lines(keyed_df))
    doc_count = F.count_distinct("text_hash", "text_bytes")
    host_counts = lines_df.groupBy("host").agg(doc_count.alias("host_texts"))
    large_hosts = materialize(
        host_counts.filter(F.col("host_texts") > rules.max_documents)
    )
    doc_frequencies = lines_df.groupBy(*_LINE_KEY).agg(doc_count.alias("texts"))
    candidates = materialize(
        doc_frequencies.filter(F.col("texts") > rules.max_documents)
    )
    exceeds_share = F.col("texts") > rules.max_host_share * F.col("host_texts")
    frequent_df = (
        lookup_join(candidates, large_hosts, ["host"], "inner")
        .filter(exceeds_share)
        .select(*_LINE_KEY)
    )
    removed_df = lookup_join(
        lines_df, materialize(frequent_df), _LINE_KEY, "semi"
    ).distinct()
    return removed_df.groupBy(*_TEXT_KEY).agg(
        F.collect_list("line_no").alias("removed_lines"),
        F.sum("words").alias("removed_words"),
    )


def _hashed_lines(df: DataFrame) -> DataFrame:
    lines_df = df.select(
        *_TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Skip single spaces: they are by far the most common whitespace and need no replacement.
    collapsed = F.trim(F.regexp_replace("line", rf"{SPACE}{{2,}}|[\x09-\x0D]", " "))
    normalized_line = F.regexp_replace(F.lower(collapsed), "[0-9]+", "0")
    normalized_df = lines_df.filter(F.col("line").rlike(WORD)).withColumn(
        "line", normalized_line
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    return normalized_df.select(
        *_TEXT_KEY,
        "line_no",
        F.xxhash64("line").alias("line_hash"),
        (n_spaces + 1).alias("words"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
