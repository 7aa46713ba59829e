import random
import re
from collections import Counter

from fizzlake.llm.line_frequency import (
    LineRules,
    drop_low_quality,
    evaluate_document_quality,
)
from fizzlake.llm.queries import line_frequency_verdicts
from fizzlake.llm.text_signals import SIGNALS, with_text_signals
from fizzlake.specs import build_spec_sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

SCHEMA = "doc_id long, text string, source string"
RULES = LineRules(max_documents=2)


def compute_expected_signals(text: str) -> tuple[int, ...]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def test_text_signals_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "#", "😀", " ", " ", " ", "\n", "\r\n", "\xa0"]
    documents = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    result_df = with_text_signals(create_documents_df(spark, documents)).where(
        "n_repeat_words >= 0"
    )
    expected = [
        (doc_id, *compute_expected_signals(text or "")) for doc_id, text in documents
    ]
    assert_rows_equal(result_df.select("doc_id", *SIGNALS), expected)


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark, no_broadcast
):
    notice = generate_text("notice", 60, line_words=60)
    rows = [
        (1, f"Page 1 of 9\n\n{generate_text(1, 60)}\n{notice}", "a"),
        (2, f"{generate_text(2, 60)}\n  PAGE\t22  of 9\r\n{notice}", "a"),
        (3, f"page 3 of 9\n{notice}\n{generate_text(3, 10)}\npage 4 of 9", "a"),
        (4, f"page 3 of 9\n{generate_text(4, 60)}", "b"),
    ]
    quality_df = evaluate_document_quality(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), RULES
    )
    assert_rows_equal(
        quality_df.select(
            "doc_id", "n_removed_lines", "n_removed_words", "kept", "clean_text"
        ),
        [
            (1, 2, 64, True, f"\n{generate_text(1, 60)}"),
            (2, 2, 64, True, generate_text(2, 60)),
            (3, 3, 68, False, generate_text(3, 10)),
            (4, 0, 0, True, rows[3][1]),
        ],
    )


def test_line_is_removed_only_above_max_host_share(spark):
    rows = [(n, generate_text(n, 60) + "\nfooter" * (n < 3), "a") for n in range(10)]
    documents_df = spark.createDataFrame(rows, SCHEMA)
    for share, expected_count in ((0.3, 0), (0.29, 3)):
        quality_df = evaluate_document_quality(
            documents_df, LineRules(max_documents=2, max_host_share=share)
        )
        assert quality_df.where("n_removed_lines = 1").count() == expected_count


def test_counts_duplicates_once_and_handles_edge_case_rows(spark):
    duplicate_rows = [(n % 3 or None, generate_text("copy", 60), "a") for n in range(9)]
    null_host_rows = [
        (n, f"{generate_text(n, 60)}\nfooter", None) for n in (10, 11, 12)
    ]
    long_rows = [(20, generate_text("long", 30_000), "a")]
    low_quality_rows = [
        (30, None, "a"),
        (31, "", None),
        (32, generate_text(32, 49), "a"),
        (33, "go on " * 40, "a"),
    ]
    documents_df = spark.createDataFrame(
        duplicate_rows + null_host_rows + long_rows + low_quality_rows, SCHEMA
    )
    filtered_df = drop_low_quality(add_conflicting_columns(documents_df), RULES)
    assert filtered_df.columns == add_conflicting_columns(documents_df).columns
    cleaned_rows = [(n, generate_text(n, 60), None) for n in (10, 11, 12)]
    assert_rows_equal(
        filtered_df.select(documents_df.columns),
        duplicate_rows + cleaned_rows + long_rows,
    )


def test_prefilter_does_not_change_results(spark, no_broadcast):
    rows = [
        (n, generate_text(n, 60) + "\nfooter" * (n % 4 == 0), "ab"[n % 2])
        for n in range(100, 140)
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in make_edge_case_documents()
    ] + rows[:2]
    documents_df = spark.createDataFrame(rows, SCHEMA)
    prefiltered_df = evaluate_document_quality(documents_df, RULES, prefilter=True)
    assert "Union" in get_physical_plan(prefiltered_df)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(prefiltered_df))
    assert_rows_equal(
        prefiltered_df,
        list(map(tuple, evaluate_document_quality(documents_df, RULES).collect())),
    )


def test_empty_input_returns_empty_result(spark):
    assert evaluate_document_quality(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_quality_results_match_sql_and_use_no_python_udfs(spark, sample_dir):
    quality_df = line_frequency_verdicts(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(quality_df))
    signals_df = quality_df.select("doc_id", *SIGNALS, "base_failed")
    assert_matches_sql(signals_df, sample_dir, build_spec_sql("text_signals"))
