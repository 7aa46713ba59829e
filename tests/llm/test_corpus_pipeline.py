import pytest

import corpus_pipeline
from fizzlake.sources.inputs import input_path
from fizzlake.sources.storage import materialize
from tests.llm.corpus import (
    PIECE_COLUMNS,
    checksum_pieces,
    make_edge_case_documents,
    compute_expected_pieces,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nall rights reserved"


def test_each_stage_processes_previous_stage_output(spark, library_ids):
    articles = [(n, generate_text(n, 90)) for n in range(100, 112)]
    near_duplicate = (200, generate_text(100, 90) + " and more")
    documents = (
        make_edge_case_documents()
        + [(n, text + FOOTER) for n, text in articles]
        + [near_duplicate]
    )
    rows = [(n, text, "en" if n else None, n and "a", None) for n, text in documents]
    documents_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))

    identified = [row for row in documents if row[0] not in (1, 2, 3)]
    cleaned = [
        (n, text.removesuffix(FOOTER)) for n, text in identified if n not in (4, -8, 9)
    ]
    deduplicated = [row for row in set(cleaned) if row[0] not in (6, 200)]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages, [identified, cleaned, deduplicated], strict=True
    ):
        filtered_df = materialize(stage(spark, documents_df, ""))
        assert filtered_df.dtypes == documents_df.dtypes
        assert_rows_equal(filtered_df.select("doc_id", "text"), expected)
        documents_df = filtered_df
    assert_rows_equal(
        documents_df.select("n_chars"), [(len(text),) for _, text in deduplicated]
    )
    packing_plan_df = pack_stage(spark, documents_df, "").select(
        *PIECE_COLUMNS, "ids_crc32"
    )
    assert_rows_equal(
        packing_plan_df,
        checksum_pieces(compute_expected_pieces(deduplicated, library_ids, 2048, 0)),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 60), None, None, None)]], ids=["empty", "bare"]
)
def test_pipeline_runs_on_unlabelled_input(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        input_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
