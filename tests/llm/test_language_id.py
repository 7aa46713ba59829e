import numpy as np
import pytest
from pyspark.sql import functions as F

from fizzlake.llm import language_id
from fizzlake.llm.language_id import (
    EvidenceFusionConfig,
    drop_unidentified,
    identify_languages,
)
from fizzlake.llm.language_model import LanguageModel
from fizzlake.llm.queries import corpus_languages, read_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string, declared string"
# Two symmetric synthetic languages, and an ambiguous word that is equally likely in both.
GERMAN = "ddd " * 20
FRENCH = "fff " * 20
EITHER = "ooo"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    training_rows = [
        (GERMAN + EITHER, "de"),
        (FRENCH + EITHER, " FR"),
        (FRENCH + EITHER, "fr"),
    ]
    training_rows += [(None, "es"), ("", "es"), ("xxx", None)]
    return LanguageModel.fit(
        spark.createDataFrame(training_rows, "text string, lang string")
    )


def run_language_id(spark, model, rows):
    documents_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    fusion_config = EvidenceFusionConfig(
        markup_trust=0.8, suffix_trust=0.6, prior_strength=2
    )
    return identify_languages(
        documents_df, model, fusion_config, declared_column="declared"
    )


def test_markup_and_domain_suffix_multiply_odds_but_unambiguous_text_dominates(
    spark, model
):
    rows = [
        (1, EITHER, None, "FR"),
        (2, EITHER, "b.fr", None),
        (3, EITHER, "c.de", "fr"),
        (4, FRENCH, "d.de", "de"),
    ]
    balancing_rows = [
        (0, EITHER, None, "de"),
        (0, EITHER, "b.de", "xx"),
        (0, EITHER, "c.fr", "de"),
    ]
    result_df = run_language_id(
        spark, model, rows + balancing_rows + [(0, GERMAN, "d.fr", "fr")]
    )
    assert_rows_equal(
        result_df.where("doc_id > 0").select(
            "doc_id", "language", F.round("confidence", 5)
        ),
        [(1, "fr", 0.9), (2, "fr", 0.8), (3, "fr", round(9 / 13, 5)), (4, "fr", 1.0)],
    )


def test_host_prior_backs_off_to_domain_then_corpus(spark, model, no_broadcast):
    rows = [(0, FRENCH, "www.a.co.uk", None)] * 6 + [(0, GERMAN, "b.co.uk", None)] * 6
    hosts = ["WWW.a.co.uk", "new.b.co.uk", "c.co.uk"]
    rows += [(n, EITHER, host, None) for n, host in enumerate(hosts, 1)]
    result_df = run_language_id(spark, model, rows).where("doc_id > 0")
    assert_rows_equal(
        result_df.select("doc_id", "language", F.round("confidence", 5), "kept"),
        [(1, "fr", 0.875, True), (2, "de", 0.875, True), (3, "de", 0.5, False)],
    )


def test_classifies_edge_case_rows_and_drops_unidentified(spark, model):
    valid_rows = [(1, GERMAN, "a", None)] * 2 + [(None, FRENCH * 30_000, None, None)]
    unidentifiable_rows = [
        (2, text, "a", "de") for text in (None, "", " 12 !? ", "совсем другой язык")
    ]
    result_df = run_language_id(spark, model, valid_rows + unidentifiable_rows).select(
        "doc_id", "language", "kept"
    )
    assert_rows_equal(
        result_df,
        [(1, "de", True)] * 2 + [(None, "fr", True)] + [(2, "und", False)] * 4,
    )
    documents_df = add_conflicting_columns(
        spark.createDataFrame(valid_rows + unidentifiable_rows, SCHEMA)
    )
    assert_rows_equal(
        drop_unidentified(documents_df, model), list(map(tuple, documents_df.head(3)))
    )


def test_handles_empty_input_and_empty_model(spark, model):
    assert run_language_id(spark, model, []).isEmpty()
    empty_model = LanguageModel.fit(
        spark.createDataFrame([], "text string, lang string")
    )
    result_df = run_language_id(
        spark, empty_model, [(1, GERMAN, None, None), (2, "42", None, None)]
    )
    assert_rows_equal(
        result_df.select("doc_id", "language", "kept"),
        [(1, "und", True), (2, "und", False)],
    )


def test_extracts_host_declared_language_and_visible_text(spark):
    pages = [
        (
            "HTTPS://me@Shop.A.de.:80/x?y=b.fr",
            "<HTML dir=ltr LANG='de-AT'><p>a&amp;b</p>",
        ),
        (
            "no address",
            '<html data-lang="fr">a<script>"<p>b"</script><!-- <p>c --> 1 < 2<style>d',
        ),
        (None, None),
    ]
    result_df = spark.createDataFrame(pages, "url string, html string").select(
        language_id.extract_host(F.col("url")),
        language_id.extract_declared_language(F.col("html")),
        F.replace(language_id.extract_visible_text(F.col("html")), F.lit(" ")),
    )
    assert_rows_equal(
        result_df, [("shop.a.de", "de", "ab"), (None, None, "a1<2"), (None, None, None)]
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    documents_df = read_table(spark, large_dir, "documents")
    is_held_out = F.xxhash64("text") % 2 == 0
    fitted_model = LanguageModel.fit(
        documents_df.where(~is_held_out), texts_per_language=200
    )
    result_pdf = (
        identify_languages(documents_df.where(is_held_out), fitted_model)
        .drop("text")
        .toPandas()
    )
    assert np.mean(result_pdf.language == result_pdf.lang) >= 0.98
    assert result_pdf.kept[result_pdf.n_chars >= 300].mean() >= 0.995


def test_classifies_all_documents_and_pages(spark, sample_dir):
    result_pdf = corpus_languages(spark, sample_dir).toPandas()
    assert (
        result_pdf.doc_id.count() == read_table(spark, sample_dir, "documents").count()
    )
    pages_pdf = result_pdf[result_pdf.page_id.notna()]
    assert len(pages_pdf) == read_table(spark, sample_dir, "pages").count()
    assert np.mean(pages_pdf.language == pages_pdf.declared) >= 0.9
