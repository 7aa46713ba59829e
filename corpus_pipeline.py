"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns, whatever their names, and every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.llm.jaccard_join import JaccardJoin
from fizzlake.llm.language_id import drop_unidentified
from fizzlake.llm.language_model import LanguageModel
from fizzlake.llm.line_frequency import drop_low_quality
from fizzlake.llm.queries import read_table, sequence_plan
from fizzlake.sources.storage import materialize_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified, including all null and empty texts.

    The language model is trained on documents with a ``lang`` label. The same filter applies to
    unlabeled documents, duplicate rows and rows with a null id or source.
    """
    return drop_unidentified(docs, LanguageModel.fit(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines; drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts count as too short. Duplicate documents and rows are counted once and are
    kept or dropped together. Documents with a null source are grouped as a single source.
    """
    cleaned = drop_low_quality(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Duplicate rows are kept once. Documents with no words never match another and are retained.
    """
    return JaccardJoin().drop_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row a position in a 2048-token sequence.

    Longer documents are split without truncation, and a null or empty text takes one token.
    """
    return sequence_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
