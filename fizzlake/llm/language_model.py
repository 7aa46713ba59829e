"""Naive Bayes model over byte trigrams that computes a text's likelihood under each language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.llm.arrays import (
    as_lists,
    block_bounds,
    flatten_text_bytes,
    release_memory,
    row_sums,
    text_blocks,
)
from fizzlake.llm.columns import literal, sanitize_text
from fizzlake.operators.numbering import top_per_group

FEATURE_BITS = 16
MAX_LANGUAGES = 256
SMOOTHING = 0.1

_FEATURES = 1 << FEATURE_BITS
_BLOCK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Digits, punctuation and whitespace carry little language signal, so they only delimit words.
_LETTER_OR_ZERO = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint8,
)
_EVIDENCE = "trigrams long, familiar long, log_likelihoods array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed trigram counts for each language in ``languages``."""

    languages: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        texts_per_language: int = 2000,
    ) -> "LanguageModel":
        """Train on at most ``texts_per_language`` distinct, untruncated texts per label.

        Texts are sampled by hash, so the model is independent of partitioning and row order. Rows
        missing a label or text are skipped; if no rows remain, the model has no languages.
        """
        df = training_df.select(
            F.lower(F.trim(label_column)), sanitize_text(text_column)
        )
        df = df.toDF("label", "text").filter(
            (F.col("label") != "") & (F.col("text") != "")
        )
        hashed_df = df.withColumn("hash", F.xxhash64("text"))
        distinct_hashes = hashed_df.select("label", "hash").distinct()
        ranked_df = top_per_group(
            distinct_hashes, ["label"], ["hash"], texts_per_language, "place"
        )
        hash_cutoffs = dict(
            ranked_df.groupBy("label").agg(F.max("hash")).head(MAX_LANGUAGES + 1)
        )
        if len(hash_cutoffs) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} holds more than {MAX_LANGUAGES} languages"
            )

        languages = tuple(sorted(hash_cutoffs))
        cutoff = literal(hash_cutoffs, "map<string, long>")[F.col("label")]
        lang_id = (
            F.array_position(literal(list(languages), "array<string>"), F.col("label"))
            - 1
        )
        sample_df = hashed_df.filter(F.col("hash") <= cutoff).select(
            lang_id.alias("language"), "text"
        )
        partial_counts = sample_df.distinct().mapInArrow(
            _count_trigrams, "cell long, count long"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(len(languages) * _FEATURES, np.float32)
        counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(languages, counts.reshape(len(languages), _FEATURES))

    def evidence(self, spark: SparkSession, text: Column) -> Column:
        """Score the full text against each language.

        Returns a struct with the trigram count (``trigrams``), the number of those seen in training
        (``familiar``) and the per-language ``log_likelihoods``. Unseen trigrams do not contribute
        to any language's score.
        """
        seen_mask = self.counts.any(axis=0)
        smoothed = self.counts + SMOOTHING
        totals = smoothed.sum(axis=1, keepdims=True, where=seen_mask, initial=SMOOTHING)
        model_bc = spark.sparkContext.broadcast(
            (seen_mask, np.log(smoothed / totals) * seen_mask)
        )

        @F.arrow_udf(_EVIDENCE)
        def score_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                blocks = (
                    texts[start:stop]
                    for start, stop in block_bounds(texts, _BLOCK_BYTES)
                )
                yield pa.concat_arrays(
                    [_score_texts(block, *model_bc.value) for block in blocks]
                )
            release_memory()

        return score_texts_udf(sanitize_text(text))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and each text's feature offset."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    letters = np.insert(_LETTER_OR_ZERO[data], offsets, 0).astype(np.uint32)
    centres = np.flatnonzero(letters[1:-1])
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centres]
    features = (trigrams * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)).astype(np.intp)
    return features, np.searchsorted(centres, offsets + np.arange(len(offsets)))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        features, offsets = _trigrams(block["text"])
        lang_ids = np.repeat(block["language"].to_numpy(), np.diff(offsets))
        cells, counts = np.unique(lang_ids * _FEATURES + features, return_counts=True)
        yield pa.record_batch({"cell": cells, "count": counts})


def _score_texts(
    texts: pa.Array, seen_mask: np.ndarray, log_probs: np.ndarray
) -> pa.StructArray:
    features, offsets = _trigrams(texts)
    scores = np.zeros((len(texts), len(log_probs)))
    for lang_id, feature_log_probs in enumerate(log_probs):
        scores[:, lang_id] = row_sums(feature_log_probs[features], offsets, np.float64)
    log_likelihoods = as_lists(
        scores.ravel(), np.arange(len(texts) + 1) * len(log_probs)
    )
    columns = [
        np.diff(offsets),
        row_sums(seen_mask[features], offsets),
        log_likelihoods,
    ]
    return pa.StructArray.from_arrays(
        columns, ["trigrams", "familiar", "log_likelihoods"]
    )
