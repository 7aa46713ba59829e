"""Language identification by Bayesian fusion of a document's text, markup, URL and host.

The posterior of a language is proportional to the product of three likelihoods and a prior:

- The text likelihood, from a ``LanguageModel``.
- The likelihoods of the language declared in the markup and of the URL's top-level domain (TLD).
  Each hint is correct with a configured probability and uninformative otherwise.
- The host prior: the language's share of the host's other documents. It is smoothed towards its
  share in the rest of the domain, which is in turn smoothed towards the corpus distribution, so
  small hosts back off to larger groups.

The text likelihood dominates for long texts; the other signals decide short or mixed-language ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.columns import restore_columns, let, literal, stash_columns
from fizzlake.llm.language_model import LanguageModel
from fizzlake.operators.columns import add_pushdown_barrier
from fizzlake.operators.joins import lookup_join, with_group_aggregates
from fizzlake.sources.storage import materialize, materialize_result

UNDETERMINED = "und"
OUTPUTS = ("language", "confidence", "text_language", "kept")

# Country-code TLDs with a single dominant language, keyed by that language.
SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Matches the last two labels of a host, or three under a country-code suffix such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_DECLARED = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
# Each byte appears in three trigrams, so the summed log-likelihood counts it three times.
_TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class EvidenceFusionConfig:
    """Weights for each evidence source and thresholds for keeping a document.

    ``prior_strength`` is the pseudo-count, in documents, that the parent group adds to a prior.
    ``min_familiar_share`` is the minimum fraction of a text's trigrams that must have been seen in
    training; below it, the language is undetermined.
    """

    markup_trust: float = 0.85
    suffix_trust: float = 0.7
    prior_strength: float = 10.0
    min_confidence: float = 0.65
    min_familiar_share: float = 0.5


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))


def extract_declared_language(html: Column) -> Column:
    """Return the primary language subtag of the ``html`` element, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, _DECLARED, 1)), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and entities from an HTML page."""
    return F.regexp_replace(html, _MARKUP, " ")


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    config: EvidenceFusionConfig = EvidenceFusionConfig(),
    text_column: str = "text",
    host_column: str = "source",
    declared_column: str | None = None,
) -> DataFrame:
    """Add language prediction columns, replacing existing columns with the same names.

    - ``language`` and ``confidence``: the most probable language and its posterior.
    - ``text_language``: the most likely language based on the text alone.
    - ``kept``: whether a language was identified with sufficient confidence.

    Text that is null, has no letters or has too few known trigrams is labelled ``und`` with
    confidence 0 and is not kept. A model with no languages labels every row ``und`` and keeps all
    texts that contain letters. Ties are broken by language sort order. A null host uses the corpus
    prior, and a null or unknown declared language is ignored. Duplicate rows each contribute to
    their host's prior. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    declared = (
        F.lower(declared_column) if declared_column else F.lit(None).cast("string")
    )
    host = F.coalesce(F.lower(host_column), F.lit(""))
    input_df = stash_columns(
        documents, text=F.col(text_column), host=host, declared=declared
    )
    df = input_df.withColumn("evidence", model.evidence(spark, F.col("text"))).drop(
        "text"
    )
    df = add_pushdown_barrier(df, "evidence")
    trigrams = F.col("evidence.trigrams")
    if not model.languages:
        output_cols = (
            F.lit(UNDETERMINED),
            F.lit(0.0),
            F.lit(UNDETERMINED),
            trigrams > 0,
        )
        return restore_columns(
            df.withColumns(dict(zip(OUTPUTS, output_cols))), documents, OUTPUTS
        )

    is_scorable = (trigrams > 0) & (
        F.col("evidence.familiar") >= config.min_familiar_share * trigrams
    )
    df = df.withColumn(
        "own", F.when(is_scorable, _document_posterior(model.languages, config))
    )
    priors_df = materialize_result(
        spark, lambda: _host_priors(df, len(model.languages), config)
    )
    df = lookup_join(df, priors_df, ["host"], keys_from=input_df)
    # Leave-one-out: exclude the document from its host's counts to avoid double-counting it.
    other_counts = F.zip_with(
        "votes", "own", lambda total, doc: F.greatest(total - doc, F.lit(0.0))
    )
    prior = F.zip_with(
        other_counts, "borrowed", lambda count, pseudo_count: count + pseudo_count
    )
    posterior = _normalize_weights(
        F.zip_with("own", prior, lambda prob, weight: prob * weight)
    )
    df = add_pushdown_barrier(df.withColumn("posterior", posterior), "posterior")

    def predict_language(scores_column: str) -> Column:
        position = F.array_position(scores_column, F.array_max(scores_column)).cast(
            "int"
        )
        language = F.element_at(F.lit(list(model.languages)), position)
        return F.when(is_scorable, language).otherwise(UNDETERMINED)

    confidence = F.coalesce(F.array_max("posterior"), F.lit(0.0))
    is_kept = is_scorable & (confidence >= config.min_confidence)
    output_cols = (
        predict_language("posterior"),
        confidence,
        predict_language("evidence.log_likelihoods"),
        is_kept,
    )
    return restore_columns(
        df.withColumns(dict(zip(OUTPUTS, output_cols))), documents, OUTPUTS
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    config: EvidenceFusionConfig = EvidenceFusionConfig(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, with the input schema."""
    input_df = stash_columns(
        documents, text=F.col(text_column), source=F.col(host_column)
    )
    return restore_columns(
        identify_languages(input_df, model, config).filter("kept"), documents
    )


def _document_posterior(
    languages: Sequence[str], config: EvidenceFusionConfig
) -> Column:
    """Compute each language's posterior from the text, markup and TLD under a uniform prior."""
    language_codes = F.lit(list(languages))
    tld_to_language = {
        tld: code for code, tlds in SUFFIXES.items() for tld in tlds.split()
    }
    tld_hint = literal(tld_to_language, "map<string, string>")[
        F.substring_index("host", ".", -1)
    ]

    def fuse_evidence(text_log_likelihood: Column, index: Column) -> Column:
        total = text_log_likelihood / _TRIGRAM_OVERLAP
        for hint, trust in (
            (F.col("declared"), config.markup_trust),
            (tld_hint, config.suffix_trust),
        ):
            log_likelihood_ratio = math.log1p(len(languages) * trust / (1 - trust))
            total += F.when(
                hint == language_codes[index], log_likelihood_ratio
            ).otherwise(0.0)
        return total

    def shifted_exp(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda x_max: F.transform(logits, lambda x: F.exp(x - x_max)),
        )

    return _normalize_weights(
        let(F.transform("evidence.log_likelihoods", fuse_evidence), shifted_exp)
    )


def _host_priors(
    df: DataFrame, num_languages: int, config: EvidenceFusionConfig
) -> DataFrame:
    """Compute per-host soft language counts (``votes``) and domain pseudo-counts (``borrowed``)."""
    strength = config.prior_strength

    def sum_arrays(column: str) -> Column:
        sums = (F.sum(F.col(column)[index]) for index in range(num_languages))
        return F.array(*(F.coalesce(total, F.lit(0.0)) for total in sums))

    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), "host"
    )
    hosts_df = (
        df.groupBy("host")
        .agg(sum_arrays("own").alias("votes"))
        .withColumn("domain", domain)
    )
    hosts_df = materialize(hosts_df)
    totals = hosts_df.agg(sum_arrays("votes")).first()[0]
    corpus_prior = F.lit(
        [strength * (n + 1) / (sum(totals) + num_languages) for n in totals]
    )
    sibling_counts = F.zip_with(
        "domain_votes", "votes", lambda n_domain, n_host: n_domain - n_host
    )
    domain_prior = _normalize_weights(
        F.zip_with(sibling_counts, corpus_prior, lambda n, alpha: n + alpha)
    )
    has_host = (F.col("host") != "").cast("double")
    return with_group_aggregates(
        hosts_df, ["domain"], domain_votes=sum_arrays("votes")
    ).select(
        "host",
        F.transform("votes", lambda count: count * has_host).alias("votes"),
        F.transform(domain_prior, lambda prob: prob * strength).alias("borrowed"),
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, normalize)
