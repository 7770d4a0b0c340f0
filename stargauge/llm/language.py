"""Language identification of web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page) ∝ P(text | language) · P(declared language | language) · P(language | host)

The text likelihood is a byte-trigram model. The other two factors are estimated from the pages themselves, using
each page's text posterior as a soft vote. Priors are smoothed hierarchically (host, domain, domain suffix, whole
crawl), so a host with few pages backs off to the levels above it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.vectors import array_literal, element_sum
from stargauge.llm.extraction import main_text_column
from stargauge.llm.words import GOLDEN, LETTERS, Words, make_text_udf, slice_texts
from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.runtime.arrays import to_lists
from stargauge.runtime.scratch import materialize_table
from stargauge.runtime.summation import Totals, sum_arrays

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Weight of the uniform distribution mixed into each language's trigram frequencies.
SMOOTHING = 0.01
# Each byte appears in three trigrams, so scale the log-likelihood to avoid triple counting.
TEXT_WEIGHT = 1 / 3
# Pseudo-count, in pages, given to the parent level's prior.
PRIOR_PAGES = 10.0

# Country-code TLDs with one dominant language. DOMAIN also handles second-level registries such as `co.uk`.
LANGUAGE_SUFFIXES = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}
DOMAIN = r"(?:^|\.)([^.]*+(?:\.(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2}|\.[^.]++)?)$"
HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
URL_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """The log-probability of each hashed trigram (column) in each language (row)."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit a trigram model on `documents(text, lang)`, ignoring rows with a null in either column.

    If no rows remain, the only language is `UNDETERMINED`. Raises `ValueError` above `MAX_LANGUAGES` languages.
    """
    train_df = documents.select(
        F.make_valid_utf8("text").alias("text"), "lang"
    ).dropna()
    languages = sorted(
        row.lang
        for row in train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column 'lang' has more than {MAX_LANGUAGES} values.")
    languages = languages or [UNDETERMINED]
    indexed_df = train_df.select(
        "text", _language_index(F.col("lang"), languages).alias("language")
    )
    totals = sum_arrays(indexed_df, _count_trigrams, BUCKETS, len(languages))
    counts = np.array([totals[lang_idx] for lang_idx in range(len(languages))])
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log((1 - SMOOTHING) * frequencies + SMOOTHING / BUCKETS).astype(np.float32),
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract `page_id`, `url`, the main `text` and a nullable `declared_lang` from `pages(page_id, url, html)`."""
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in LANGUAGE_DECLARATION_PATTERNS
        )
    )
    signals = main_text_column(F.col("html")).alias("text"), F.lower(declared).alias(
        "declared_lang"
    )
    return pages.select("page_id", "url", *signals)


def identify_languages(
    signals: DataFrame,
    model: TextModel,
    id_cols: Sequence[str] = ("page_id",),
    prior_pages: float = PRIOR_PAGES,
) -> DataFrame:
    """Predict `lang` and `confidence` for each row of `signals(url, text, declared_lang)`, keeping `id_cols` and `url`.

    `text_lang`, `declared_lang` and `prior_lang` give the prediction from each signal alone. A page's own vote is
    excluded from its priors (leave-one-out). Missing signals are ignored: a page without text is classified by its
    markup and URL, and pages without a URL are grouped together for their prior. Ties are broken by language name,
    and duplicate rows each contribute a vote.
    """
    languages = model.languages
    features = add_salt(
        materialize_table(_compute_language_features(signals, model, id_cols)),
        *id_cols,
        "url",
    )
    vote_sums = _sum_arrays("votes", len(languages))
    declared_idx = _language_index(F.col("declared_lang"), languages)

    # Row d sums the votes of pages declaring language d. The last row covers missing or unknown declarations.
    declared_votes = np.zeros((len(languages) + 1, len(languages)))
    for lang_idx, votes in features.groupBy(declared_idx).agg(vote_sums).collect():
        declared_votes[lang_idx] = votes

    hosts = features.groupBy(*URL_LEVELS).agg(
        vote_sums.alias("host_votes"), collect_salts().alias("page_salts")
    )
    hosts = _with_domain_and_suffix_votes(
        materialize_table(hosts), len(languages)
    ).withColumnRenamed("page_salts", "salts")
    joined = join_salted(features, hosts.drop("suffix", "domain"), ["host"])
    joined = joined.withColumn(
        "prior", _crawl_prior(declared_votes.sum(axis=0), languages)
    )
    for level in URL_LEVELS:
        other_votes = F.zip_with(
            f"{level}_votes",
            "votes",
            lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
        )
        weights = F.zip_with(
            other_votes,
            "prior",
            lambda votes, parent_prior: votes + prior_pages * parent_prior,
        )
        joined = _with_normalised_weights(joined, "prior", weights)

    likelihoods = F.array(
        *map(array_literal, _declaration_likelihoods(declared_votes[:-1]).tolist())
    )
    declared_likelihoods = F.coalesce(
        F.get(likelihoods, declared_idx), F.array_repeat(F.lit(1.0), len(languages))
    )
    joint = _multiply_arrays(
        _multiply_arrays(F.col("prior"), declared_likelihoods),
        F.col("text_likelihoods"),
    )
    return _with_normalised_weights(joined, "posterior", joint).select(
        *id_cols,
        "url",
        _most_likely_language("posterior", languages).alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(
            F.array_max("votes") > 0, _most_likely_language("votes", languages)
        ).alias("text_lang"),
        "declared_lang",
        _most_likely_language("prior", languages).alias("prior_lang"),
    )


def text_log_likelihoods(spark: SparkSession, text: Column, model: TextModel) -> Column:
    """Compute a text's log-likelihood for each language in the model. Text without letters scores 0 for all."""
    broadcast_model = spark.sparkContext.broadcast(model.log_probabilities)

    def score_batch(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(broadcast_model.value)))
        non_empty = np.flatnonzero(np.diff(offsets))
        for lang_idx, log_probs in enumerate(broadcast_model.value):
            scores[non_empty, lang_idx] = np.add.reduceat(
                log_probs[buckets], offsets[non_empty], dtype=np.float64
            )
        return to_lists(TEXT_WEIGHT * scores)

    return make_text_udf(score_batch, "array<double>")(F.make_valid_utf8(text))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte trigrams of the lower-cased texts, returning a flat array of buckets and per-text offsets."""
    words = Words(pc.utf8_lower(texts), LETTERS)
    text_bytes, word_offsets = words.spelled()
    offsets = word_offsets[words.bounds]
    padded = np.pad(text_bytes, 1, constant_values=ord(" ")).astype(np.uint32)
    next_bytes = padded[2:].copy()
    next_bytes[offsets[offsets > 0] - 1] = ord(" ")
    trigrams = (padded[:-2] << 16) | (padded[1:-1] << 8) | next_bytes
    return (trigrams * np.uint32(GOLDEN >> 32)) >> (32 - BUCKET_BITS), offsets


def _count_trigrams(batch: pa.RecordBatch, totals: Totals) -> None:
    for lang_idx in batch["language"].unique().to_pylist():
        texts = batch["text"].filter(pc.equal(batch["language"], lang_idx))
        for rows in slice_texts(texts):
            totals[lang_idx] += np.bincount(
                _hash_trigrams(texts[rows])[0], minlength=BUCKETS
            )


def _compute_language_features(
    signals: DataFrame, model: TextModel, id_cols: Sequence[str]
) -> DataFrame:
    host = F.rtrim(
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST, 1), F.lit(".")
    )
    scores = text_log_likelihoods(signals.sparkSession, F.col("text"), model)
    columns = "url", "declared_lang", host.alias("host"), scores.alias("scores")
    scored_df = signals.select(*id_cols, *columns).withColumn(
        "best_score", F.array_max("scores")
    )
    likelihoods = F.transform(
        "scores", lambda score: F.exp(score - F.col("best_score"))
    )
    scored_df = _with_normalised_weights(scored_df, "text_likelihoods", likelihoods)
    has_text = (F.col("best_score") < 0).cast("double")
    return scored_df.withColumns(
        {
            "votes": F.transform("text_likelihoods", lambda prob: prob * has_text),
            "domain": F.regexp_extract("host", DOMAIN, 1),
            "suffix": F.substring_index("host", ".", -1),
        }
    ).drop("scores", "best_score")


def _with_domain_and_suffix_votes(hosts: DataFrame, n_languages: int) -> DataFrame:
    """Add domain and suffix vote totals to each host. Either key may be heavily skewed, so the joins are salted."""
    joined = hosts
    for level in ("domain", "suffix"):
        votes = _sum_arrays("host_votes", n_languages).alias(f"{level}_votes")
        level_totals = (
            add_salt(hosts, "host").groupBy(level).agg(votes, collect_salts())
        )
        joined = join_salted(add_salt(joined, "host"), level_totals, [level])
    return joined


def _crawl_prior(votes: np.ndarray, languages: Sequence[str]) -> Column:
    """Return the crawl-wide language prior. For a country-code TLD, half the mass is reserved for its language."""
    global_prior = (votes + 1) / (votes + 1).sum()
    prior = array_literal(global_prior.tolist())
    for lang_idx, language in enumerate(languages):
        if suffixes := LANGUAGE_SUFFIXES.get(language):
            suffix_prior = (global_prior + (np.arange(len(languages)) == lang_idx)) / 2
            prior = F.when(
                F.col("suffix").isin(suffixes), array_literal(suffix_prior.tolist())
            ).otherwise(prior)
    return prior


def _declaration_likelihoods(votes: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language), smoothed with a prior that declarations are more often right than wrong."""
    smoothed = votes + PRIOR_PAGES * (np.eye(len(votes)) + 1 / len(votes)) / 2
    return smoothed / smoothed.sum(axis=0)


def _with_normalised_weights(
    df: DataFrame, col_name: str, weights: Column
) -> DataFrame:
    summed = df.withColumn(col_name, weights).withColumn("total", element_sum(col_name))
    return summed.withColumn(
        col_name, F.transform(col_name, lambda weight: weight / F.col("total"))
    ).drop("total")


def _sum_arrays(col_name: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(col_name)[position]) for position in range(size)))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _language_index(language: Column, languages: Sequence[str]) -> Column:
    """Return the zero-based index of `language` in `languages`, or -1 if it is not found."""
    return (
        F.zeroifnull(F.array_position(array_literal(languages, "string"), language)) - 1
    ).cast("int")


def _most_likely_language(column: str, languages: Sequence[str]) -> Column:
    return F.element_at(
        array_literal(languages, "string"),
        F.array_position(column, F.array_max(column)).cast("int"),
    )
