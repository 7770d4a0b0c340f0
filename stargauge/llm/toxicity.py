"""Toxicity scoring with ordinal regression on word and word-stem features.

Spark counts the features in the labelled sample and selects those associated with toxic grades. Only the
resulting size-bounded matrix is collected for training. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from stargauge.llm.words import LETTERS, Words, mix_hash, split_batches, make_text_udf
from stargauge.runtime.arrays import to_ragged_lists
from stargauge.runtime.scratch import materialize_table

# Training limits: labelled documents, features, and non-zero matrix entries (20 bytes each).
MAX_EXAMPLES = 50_000
MAX_FEATURES = 8192
MAX_ENTRIES = 2_000_000

# Prefix lengths for stemming. Longer words also emit these prefixes, so inflected forms share a feature.
STEM_BYTES = (4, 6)
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
MIN_G_STATISTIC = 10.83
PENALTY = 0.03
TOXICITY_THRESHOLD = 0.5

EXAMPLE_SCHEMA = "grade int, columns array<int>, values array<double>"
SCORE_TYPE = "struct<expected_severity: double, toxic_probability: double, grade: int>"


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: hashed `features`, their `weights`, and the `thresholds` between the observed `grades`."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    n_levels: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = PENALTY,
) -> SeverityModel:
    """Fit a model on `documents(doc_id, text)` and `grades(doc_id, grade)`.

    Grade 0 is non-toxic, and there can be any number of higher grades. At most `max_examples` labelled documents
    are sampled by ID hash, without truncating their text. Rows with nulls are dropped. Duplicate IDs and texts keep
    their highest grade. With fewer than two distinct grades, the model always predicts the observed grade, or 0.

    For binary (0/1) labels, `n_levels` > 1 ranks the toxic examples by their score from an initial fit, buckets
    them into that many equal-frequency grades, and refits.
    """
    examples = materialize_table(
        _select_training_examples(documents, grades, max_examples)
    )
    features, log_ratios = _select_features(examples, max_features)
    table = (
        examples.mapInArrow(partial(_encode_examples, features), EXAMPLE_SCHEMA)
        .toArrow()
        .combine_chunks()
    )
    classes, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    # Scale by log-count ratio so that individually weak features are regularized the most.
    matrix = SparseRows(
        (table.num_rows, len(features)), rows, columns, values * log_ratios[columns]
    )
    weights, thresholds = fit_ordinal(matrix, ranks, penalty)
    if n_levels > 1 and classes.tolist() == [0, 1]:
        scores = matrix.times(weights)
        edges = np.quantile(scores[ranks > 0], np.arange(1, n_levels) / n_levels)
        classes, ranks = np.unique(
            (ranks * (1 + np.searchsorted(edges, scores))).astype(np.int32),
            return_inverse=True,
        )
        weights, thresholds = fit_ordinal(matrix, ranks, penalty)
    return SeverityModel(
        features,
        weights * log_ratios,
        classes if len(classes) else np.zeros(1, np.int32),
        thresholds,
    )


def severity(text: Column, model: SeverityModel) -> Column:
    """Return a struct column of `expected_severity`, `toxic_probability` (P(grade > 0)) and median `grade`.

    Nulls are scored as empty strings, which have no features.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        p_above = exceedance_probabilities(
            _feature_matrix(texts, model.features).times(model.weights),
            model.thresholds,
        )
        probabilities = -np.diff(p_above, prepend=1, append=0)
        columns = {
            "expected_severity": probabilities @ model.grades,
            "toxic_probability": probabilities @ (model.grades > 0),
            "grade": model.grades[np.count_nonzero(p_above > 0.5, axis=1)],
        }
        return pa.record_batch(columns).to_struct_array()

    return make_text_udf(score_batch, SCORE_TYPE)(F.make_valid_utf8(text))


def score_toxicity(
    documents: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, the `severity` fields and `is_toxic` for `documents(doc_id, text)`, keeping duplicate rows."""
    scored = documents.select(
        "doc_id", severity(F.col("text"), model).alias("score")
    ).select("doc_id", "score.*")
    return scored.withColumn("is_toxic", F.col("toxic_probability") > threshold)


def drop_toxic(
    documents: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, preserving all columns."""
    return documents.filter(
        severity(F.col("text"), model)["toxic_probability"] <= threshold
    )


def _select_training_examples(
    documents: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    max_grade = F.max("grade").cast("int").alias("grade")
    labels = grades.select("doc_id", "grade").dropna().groupBy("doc_id").agg(max_grade)
    # Downsample the labels first so the final limit does not collect `max_examples` rows from every task.
    id_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        labels.filter(id_hash * labels.count() <= 2 * max_examples)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
    )
    examples = texts.select(F.make_valid_utf8("text").alias("text"), "grade")
    return examples.groupBy("text").agg(max_grade)


def _text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence, and the word count of each text."""
    words = Words(pc.utf8_lower(texts), LETTERS)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    rows, features = [text_indices], [words.hashes()]
    for stem_size in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_size)
        rows.append(text_indices[long_words])
        features.append(mix_hash(words.limbs(words.starts[long_words], stem_size)))
    return np.concatenate(rows), np.concatenate(features).view(np.int64), words.counts


def _feature_matrix(texts: pa.Array, chosen: np.ndarray) -> SparseRows:
    """Build a sparse matrix with one entry per occurrence of a `chosen` feature.

    Values are scaled by 1 / sqrt(word count) so that both absolute and relative frequency contribute.
    """
    rows, features, n_words = _text_features(texts)
    columns = pc.index_in(features, pa.array(chosen))
    rows = rows[columns.is_valid().to_numpy(zero_copy_only=False)]
    return SparseRows(
        (len(texts), len(chosen)),
        rows,
        columns.drop_null().to_numpy(),
        n_words[rows] ** -0.5,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, features, _ = _text_features(batch["text"])
        encoded = pa.array(features).dictionary_encode()
        pairs = pc.unique(
            encoded.indices.to_numpy().astype(np.int64) * batch.num_rows + rows
        ).to_numpy()
        feature_indices, rows = np.divmod(pairs, batch.num_rows)
        is_toxic = batch["grade"].to_numpy()[rows] > 0
        n_toxic = np.bincount(
            feature_indices[is_toxic], minlength=len(encoded.dictionary)
        )
        n_clean = np.bincount(feature_indices) - n_toxic
        yield pa.record_batch(
            {"feature": encoded.dictionary, "n_toxic": n_toxic, "n_clean": n_clean}
        )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features overrepresented in toxic texts by G-test, returning their hashes and log-count ratios."""
    all_toxic, all_clean = examples.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") <= 0)
    ).first()
    batch_counts = examples.mapInArrow(
        _count_features, "feature bigint, n_toxic bigint, n_clean bigint"
    )
    counts = batch_counts.groupBy("feature").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    split_loglik = _log_likelihood(n_toxic, n_clean) + _log_likelihood(
        all_toxic - n_toxic, all_clean - n_clean
    )
    g_statistic = 2 * (
        split_loglik - _log_likelihood(F.lit(all_toxic), F.lit(all_clean))
    )
    toxic_prior = (all_toxic + 1) / (all_toxic + all_clean + 2)
    log_ratio = F.log((n_toxic / toxic_prior + 1) / (n_clean / (1 - toxic_prior) + 1))
    scored = counts.withColumns(
        {"evidence": g_statistic, "strength": log_ratio, "n_entries": n_toxic + n_clean}
    )
    significant = scored.filter(
        (F.col("evidence") >= MIN_G_STATISTIC) & (F.col("strength") > 0)
    )
    top_features = (
        significant.orderBy(F.desc("evidence"), "feature").limit(max_features).toArrow()
    )
    # If the matrix would exceed MAX_ENTRIES, drop the lowest log-count ratios (common, uninformative words) first.
    top_features = top_features.sort_by(
        [("strength", "descending"), ("feature", "ascending")]
    )
    top_features = top_features.filter(
        np.cumsum(top_features["n_entries"].to_numpy()) <= MAX_ENTRIES
    )
    return top_features["feature"].to_numpy(), top_features["strength"].to_numpy()


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Return the log-likelihood of two counts under their empirical proportions."""
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, count_a + count_b)))
        for count in (count_a, count_b)
    )


def _encode_examples(
    chosen: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matrix = _feature_matrix(batch["text"], chosen)
        flat_indices, inverse = np.unique(
            matrix.rows * len(chosen) + matrix.columns, return_inverse=True
        )
        rows, columns = np.divmod(flat_indices, max(len(chosen), 1))
        sizes = np.bincount(rows, minlength=batch.num_rows)
        values = np.bincount(inverse, matrix.values).astype(np.float64)
        lists = {
            "columns": to_ragged_lists(sizes, columns.astype(np.int32)),
            "values": to_ragged_lists(sizes, values),
        }
        yield pa.record_batch({"grade": batch["grade"], **lists})
