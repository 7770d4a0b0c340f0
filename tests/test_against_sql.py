"""Verify that each job with a reference SQL query matches DuckDB's result for that query."""

import pytest

from stargauge.plans import (
    clusters,
    clusters_sql,
    diagnostics,
    diagnostics_sql,
    embeddings,
    embeddings_sql,
    histograms,
    histograms_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    ratings,
    ratings_sql,
    scoring,
    scoring_sql,
    text,
    text_sql,
    tfidf,
    tfidf_sql,
)
from stargauge.streaming import (
    loading,
    loading_sql,
    predictions,
    predictions_sql,
    products,
    products_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    ingest.ingest_review_json: ingest_sql.TYPED_REVIEWS_SQL,
    ingest.validate_review_lines: ingest_sql.LINE_STATUSES_SQL,
    ingest.infer_review_schema: ingest_sql.FIELD_TYPES_SQL,
    ingest.number_review_records: ingest_sql.RECORD_NUMBERS_SQL,
    text.store_token_corpus: text_sql.TOKEN_CORPUS_SQL,
    text.remove_stop_words: text_sql.KEPT_TOKENS_SQL,
    text.corpus_vocabulary: text_sql.CORPUS_VOCABULARY_SQL,
    text.word_context_pairs: text_sql.CONTEXT_PAIRS_SQL,
    text.vocabulary_coverage: text_sql.VOCABULARY_COVERAGE_SQL,
    ratings.temporal_split: ratings_sql.TEMPORAL_SPLIT_SQL,
    ratings.split_rating_profile: ratings_sql.SPLIT_PROFILE_SQL,
    ratings.word_rating_profile: ratings_sql.WORD_RATINGS_SQL,
    ratings.baseline_rmse: ratings_sql.BASELINE_ERRORS_SQL,
    tfidf.hashed_term_counts: tfidf_sql.TERM_COUNTS_SQL,
    tfidf.idf_weights: tfidf_sql.IDF_WEIGHTS_SQL,
    tfidf.tfidf_l2_vectors: tfidf_sql.TFIDF_VECTORS_SQL,
    tfidf.tfidf_train_only_idf: tfidf_sql.TRAIN_ONLY_TFIDF_SQL,
    tfidf.tfidf_feature_splits: tfidf_sql.TFIDF_SET_SUMMARY_SQL,
    tfidf.hash_collision_report: tfidf_sql.HASH_COLLISIONS_SQL,
    tfidf.product_top_terms: tfidf_sql.PRODUCT_TOP_TERMS_SQL,
    embeddings.vocabulary_vectors: embeddings_sql.VOCABULARY_VECTORS_SQL,
    embeddings.review_mean_embeddings: embeddings_sql.REVIEW_EMBEDDINGS_SQL,
    embeddings.product_embeddings: embeddings_sql.PRODUCT_EMBEDDINGS_SQL,
    embeddings.nearest_words: embeddings_sql.NEAREST_WORDS_SQL,
    embeddings.reviews_nearest_to_word: embeddings_sql.NEAREST_REVIEWS_SQL,
    clusters.assign_word_clusters: clusters_sql.NEAREST_CENTRES_SQL,
    clusters.cluster_members: clusters_sql.CLUSTER_MEMBERS_SQL,
    clusters.preview_clusters: clusters_sql.CLUSTER_PREVIEW_SQL,
    clusters.cluster_cohesion: clusters_sql.CLUSTER_COHESION_SQL,
    histograms.review_cluster_histograms: histograms_sql.REVIEW_HISTOGRAMS_SQL,
    histograms.histogram_feature_splits: histograms_sql.HISTOGRAM_SETS_SQL,
    histograms.cluster_rating_correlation: histograms_sql.RATING_CORRELATION_SQL,
    histograms.cluster_share_drift: histograms_sql.SHARE_DRIFT_SQL,
    scoring.score_tfidf_linear: scoring_sql.TFIDF_SCORES_SQL,
    scoring.score_embedding_linear: scoring_sql.EMBEDDING_SCORES_SQL,
    scoring.score_review_json: scoring_sql.LINE_SCORES_SQL,
    scoring.score_histogram_forest: scoring_sql.FOREST_SCORES_SQL,
    diagnostics.stored_linear_rmse: diagnostics_sql.LINEAR_MODEL_ERRORS_SQL,
    diagnostics.forest_rmse_by_tree_count: diagnostics_sql.ERROR_BY_TREE_COUNT_SQL,
    diagnostics.error_by_year_and_rating: diagnostics_sql.ERROR_BY_YEAR_AND_RATING_SQL,
    diagnostics.worst_predictions_per_product: diagnostics_sql.WORST_PREDICTIONS_SQL,
    diagnostics.linear_model_top_words: diagnostics_sql.TOP_WEIGHTED_WORDS_SQL,
    incremental.upsert_review_histograms: incremental_sql.MERGED_HISTOGRAMS_SQL,
    incremental.update_idf_incremental: incremental_sql.UPDATED_FREQUENCIES_SQL,
    loading.stream_ingest_review_json: loading_sql.FILE_OUTCOMES_SQL,
    vocabulary.stream_document_frequencies: vocabulary_sql.FEED_FREQUENCIES_SQL,
    vocabulary.stream_unknown_words: vocabulary_sql.UNKNOWN_WORDS_SQL,
    predictions.stream_score_reviews: predictions_sql.EVENT_SCORES_SQL,
    predictions.stream_daily_rmse: predictions_sql.DAILY_ERRORS_SQL,
    products.stream_product_ratings: products_sql.PRODUCT_RATINGS_SQL,
}

# These jobs use a fallback when their word table, centres or forest are too large to broadcast.
SIZE_DEPENDENT_JOBS = [
    text.word_context_pairs,
    text.vocabulary_coverage,
    tfidf.product_top_terms,
    embeddings.review_mean_embeddings,
    clusters.assign_word_clusters,
    histograms.review_cluster_histograms,
    scoring.score_embedding_linear,
    scoring.score_histogram_forest,
    diagnostics.forest_rmse_by_tree_count,
    predictions.stream_score_reviews,
    products.stream_product_ratings,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_sample_data(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), SQL_BY_JOB[job], sample_data)


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_edge_cases(spark, awkward_data, job):
    assert_matches_sql(job(spark, awkward_data), SQL_BY_JOB[job], awkward_data)


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_without_reviews(spark, reviewless_data, job):
    assert_matches_sql(job(spark, reviewless_data), SQL_BY_JOB[job], reviewless_data)


@parametrize_jobs(SIZE_DEPENDENT_JOBS)
@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_matches_sql_without_broadcast(spark, awkward_data, job):
    assert_matches_sql(job(spark, awkward_data), SQL_BY_JOB[job], awkward_data)
