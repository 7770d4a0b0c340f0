"""Explicit schemas for all inputs. Schemas are never inferred, and undeclared columns are not read."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import StructType

SCHEMAS = {
    "reviews": "review_id bigint, product_id string, overall double, review_text string, review_time string",
    "review_corpus": "corpus_id bigint, review_text string",
    "review_lines": "line_id bigint, file_name string, raw_line string",
    "review_feed": (
        "event_id bigint, review_id bigint, product_id string, overall double, review_text string, "
        "posted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "stop_words": "word string",
    "word_vectors": "word string, vector array<float>",
    "word_clusters": "word string, cluster_index int",
    "cluster_centres": "centre_id bigint, centre array<double>",
    "linear_weights": "model_name string, feature_index int, weight double",
    "forest_nodes": (
        "node_id bigint, tree_id bigint, node_depth int, cluster_index int, threshold double, "
        "left_id bigint, right_id bigint, leaf_value double"
    ),
    # Jobs derive the last three from the tables above unless given the location of a precomputed table.
    "token_corpus": "corpus_id bigint, tokens array<string>",
    "document_frequencies": "bucket int, doc_freq bigint",
    "tfidf_sets": (
        StructType()
        .add("review_id", "long")
        .add("label", "double")
        .add("features", VectorUDT())
        .add("split", "string")
    ),
}

# Primary key column of each text input.
ROW_KEYS = {
    "reviews": "review_id",
    "review_corpus": "corpus_id",
    "review_lines": "line_id",
}
