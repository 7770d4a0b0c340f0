"""Word cluster summaries: membership and cohesion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import mean_array, squared_distance, rounded_sort_key
from stargauge.operators.embeddings import get_vector_size
from stargauge.operators.salting import join_salted, add_salt, collect_salts

# A cluster's words are sorted in separate runs, one for each prefix of this length.
RUN_PREFIX_LENGTH = 2


def build_member_lists(word_clusters: DataFrame) -> DataFrame:
    """Return (cluster_index, n_words, words), with each cluster's words as a sorted, space-separated string.

    Sorting a large cluster is distributed across tasks; the final step only concatenates the sorted runs.
    """
    runs = word_clusters.groupBy(
        "cluster_index", F.substring("word", 1, RUN_PREFIX_LENGTH).alias("run")
    ).agg(
        F.count("*").alias("n_words"),
        F.array_join(F.sort_array(F.collect_list("word")), " ").alias("words"),
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("run", "words")))["words"]
    return runs.groupBy("cluster_index").agg(
        F.sum("n_words").alias("n_words"), F.array_join(sorted_runs, " ").alias("words")
    )


def preview_member_lists(word_clusters: DataFrame, n_clusters: int) -> DataFrame:
    """Return the member lists of the first `n_clusters` clusters by index. See `build_member_lists`."""
    preview_clusters = (
        word_clusters.select("cluster_index")
        .distinct()
        .orderBy("cluster_index")
        .limit(n_clusters)
    )
    return build_member_lists(
        word_clusters.join(F.broadcast(preview_clusters), "cluster_index", "left_semi")
    )


def compute_cohesion(word_clusters: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return (cluster_index, n_members, sq_error, central_word), measured against each cluster's centroid."""
    members = add_salt(word_clusters.join(word_vectors, "word"), "word")
    centroid = mean_array("vector", get_vector_size(word_vectors)).alias("mean")
    joined = join_salted(
        members,
        members.groupBy("cluster_index").agg(centroid, collect_salts()),
        ["cluster_index"],
    )
    distances = joined.withColumn("distance", squared_distance("vector", "mean"))
    return distances.groupBy("cluster_index").agg(
        F.count("*").alias("n_members"),
        F.sum("distance").alias("sq_error"),
        F.min(F.struct(rounded_sort_key("distance"), "word"))["word"].alias(
            "central_word"
        ),
    )
