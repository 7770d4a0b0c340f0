"""Incremental jobs that update stored features from the review feed, processing only changed reviews.

The first run for an output directory builds the table from `reviews`. Every run then merges `review_feed`,
which may contain duplicate or out-of-order events. An interrupted run is safe to rerun.
A run fails if the other inputs have changed since the table was built.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import finite_rating
from stargauge.functions.vectors import vector_indices
from stargauge.operators.histograms import compute_cluster_shares, format_histogram
from stargauge.operators.tfidf import (
    document_frequencies,
    compute_frequency_deltas,
    compute_idf,
    term_counts,
)
from stargauge.operators.tokens import drop_stop_words, tokenized
from stargauge.operators.versions import (
    VERSION_COLUMNS,
    mark_as_initial_versions,
    get_latest_versions,
    filter_newer_versions,
    build_changelog,
    get_stored_versions,
)
from stargauge.plans.running_tables import (
    applied_edits,
    review_histograms,
    running_frequencies,
)
from stargauge.plans.steps import read_content_documents
from stargauge.registry import job
from stargauge.runtime.scratch import cached
from stargauge.settings import NUM_CLUSTERS
from stargauge.sources import files
from stargauge.sources.inputs import Data, InputError, Inputs, read_table, read_texts
from stargauge.sources.outputs import Outputs, fingerprint


@job
def upsert_review_histograms(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Upsert new and edited reviews into `review_histograms`, the stored table of labelled histograms.

    An edit with no clustered words soft-deletes its review. A tombstone row is kept so that a
    late-arriving older version cannot restore the review.
    """
    outputs = Outputs(spark, output)
    table = review_histograms(spark, outputs.path("review_histograms"))
    is_initialized = table.next_batch() > 0
    _record_or_validate_lineage(
        outputs,
        "review_histograms",
        is_initialized,
        data,
        "word_clusters",
        num_clusters=num_clusters,
    )
    word_clusters = read_table(spark, data, "word_clusters")

    def compute_histograms(versions: DataFrame) -> DataFrame:
        documents = tokenized(
            versions.withColumn("label", finite_rating(F.col("overall"))),
            "review_id",
            "label",
        )
        return compute_cluster_shares(documents, word_clusters, num_clusters)

    if not is_initialized:
        table.commit(
            0,
            mark_as_initial_versions(
                compute_histograms(read_texts(spark, data, "reviews"))
            ),
        )
    with cached(
        filter_newer_versions(
            get_latest_versions(read_table(spark, data, "review_feed")), table.read()
        )
    ) as edits:
        table.commit(
            table.next_batch(),
            edits.select(*VERSION_COLUMNS).join(
                compute_histograms(edits), "review_id", "left"
            ),
        )

    origin = (
        F.when(F.col("event_id").isNull(), "reviews").otherwise("feed").alias("origin")
    )
    active_reviews = table.read().filter(F.col("n_known").isNotNull())
    return active_reviews.select(
        "review_id", origin, "label", "n_known", format_histogram().alias("histogram")
    )


@job
def update_idf_incremental(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Update stored document frequencies with new and edited reviews, matching the result of a full refit.

    The hash buckets of each accepted edit are first recorded in `applied_edits`. `running_frequencies` is then
    incremented for those buckets and decremented for the buckets of the superseded version.
    """
    outputs = Outputs(spark, output)
    frequencies = running_frequencies(spark, outputs.path("running_frequencies"))
    edits = applied_edits(spark, outputs.path("applied_edits"))
    is_initialized = frequencies.next_batch() > 0
    _record_or_validate_lineage(
        outputs, "running_frequencies", is_initialized, data, "stop_words"
    )
    stop_words = read_table(spark, data, "stop_words")

    def compute_hash_buckets(versions: DataFrame) -> DataFrame:
        counts = term_counts(
            drop_stop_words(tokenized(versions, *VERSION_COLUMNS), stop_words)
        )
        return counts.select(
            *VERSION_COLUMNS, vector_indices("features").alias("buckets")
        )

    if not is_initialized:
        frequencies.commit(
            0, document_frequencies(term_counts(read_content_documents(spark, data)))
        )
    feed = read_table(spark, data, "review_feed").select(
        *VERSION_COLUMNS, "review_text"
    )
    edits.commit(
        max(edits.next_batch(), 1),
        compute_hash_buckets(
            filter_newer_versions(get_latest_versions(feed), edits.read())
        ),
    )

    # This also applies any edits that a previous run recorded just before it was interrupted.
    for batch_id in range(frequencies.next_batch(), edits.next_batch()):
        batch_edits = edits.changes(batch_id)
        previous_edits = edits.read(before=batch_id)
        first_edits = batch_edits.join(previous_edits, "review_id", "left_anti")
        original_versions = compute_hash_buckets(
            mark_as_initial_versions(
                get_stored_versions(read_table(spark, data, "reviews"), first_edits)
            )
        )
        frequencies.commit(
            batch_id,
            compute_frequency_deltas(
                build_changelog(
                    previous_edits.unionByName(original_versions), batch_edits
                )
            ),
        )

    initial_frequencies = frequencies.changes(0).withColumnRenamed(
        "doc_freq", "old_doc_freq"
    )
    comparison = (
        compute_idf(frequencies.read())
        .join(initial_frequencies, "bucket", "left")
        .fillna({"old_doc_freq": 0})
    )
    has_documents = F.greatest("old_doc_freq", "doc_freq") > 0
    return comparison.filter(has_documents).select(
        "bucket", "old_doc_freq", "doc_freq", "idf"
    )


def _record_or_validate_lineage(
    outputs: Outputs,
    table_name: str,
    is_initialized: bool,
    data: Data,
    model_table_name: str,
    **settings: int,
) -> None:
    """Record a new table's input fingerprints and settings, or validate that an existing table's are unchanged."""
    inputs = Inputs.of(data)
    lineage_path = outputs.path(f"{table_name}/_origin.json")
    if "reviews" in inputs.json_lines:
        raise InputError(
            "Edits name reviews by their id, which JSON Lines files lack. Give `reviews` as a table."
        )
    if outputs.is_scratch:
        return
    source_names = (name for name in ("reviews", model_table_name) if inputs.has(name))
    lineage = {
        name: fingerprint(outputs.spark, [inputs.location(name)])
        for name in source_names
    } | settings
    if not is_initialized:
        files.write_bytes(outputs.spark, lineage_path, json.dumps(lineage).encode())
        return
    stored_lineage = json.loads(files.read_bytes(outputs.spark, lineage_path) or "{}")
    if changed_keys := sorted(
        name
        for name in lineage | stored_lineage
        if lineage.get(name) != stored_lineage.get(name)
    ):
        raise InputError(
            f"'{table_name}' was built from other {' and '.join(changed_keys)}. Rebuild it in a new output folder."
        )
