"""Jobs that go all the way from raw text to results, by chaining other jobs in one output folder.

Each link reads what the one before it stored. When a stopped run is started again, the finished links
are reused, and a link is redone only if it was unfinished or one of its sources has changed.
"""

from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.labels import VALIDATION
from stargauge.models.forest import predict_forest
from stargauge.plans.clusters import vocabulary_clustering
from stargauge.plans.embeddings import nearest_words, train_word_vectors
from stargauge.plans.forests import fit_histogram_forest, histogram_forest_sweep
from stargauge.plans.linear import (
    embedding_linear_sweep,
    histogram_linear_sweep,
    tfidf_l2_linear_sweep,
    tfidf_linear_sweep,
)
from stargauge.plans.steps import (
    build_histogram_examples,
    read_forest,
    with_tfidf_sets,
    with_token_corpus,
)
from stargauge.registry import Job, job
from stargauge.runtime.concurrency import side_by_side
from stargauge.settings import CUTOFF_YEAR, FOREST_SIZES, NUM_CLUSTERS, NUM_TREES, SEED
from stargauge.sources.inputs import Data, Inputs
from stargauge.sources.outputs import Outputs


@job
def rating_study_end_to_end(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    forest_sizes: tuple[int, ...] = FOREST_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Compare every representation and regressor on one holdout, with vectors and clusters learned afresh.

    There is a row for each sweep and candidate, a step size or a number of trees. Writes the tables of all
    the links, `synonyms` as a check on the vectors, and `study_results`.
    """
    outputs = Outputs(spark, output)

    def sweep(link: Job, inputs: Inputs, reads: list[str], **settings) -> DataFrame:
        name = link.__name__
        results = spark.read.parquet(
            _run_if_stale(
                link, outputs, inputs, name, reads, cutoff_year=cutoff_year, **settings
            )
        )
        candidate, *figures = results.columns
        return results.select(
            F.lit(name).alias("sweep"),
            F.col(candidate).cast("double").alias("candidate"),
            *figures,
        )

    def on_tfidf() -> list[DataFrame]:
        inputs = with_tfidf_sets(outputs, data, cutoff_year)
        return [
            sweep(link, inputs, ["tfidf_sets"])
            for link in (tfidf_linear_sweep, tfidf_l2_linear_sweep)
        ]

    def on_learned_words() -> list[DataFrame]:
        inputs = _fit_word_vectors_and_clusters(outputs, data, num_clusters, seed)
        outputs.write("synonyms", nearest_words(spark, inputs))
        on_histograms = partial(
            sweep,
            inputs=inputs,
            reads=["reviews", "word_clusters"],
            num_clusters=num_clusters,
        )
        return side_by_side(
            spark,
            partial(
                sweep,
                embedding_linear_sweep,
                inputs,
                ["reviews", "token_corpus", "word_vectors"],
            ),
            partial(on_histograms, histogram_linear_sweep),
            partial(
                on_histograms, histogram_forest_sweep, sizes=forest_sizes, seed=seed
            ),
        )

    sweeps = chain.from_iterable(side_by_side(spark, on_tfidf, on_learned_words))
    return outputs.write("study_results", reduce(DataFrame.union, sweeps).coalesce(1))


@job
def text_to_forest_predictions(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    num_clusters: int = NUM_CLUSTERS,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Learn vectors, clusters and a forest from raw text, and predict the validation reviews' ratings.

    Writes `word_vectors`, `word_clusters` and `forest_nodes` side by side, and the `predictions` that
    these give once they are read back.
    """
    outputs = Outputs(spark, output)
    inputs = _fit_word_vectors_and_clusters(outputs, data, num_clusters, seed)
    settings = {
        "cutoff_year": cutoff_year,
        "num_clusters": num_clusters,
        "num_trees": num_trees,
        "seed": seed,
    }
    forest = _run_if_stale(
        fit_histogram_forest,
        outputs,
        inputs,
        "forest_nodes",
        ["reviews", "word_clusters"],
        **settings,
    )
    inputs = inputs.with_table("forest_nodes", forest)
    validation = build_histogram_examples(
        spark, inputs, cutoff_year, num_clusters, split=VALIDATION
    ).drop("split")
    return outputs.write(
        "predictions",
        predict_forest(validation, read_forest(spark, inputs), num_clusters),
    )


def _fit_word_vectors_and_clusters(
    outputs: Outputs, data: Data, num_clusters: int, seed: int
) -> Inputs:
    """The inputs with `word_vectors` and `word_clusters` that were learned from their corpus."""
    inputs = with_token_corpus(outputs, data)
    vectors = _run_if_stale(
        train_word_vectors, outputs, inputs, "word_vectors", ["token_corpus"], seed=seed
    )
    inputs = inputs.with_table("word_vectors", vectors)
    reads = ["token_corpus", "word_vectors"]
    settings = {"num_clusters": num_clusters, "seed": seed}
    clusters = _run_if_stale(
        vocabulary_clustering, outputs, inputs, "word_clusters", reads, **settings
    )
    return inputs.with_table("word_clusters", clusters)


def _run_if_stale(
    link: Job,
    outputs: Outputs,
    inputs: Inputs,
    writes: str,
    reads: list[str],
    **settings,
) -> str:
    """Run a job unless the table that it `writes` is finished and current, and return that table's location."""
    sources = [inputs.location(name) for name in reads]
    return outputs.stage(
        writes,
        lambda: link(outputs.spark, inputs, outputs.folder, **settings),
        sources,
        **settings,
    )
