"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the input table directory.
All stages except the last preserve their input columns. Every stage accepts an empty table and treats null text
as empty; see the operator docstrings for how null and duplicate ids are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stargauge.llm import decontamination, packing, simhash, suffix_array, toxicity
from stargauge.llm.queries import train_severity_model
from stargauge.llm.tables import location, read_table
from stargauge.runtime.sizing import spread
from stargauge.sources.outputs import Outputs

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(
        spread(docs, "doc_id"), train_severity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(spread(docs, "doc_id"))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop any documents left empty."""
    return suffix_array.drop_repeated_passages(spread(docs, "doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any n-gram from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        spread(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each chunk of token ids a position for `packing.assemble_sequences`."""
    return packing.pack_chunks(packing.chunk_documents(spread(docs, "doc_id")))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet under the stage name.

    Rerunning with the same `output` directory reuses completed stages whose inputs are unchanged.
    """
    outputs = Outputs(spark, output)
    docs_path = location(sf_dir, "documents")
    for name, stage in STAGES:
        docs_path = _run_stage(outputs, name, stage, docs_path, sf_dir)
    return spark.read.parquet(docs_path)


def _run_stage(
    outputs: Outputs, name: str, stage: Stage, docs: str, sf_dir: str
) -> str:
    def build() -> None:
        outputs.write(
            name, stage(outputs.spark, outputs.spark.read.parquet(docs), sf_dir)
        )

    return outputs.stage(
        name, build, [docs, location(sf_dir, "labels"), location(sf_dir, "benchmark")]
    )
