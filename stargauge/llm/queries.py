"""Queries that run each operator with its production settings on the full tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import (
    chat,
    decontamination,
    extraction,
    language,
    neighbours,
    packing,
    simhash,
    toxicity,
)
from stargauge.llm.substrings import remove_repeated_substrings
from stargauge.llm.suffix_array import remove_repeated_passages
from stargauge.llm.tables import read_documents, read_pages, read_table
from stargauge.runtime.scratch import materialize_table

# Vectors whose id is a multiple of this value are used as query vectors.
QUERY_STRIDE = 100
TOXIC_LEVELS = 3

IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hex digits, and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items in each document."""
    report = decontamination.find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token ids and loss mask for each conversation."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and masks, and compute digests for each."""
    return chat.conversation_digests(
        chat.decode_conversations(chat.format_conversations(conversations))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long passages, keeping first occurrences, and return each document's text and removed spans."""
    return remove_repeated_passages(read_documents(spark, folder)).drop("source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extraction.extract_main_text(read_pages(spark, folder))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every page and document, using a text model fitted on the documents.

    Each row has a `page_id` or a `doc_id`. Documents have no declared language and use `source` as their URL.
    """
    documents = read_documents(spark, folder)
    doc_signals = documents.select("doc_id", F.col("source").alias("url"), "text")
    # Materialize so that extraction and scoring do not each hold a Python worker and a batch in the same task.
    page_signals = materialize_table(
        language.extract_page_signals(read_pages(spark, folder))
    )
    signals = page_signals.unionByName(doc_signals, allowMissingColumns=True)
    return language.identify_languages(
        signals, language.fit_text_model(documents), ["page_id", "doc_id"]
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each query vector among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def train_severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel:
    """Fit the toxicity model to the folder's labels, refined into the grades harmless, mild, strong and severe."""
    grades = read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return toxicity.fit_severity_model(
        read_table(spark, folder, "documents"), grades, TOXIC_LEVELS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected severity and a toxicity flag for each document."""
    return toxicity.score_toxicity(
        read_documents(spark, folder), train_severity_model(spark, folder)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return each chunk with its sequence id, offset and the CRC-32 of its token ids."""
    chunks = packing.chunk_documents(read_documents(spark, folder))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated substrings and return a digest of each document's retained words."""
    deduplicated = remove_repeated_substrings(read_documents(spark, folder))
    retained_text = F.trim(
        F.regexp_replace(F.ifnull("text", F.lit("")), IRREGULAR_WHITESPACE, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )
