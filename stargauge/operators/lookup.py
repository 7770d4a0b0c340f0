"""Lookups of heavily skewed word occurrences in a table with one row per word."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stargauge.runtime.scratch import checkpoint_table, materialize_table
from stargauge.runtime.sizing import fits_broadcast

# A word is a hot key if it has at least 1 / MAX_HOT_WORDS of all occurrences, so there are at most this many.
MAX_HOT_WORDS = 50_000


def join_words(
    occurrences: DataFrame, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join occurrences to a lookup table on `word`. Supports inner, left, left_semi and left_anti joins.

    The table is broadcast if its measured size allows. Otherwise, only the rows for hot words are broadcast.
    The remaining occurrences are shuffled, and none of their words is frequent enough to skew a partition.
    """
    if fits_broadcast(table):
        return occurrences.join(F.broadcast(table), "word", how)
    return _skew_join_words(occurrences, table, how)


def summarise_known_words[Values](
    documents: DataFrame,
    words: pa.ChunkedArray,
    values: Values,
    aggregate: Callable[[Values, np.ndarray, np.ndarray], pa.Array],
    output_field: StructField,
) -> DataFrame:
    """Replace `tokens` with `n_known` and `output_field`, an aggregate of the tokens found in `words`.

    `words` must be small enough to broadcast. This avoids a join's row per token and the shuffle to regroup them.
    For each batch, `aggregate(values, found, n_known)` receives the known tokens' indices in `words`, in document
    order, and their count per document. Documents with no known tokens are dropped.
    """

    def add_summary(
        word_values: Values,
        batch: pa.RecordBatch,
        found: np.ndarray,
        n_known: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        if len(rows := np.flatnonzero(n_known)):
            matched = (
                batch.append_column("n_known", pa.array(n_known, pa.int32()))
                .drop_columns("tokens")
                .take(rows)
            )
            yield matched.append_column(
                output_field.name, aggregate(word_values, found, n_known[rows])
            )

    schema = StructType(
        [
            *documents.drop("tokens").schema,
            StructField("n_known", IntegerType()),
            output_field,
        ]
    )
    return map_known_words(documents, words, values, add_summary, schema)


def map_known_words[Values](
    documents: DataFrame,
    words: pa.ChunkedArray,
    values: Values,
    transform: Callable[
        [Values, pa.RecordBatch, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]
    ],
    schema: StructType | str,
) -> DataFrame:
    """Apply `transform(values, batch, found, n_known)` to each batch, with arguments as in `summarise_known_words`.

    Here `n_known` covers every document in the batch, including those with no known tokens.
    """
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (words.combine_chunks(), values)
    )

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, word_values = broadcast_lookup.value
        word_to_index = {
            word: index for index, word in enumerate(known_words.to_pylist())
        }
        for batch in batches:
            tokens = batch["tokens"].flatten().dictionary_encode()
            found = pa.array(
                map(word_to_index.get, tokens.dictionary.to_pylist()), pa.int32()
            ).take(tokens.indices)
            doc_indices = pc.list_parent_indices(batch["tokens"]).filter(
                found.is_valid()
            )
            n_known = np.bincount(doc_indices.to_numpy(), minlength=batch.num_rows)
            yield from transform(
                word_values,
                batch,
                found.drop_null().to_numpy().astype(np.intp),
                n_known,
            )

    return documents.mapInArrow(look_up_tokens, schema)


def _skew_join_words(occurrences: DataFrame, table: DataFrame, how: str) -> DataFrame:
    occurrences = materialize_table(occurrences)
    counts = checkpoint_table(occurrences.groupBy("word").count())
    total = counts.agg(F.sum("count")).scalar()
    hot_words = F.broadcast(
        counts.filter(F.col("count") >= total / MAX_HOT_WORDS).select("word")
    )
    hot_lookup = F.broadcast(table.join(hot_words, "word", "left_semi"))
    hot_joined = occurrences.join(hot_words, "word", "left_semi").join(
        hot_lookup, "word", how
    )
    cold_joined = occurrences.join(hot_words, "word", "left_anti").join(
        table.hint("merge"), "word", how
    )
    return hot_joined.unionByName(cold_joined)
