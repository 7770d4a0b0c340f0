"""Skip-gram word vectors with negative sampling (Mikolov et al., 2013), trained on a sharded model.

The corpus is first aggregated into (word, context) pair counts, so a frequent word adds weight rather than rows.
Words are hashed into blocks, which partitions the pairs into a grid of tiles. Tiles on the same diagonal share no
vectors, so they are trained in parallel, and the context blocks then rotate to the next diagonal (Gemulla et al.,
2011). This is stochastic gradient descent in a particular order: there is no parameter averaging, no process holds
more than two blocks, and the result depends only on the corpus and the parameters.
"""

import json
import math
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.contexts import count_indexed_pairs
from stargauge.operators.vocabulary import count_words
from stargauge.runtime.arrays import row_chunks, to_lists
from stargauge.runtime.scratch import materialize_table
from stargauge.settings import (
    CONTEXT_WINDOW,
    MIN_WORD_COUNT,
    SEED,
    SKIP_GRAM_RATE,
    VECTOR_SIZE,
)

MIN_BLOCKS = 4
# The number of blocks is increased if a block or tile would exceed these sizes.
WORDS_PER_BLOCK = 1 << 17
PAIRS_PER_TILE = 1 << 22

# A single pass over the pairs is split across this many epochs over the grid, which keeps the blocks in sync.
NUM_EPOCHS = 3
DIAGONALS_PER_CHECKPOINT = 12

# Without a warm start, the first tiles would learn unaligned vector spaces. This many of the most frequent words
# are therefore trained together first, and then anchor the blocks they hash to.
NUM_TOP_WORDS = 512
INITIAL_VECTOR_NORM = 0.25

# Each pair uses the other contexts in its group as negatives, with a total weight of this many samples.
NEGATIVE_SAMPLES = 5
PAIRS_PER_GROUP = 16
PAIRS_PER_BATCH = 512
DAMPING = 2
POSITIVE_PAIR_MASK = np.eye(PAIRS_PER_GROUP, dtype=np.float32)
GROUP_SAMPLE_WEIGHTS = POSITIVE_PAIR_MASK + (1 - POSITIVE_PAIR_MASK) * (
    NEGATIVE_SAMPLES / (PAIRS_PER_GROUP - 1)
)

MODEL_SCHEMA = "word string, n_tokens bigint, number bigint, is_context boolean, vector array<float>"

# A tile's pairs are sorted once and packed this many to a row, so each epoch only has to shuffle their bytes.
PAIRS_PER_RUN = 32
RUNS_SCHEMA = "diagonal int, tile int, run bigint, pairs binary"
STORED_PAIR_TYPE = np.dtype(
    [("word_number", "<i8"), ("context_number", "<i8"), ("weight", "<f8")]
)
PAIR_TYPE = np.dtype(
    [("word", np.int32), ("context", np.int32), ("weight", np.float64)]
)

# A task unpacks this many runs, and returns this many vectors, at a time.
ROWS_PER_BATCH = 1 << 10


@dataclass(frozen=True)
class _TrainingRound:
    """The training of one diagonal: round `number` of `NUM_EPOCHS * blocks`."""

    number: int
    blocks: int
    size: int
    seed: int

    def train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train one word block and one context block on this epoch's pairs and yield the updated vectors.

        The batches hold one tile: word vectors, then context vectors, each sorted by `number`, then runs in order.
        """
        if (first_batch := next(batches, None)) is None:
            return
        rng = np.random.default_rng(
            [self.seed, first_batch["tile"][0].as_py(), self.number]
        )
        vocabulary, matrix, pair_batches = self._read_vectors(
            chain([first_batch], batches), rng
        )
        pairs, order = self._due_pairs(vocabulary, pair_batches)
        rng.shuffle(order)
        for batch in row_chunks(len(order), 1, PAIRS_PER_BATCH):
            progress = (self.number + batch.start / len(order)) / (
                NUM_EPOCHS * self.blocks
            )
            batch_pairs = pairs.take(order[batch])
            words = batch_pairs["word"].astype(np.intp)
            contexts = batch_pairs["context"].astype(np.intp)
            skip_gram_step(
                matrix,
                words,
                contexts,
                SKIP_GRAM_RATE * (1 - progress) * batch_pairs["weight"],
            )
        for rows in row_chunks(len(matrix), 1, ROWS_PER_BATCH):
            yield from vocabulary[rows].append_column(
                "vector", to_lists(matrix[rows])
            ).to_batches()

    def _read_vectors(
        self, batches: Iterator[pa.RecordBatch], rng: np.random.Generator
    ) -> tuple[pa.Table, np.ndarray, Iterator[pa.RecordBatch]]:
        """Return a tile's leading word rows, the only copy of their vectors, and the remaining unread batches.

        Missing vectors are initialized randomly.
        """
        word_batches, buffer = [], bytearray()
        for batch in batches:
            if len(rows := batch.filter(batch["run"].is_null())):
                matrix = rng.standard_normal((len(rows), self.size), np.float32) * (
                    INITIAL_VECTOR_NORM / self.size**0.5
                )
                matrix[rows["vector"].is_valid()] = (
                    pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, self.size)
                )
                buffer += matrix.tobytes()
                word_batches.append(
                    rows.select(["word", "n_tokens", "number", "is_context"])
                )
            if len(rows) < len(batch):
                batches = chain([batch[len(rows) :]], batches)
                break
        return (
            pa.Table.from_batches(word_batches),
            np.frombuffer(buffer, np.float32).reshape(-1, self.size),
            batches,
        )

    def _due_pairs(
        self, vocabulary: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return only the pairs scheduled for this epoch, as `PAIR_TYPE`, and the pair index of each SGD step."""
        word_ids = vocabulary["number"].to_numpy()
        n_words = pc.sum(pc.invert(vocabulary["is_context"])).as_py()
        pair_buffer = bytearray()
        index_buffer = bytearray()
        n_seen = 0
        for runs in (
            batch["pairs"][rows]
            for batch in batches
            for rows in row_chunks(len(batch), 1, ROWS_PER_BATCH)
        ):
            stored_pairs = np.frombuffer(b"".join(runs.to_pylist()), STORED_PAIR_TYPE)
            steps, weights = self._steps(stored_pairs["weight"], n_seen)
            selected = np.flatnonzero(steps)
            offset = len(pair_buffer) // PAIR_TYPE.itemsize
            pairs = np.empty(len(selected), PAIR_TYPE)
            pairs["word"] = np.searchsorted(
                word_ids[:n_words], stored_pairs["word_number"][selected]
            )
            pairs["context"] = (
                np.searchsorted(
                    word_ids[n_words:], stored_pairs["context_number"][selected]
                )
                + n_words
            )
            pairs["weight"] = weights[selected]
            pair_buffer += pairs.tobytes()
            index_buffer += np.repeat(
                np.arange(offset, offset + len(selected), dtype=np.int32),
                steps[selected],
            ).tobytes()
            n_seen += len(stored_pairs)
        return np.frombuffer(pair_buffer, PAIR_TYPE), np.frombuffer(
            index_buffer, np.int32
        )

    def _steps(self, weights: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's step count for this epoch and its weight per step.

        A pair of weight n takes ceil(sqrt(n)) steps across all epochs.
        """
        total_steps = np.ceil(np.sqrt(weights)).astype(np.int64)
        indices = offset + np.arange(len(weights))
        return (
            total_steps + (indices + self.number // self.blocks) % NUM_EPOCHS
        ) // NUM_EPOCHS, weights / total_steps


def fit_word_vectors(
    documents: DataFrame,
    size: int = VECTOR_SIZE,
    window: int = CONTEXT_WINDOW,
    min_count: int = MIN_WORD_COUNT,
    seed: int = SEED,
    min_blocks: int = MIN_BLOCKS,
) -> DataFrame:
    """Train embeddings and return (word, n_tokens, vector) for every word that occurs at least `min_count` times.

    Training parallelism equals the number of blocks, so raise `min_blocks` to make full use of a cluster.
    """
    frequent_words = count_words(documents).filter(F.col("n_tokens") >= min_count)
    vocabulary = materialize_table(
        frequent_words.withColumn("number", F.xxhash64("word"))
    )
    pairs = materialize_table(
        count_indexed_pairs(
            documents, vocabulary.select("word", "number"), window
        ).drop("count")
    )
    required_blocks = max(
        vocabulary.count() / WORDS_PER_BLOCK,
        math.sqrt(2 * pairs.count() / PAIRS_PER_TILE),
    )
    n_blocks = max(min_blocks, math.ceil(required_blocks))
    tiled_pairs = _assign_tiles(pairs, window, n_blocks)
    grid = materialize_table(
        _pack_sorted_runs(tiled_pairs, n_blocks), partition_by=["diagonal"]
    )

    model_rows = vocabulary.withColumn(
        "is_context", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    model = model_rows.withColumn("vector", F.lit(None).cast("array<float>"))
    top_words = vocabulary.orderBy(F.desc("n_tokens"), "word").limit(NUM_TOP_WORDS)
    model = _train_top_words(
        model, tiled_pairs, top_words, _TrainingRound(0, n_blocks, size, seed)
    )
    for round_index in range(NUM_EPOCHS * n_blocks):
        if round_index and round_index % DIAGONALS_PER_CHECKPOINT == 0:
            model = materialize_table(model)
        model = _train_diagonal(
            model, grid, _TrainingRound(round_index, n_blocks, size, seed)
        )
    return model.filter(~F.col("is_context")).select("word", "n_tokens", "vector")


def skip_gram_step(
    matrix: np.ndarray,
    words: np.ndarray,
    contexts: np.ndarray,
    learning_rates: np.ndarray,
) -> None:
    """Apply one SGD step in place for a batch of pairs, using the other contexts in each group as negatives.

    Each row's update is damped by its curvature, so large weights or repeated rows cannot make it overshoot.
    """
    if n_padding := -len(words) % PAIRS_PER_GROUP:
        words, contexts = (
            np.pad(rows, (0, n_padding), "wrap") for rows in (words, contexts)
        )
        learning_rates = np.pad(learning_rates, (0, n_padding))
    words, contexts = words.reshape(-1, PAIRS_PER_GROUP), contexts.reshape(
        -1, PAIRS_PER_GROUP
    )
    weights = (
        learning_rates.astype(np.float32).reshape(-1, PAIRS_PER_GROUP, 1)
        * GROUP_SAMPLE_WEIGHTS
    )

    word_vectors = matrix.take(words, axis=0)
    context_vectors = matrix.take(contexts, axis=0)
    # Offset the logits by the known prior log-odds, so the vectors need not learn that bias as a shared direction.
    predicted = (
        1
        + np.tanh((word_vectors @ context_vectors.mT - math.log(NEGATIVE_SAMPLES)) / 2)
    ) / 2
    gradients = weights * (POSITIVE_PAIR_MASK - predicted)
    curvatures = weights * predicted * (1 - predicted)
    _apply_damped_update(matrix, words, context_vectors, gradients, curvatures)
    _apply_damped_update(matrix, contexts, word_vectors, gradients.mT, curvatures.mT)


def build_model_metadata(
    spark_version: str, size: int, window: int, min_count: int
) -> bytes:
    """Build the `metadata` that MLlib's `Word2VecModel` needs to load a word vector table stored alongside it."""
    metadata = {
        "class": "org.apache.spark.ml.feature.Word2VecModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark_version,
        "uid": "word_vectors",
        "paramMap": {
            "inputCol": "tokens",
            "vectorSize": size,
            "windowSize": window,
            "minCount": min_count,
        },
        "defaultParamMap": {},
    }
    return json.dumps(metadata).encode()


def _apply_damped_update(
    matrix: np.ndarray,
    rows: np.ndarray,
    other_vectors: np.ndarray,
    gradients: np.ndarray,
    curvatures: np.ndarray,
) -> None:
    rows = rows.ravel()
    row_to_bin = np.empty(len(matrix), np.int32)
    row_to_bin[rows] = np.arange(len(rows))
    bins = row_to_bin.take(rows)
    row_curvatures = (
        np.maximum(curvatures, np.abs(gradients) / 4)
        @ np.vecdot(other_vectors, other_vectors)[..., None]
    )
    damping = 1 + DAMPING * np.bincount(bins, row_curvatures.ravel()).astype(np.float32)
    updates = (
        gradients / damping[bins].reshape(-1, PAIRS_PER_GROUP, 1)
    ) @ other_vectors
    if matrix.shape[1] % 2 == 0:
        # Scatter-add cost is per element, so pack two coordinates into one complex number.
        matrix, updates = (
            array.view(np.result_type(array, np.complex64))
            for array in (matrix, updates)
        )
    flat_indices = rows[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.ravel(), flat_indices.ravel(), updates.ravel())


def _block(id_col: str, n_blocks: int) -> Column:
    return F.pmod(id_col, F.lit(n_blocks)).cast("int")


def _assign_tiles(pairs: DataFrame, window: int, n_blocks: int) -> DataFrame:
    """Assign both directions of each pair to tiles. Closer words get more weight, as with a random window size."""
    directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "word_number", "context_number"
    )
    directed = pairs.select(directions, (F.col("nearness") / window).alias("weight"))
    tile = _block("word_number", n_blocks)
    return directed.withColumns(
        {
            "tile": tile,
            "diagonal": F.pmod(_block("context_number", n_blocks) - tile, n_blocks),
        }
    )


def _pack_sorted_runs(tiled_pairs: DataFrame, n_blocks: int) -> DataFrame:
    """Sort each tile's pairs by word and context, and pack them into numbered runs of `STORED_PAIR_TYPE`."""

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_runs = 0
        for batch in _sort_contexts_within_words(batches):
            pairs = np.empty(batch.num_rows, STORED_PAIR_TYPE)
            for name in STORED_PAIR_TYPE.names:
                pairs[name] = batch[name]
            runs = [
                pairs[run].tobytes() for run in row_chunks(len(pairs), 1, PAIRS_PER_RUN)
            ]
            tile_keys = {
                name: batch[name][: len(runs)] for name in ("diagonal", "tile")
            }
            yield pa.record_batch(
                {**tile_keys, "run": n_runs + np.arange(len(runs)), "pairs": runs}
            )
            n_runs += len(runs)

    partitioned = tiled_pairs.repartitionById(
        n_blocks**2, F.col("diagonal") * n_blocks + F.col("tile")
    )
    # Spark sorts on a single numeric key without comparing rows, which is much faster than sorting on two keys.
    return partitioned.sortWithinPartitions("word_number").mapInArrow(
        to_runs, RUNS_SCHEMA
    )


def _sort_contexts_within_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply a secondary sort by context to pairs already sorted by word.

    Each batch's last word is buffered, because its pairs may continue in the next batch.
    """

    def sort_batches(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sort_keys = [("word_number", "ascending"), ("context_number", "ascending")]
        return (
            pa.Table.from_batches(parts)
            .combine_chunks()
            .sort_by(sort_keys)
            .to_batches()
            if parts
            else []
        )

    buffered = []
    for batch in batches:
        word_ids = batch["word_number"].to_numpy()
        if last_word_start := int(np.searchsorted(word_ids, word_ids[-1])):
            yield from sort_batches([*buffered, batch[:last_word_start]])
            buffered = []
        buffered.append(batch[last_word_start:])
    yield from sort_batches(buffered)


def _train_diagonal(
    model: DataFrame, grid: DataFrame, round_: _TrainingRound
) -> DataFrame:
    diagonal = round_.number % round_.blocks
    tile = F.pmod(
        _block("number", round_.blocks) - F.col("is_context").cast("int") * diagonal,
        round_.blocks,
    )
    return _train_tiles(
        model.withColumn("tile", tile),
        grid.filter(F.col("diagonal") == diagonal),
        round_,
    )


def _train_top_words(
    model: DataFrame, pairs: DataFrame, top_words: DataFrame, round_: _TrainingRound
) -> DataFrame:
    def join_top_words(df: DataFrame, id_col: str, how: str = "left_semi") -> DataFrame:
        return df.join(
            F.broadcast(top_words.select(F.col("number").alias(id_col))), id_col, how
        )

    top_pairs = join_top_words(join_top_words(pairs, "word_number"), "context_number")
    runs = _pack_sorted_runs(
        top_pairs.withColumns({"diagonal": F.lit(0), "tile": F.lit(0)}), 1
    )
    trained = _train_tiles(
        join_top_words(model, "number").withColumn("tile", F.lit(0)), runs, round_
    )
    return trained.unionByName(join_top_words(model, "number", "left_anti"))


def _train_tiles(
    vectors: DataFrame, runs: DataFrame, round_: _TrainingRound
) -> DataFrame:
    """Train one tile per task from a stream sorted by Spark. A grouped UDF would load the whole tile at once."""
    # Long sequences of null lists or strings transfer to Python far more slowly than empty ones.
    runs = runs.drop("diagonal").withColumns(
        {"word": F.lit(""), "vector": F.array().cast("array<float>")}
    )
    combined = vectors.withColumn("pairs", F.lit(b"")).unionByName(
        runs, allowMissingColumns=True
    )
    sort_keys = F.asc_nulls_first("run"), "is_context", "number"
    sorted_tiles = combined.repartitionById(round_.blocks, "tile").sortWithinPartitions(
        *sort_keys
    )
    return sorted_tiles.mapInArrow(lambda batches: round_.train(batches), MODEL_SCHEMA)
