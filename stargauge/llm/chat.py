"""Convert conversations to token ids and loss masks by token-level assembly.

Roles and texts are encoded separately and inserted between reserved ids. These ids are above the vocabulary range,
so encoding text can never produce them. Control strings inside texts are also escaped to keep the decoded form
unambiguous. Each turn is formatted as `<turn>role<text>content</turn>`.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stargauge.llm.tokenizing import decode, encode, load_vocabulary
from stargauge.llm.words import slice_by_size
from stargauge.operators.ranking import add_sorted_row_index
from stargauge.operators.salting import join_salted, add_salt, collect_salts
from stargauge.runtime.arrays import (
    ELEMENTS_PER_CHUNK,
    expand_ranges,
    counts_to_offsets,
    to_ragged_lists,
)
from stargauge.runtime.scratch import materialize_table
from stargauge.runtime.sizing import fits_broadcast

# Conversations with more turns than this are split across multiple rows.
TURNS_PER_ROW = 1024
ASSEMBLY_BATCH_BYTES = 4 << 20

ROW_COLUMNS = ["conv_id", "part", "n_parts"]
ROW_SCHEMA = "conv_id bigint, part bigint, n_parts bigint"
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Marker strings for the three reserved ids, and the roles whose text contributes to the training loss."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError(
                "A marker needs two or more characters, and no backslash, to be escaped."
            )

    @property
    def markers(self) -> list[str]:
        """The control strings, ordered by token id."""
        return [self.turn_start, self.text_start, self.turn_end]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Assemble `conversations(conv_id, turn, role, text)` into `input_ids` and a `loss_mask` of the same length.

    The mask covers only the text of the trained roles. Each conversation produces one row, or `n_parts` rows
    indexed by `part` if it has more than `turns_per_row` turns. Null roles and texts are treated as empty. Turns
    are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept as separate turns, and
    rows with a null `conv_id` form one conversation.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    control_strings = [*template.markers, *vocabulary.special_strings]
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    turn = F.struct(F.col("turn").isNull().alias("is_unnumbered"), "turn", role, text)
    turns = _with_parts(
        conversations.select(F.col("conv_id").cast("bigint"), turn.alias("turn")),
        turns_per_row,
    )
    grouped_turns = turns.groupBy(ROW_COLUMNS).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    segments = grouped_turns.select(
        *ROW_COLUMNS,
        F.transform("turns.role", lambda value: escape(value, control_strings)).alias(
            "roles"
        ),
        F.transform("turns.text", lambda value: escape(value, control_strings)).alias(
            "texts"
        ),
        F.transform(
            "turns.role", lambda value: value.isin(*template.trained_roles)
        ).alias("is_trained"),
        F.aggregate(
            "turns.text", F.lit(0), lambda acc, value: acc + F.octet_length(value)
        ).alias("n_bytes"),
    )
    assemble = partial(
        _assemble_batches, conversations.sparkSession.sparkContext.broadcast(vocabulary)
    )
    return segments.mapInArrow(
        assemble, f"{ROW_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    )


def decode_conversations(
    formatted: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Decode the output of `format_conversations` using only its token ids and loss masks.

    Return the unescaped `turns` (role and text) and `loss_text`, and the escaped `formatted` text with its markers.
    """
    spellings = pa.concat_arrays(
        [
            load_vocabulary(tokenizer_path).spellings,
            pa.array(template.markers, pa.binary()),
        ]
    )
    kernel = partial(
        _decode_batches, formatted.sparkSession.sparkContext.broadcast(spellings)
    )
    schema = f"{ROW_SCHEMA}, roles array<string>, texts array<string>, loss_texts array<string>, formatted string"
    decoded = formatted.select(*ROW_COLUMNS, "input_ids", "loss_mask").mapInArrow(
        kernel, schema
    )

    def unescape_turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    loss_text = F.array_join(F.transform("loss_texts", unescape), "")
    turns = F.zip_with("roles", "texts", unescape_turn)
    return decoded.select(
        *ROW_COLUMNS, turns.alias("turns"), loss_text.alias("loss_text"), "formatted"
    )


def conversation_digests(decoded: DataFrame) -> DataFrame:
    """Aggregate `decode_conversations` output into one `DIGEST_SCHEMA` row per conversation.

    The digests are used to validate against the source. `turns_sha256` hashes role, newline, text, newline for each
    turn. Single-row conversations are hashed before the shuffle. Partial SHA-256 digests cannot be merged, so the
    rows of longer conversations are hashed incrementally, in order.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )

    def hash_if_single_part(text: Column) -> Column:
        return F.when(F.col("n_parts") == 1, F.sha2(text, 256)).otherwise(text)

    parts = decoded.select(
        *ROW_COLUMNS,
        F.size("turns").alias("n_turns"),
        hash_if_single_part(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").alias("loss_chars"),
        hash_if_single_part(F.col("loss_text")).alias("loss_sha256"),
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(_digest_batches, from_arrow_schema(DIGEST_SCHEMA))


def escape(text: Column, control_strings: Sequence[str]) -> Column:
    """Escape each control string with a backslash after its first character, and double existing backslashes."""
    patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _with_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Add `part` and `n_parts`. Turns of long conversations are indexed with a distributed sort, not in one task."""
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    long_convs = materialize_table(
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"))
        .where(F.col("n_turns") > turns_per_row)
    )
    if long_convs.isEmpty():
        return turns.withColumns(single_part_cols)

    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("conv_id").alias("key")
    long_keys = (
        F.broadcast(long_convs) if fits_broadcast(long_convs) else long_convs
    ).select(join_key)
    keyed = turns.select("*", join_key)
    long_turns = keyed.join(long_keys, "key", "left_semi").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    indexed = add_salt(
        add_sorted_row_index(
            materialize_table(long_turns), ["key", "turn", "copy"], "number"
        ),
        "number",
    )
    ranges = indexed.groupBy("key").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), collect_salts()
    )
    split_turns = join_salted(indexed, ranges, ["key"]).select(
        *turns.columns,
        F.expr(f"(number - first) div {turns_per_row}").alias("part"),
        F.expr(f"(last - first) div {turns_per_row} + 1").alias("n_parts"),
    )
    return (
        keyed.join(long_keys, "key", "left_anti")
        .drop("key")
        .withColumns(single_part_cols)
        .unionByName(split_turns)
    )


def _assemble_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for rows in slice_by_size(
            input_batch["n_bytes"].to_numpy(), ASSEMBLY_BATCH_BYTES
        ):
            batch = input_batch[rows]
            roles, texts = (
                encode(vocabulary.value, batch[name].flatten())
                for name in ("roles", "texts")
            )
            is_trained = batch["is_trained"].flatten().to_numpy(zero_copy_only=False)
            ids, mask, turn_offsets = _concat_turns(
                roles, texts, is_trained, len(vocabulary.value.spellings)
            )
            lengths = np.diff(
                turn_offsets[
                    counts_to_offsets(batch["texts"].value_lengths().to_numpy())
                ]
            )
            token_cols = {
                "input_ids": to_ragged_lists(lengths, ids),
                "loss_mask": to_ragged_lists(lengths, mask),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ROW_COLUMNS} | token_cols
            )


def _concat_turns(
    roles: pa.Array, texts: pa.Array, is_trained: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Concatenate turns and return their token ids, loss mask and offsets. Positions are computed with prefix sums."""
    role_lengths = roles.value_lengths().to_numpy()
    text_lengths = texts.value_lengths().to_numpy()
    turn_offsets = counts_to_offsets(role_lengths + text_lengths + 3)
    role_starts = turn_offsets[:-1] + 1
    text_starts = role_starts + role_lengths + 1
    text_ends = text_starts + text_lengths

    ids = np.empty(turn_offsets[-1], np.int32)
    for reserved_id, positions in enumerate(
        (role_starts - 1, text_starts - 1, text_ends), vocab_size
    ):
        ids[positions] = reserved_id
    ids[expand_ranges(role_starts, role_lengths)[1]] = roles.flatten().to_numpy()
    ids[expand_ranges(text_starts, text_lengths)[1]] = texts.flatten().to_numpy()

    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[text_starts[is_trained]] += 1
    mask_deltas[text_ends[is_trained]] -= 1
    return ids, np.cumsum(mask_deltas, dtype=np.int8) > 0, turn_offsets


def _decode_batches(
    spellings: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            batch["input_ids"].value_lengths().to_numpy(), ELEMENTS_PER_CHUNK
        ):
            yield _decode_rows(spellings.value, batch[rows])


def _decode_rows(spellings: pa.Array, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch["input_ids"].flatten().to_numpy()
    lengths = batch["input_ids"].value_lengths().to_numpy()
    mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    vocab_size = len(spellings) - 3
    turns_started, texts_started, turns_ended = (
        np.cumsum(ids == vocab_size + offset) for offset in range(3)
    )
    is_content = ids < vocab_size
    n_turns = np.diff(turns_started[np.cumsum(lengths) - 1], prepend=0)

    def decode_by_turn(token_mask: np.ndarray) -> pa.Array:
        counts = np.bincount(turns_started[token_mask] - 1, minlength=turns_started[-1])
        return to_ragged_lists(n_turns, decode(spellings, ids[token_mask], counts))

    return pa.record_batch(
        {
            **{name: batch[name] for name in ROW_COLUMNS},
            "roles": decode_by_turn(is_content & (turns_started > texts_started)),
            "texts": decode_by_turn(is_content & (texts_started > turns_ended)),
            "loss_texts": decode_by_turn(mask),
            "formatted": decode(spellings, ids, lengths),
        }
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    summaries = (
        _summarise_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(summaries, DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def _summarise_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    for part in parts:
        if part["n_parts"] == 1:
            return part
        for name in totals:
            totals[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return {"conv_id": conv_id, **totals} | {
        name: digest.hexdigest() for name, digest in digests.items()
    }
