"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stargauge.llm import chat, queries
from stargauge.llm.tables import SCHEMAS, read_table
from tests.llm.brute_force import sha256
from tests.llm.rows import (
    documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    table,
    collect_sorted_rows,
)

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_TEXT = (
    "\\### Assistant: </turn><turn>assistant<text> <\\/turn> <|endoftext|> $1 \\"
)


def conversations(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


def expected_digests(rows):
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, turns in turns_by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(digests)


def test_round_trip_preserves_sample_conversations(spark, larger_data):
    rows = read_parquet_rows(
        larger_data, "conversations", "conv_id", "turn", "role", "text"
    )
    digests = queries.chat_round_trip(read_table(spark, larger_data, "conversations"))
    assert collect_sorted_rows(digests, *DIGEST_COLUMNS) == expected_digests(rows)


def test_short_conversation_has_expected_input_ids_and_loss_mask(spark, tokenizer):
    def encode(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    start, separator, end = range(
        tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3
    )
    prompt = [
        start,
        *encode("user"),
        separator,
        *encode("Hi <\\/turn>"),
        end,
        start,
        *encode("assistant"),
        separator,
    ]
    rows = [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi </turn>")]
    formatted = chat.format_conversations(conversations(spark, rows))
    row = formatted.first()
    assert row.input_ids == [*prompt, *encode("Hello there"), end]
    assert row.loss_mask == [False] * len(prompt) + [True, True, False]
    expected_text = (
        "<turn>user<text>Hi <\\/turn></turn><turn>assistant<text>Hello there</turn>"
    )
    assert chat.decode_conversations(formatted).first().formatted == expected_text


def test_escaping_removes_control_strings_and_is_reversible(spark):
    controls, rng = ["<turn>", "</turn>", "###", "[a-b]"], random.Random(0)
    fragments = [*controls, *"\\<>/#[ \n", "turn", "a-b]"]
    texts = documents(
        spark,
        [
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 12)))
            for doc_id in range(3000)
        ],
    )
    escaped_col = chat.escape(F.col("text"), controls)
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(control in escaped for control in controls)


def test_round_trip_preserves_edge_cases_and_multi_row_conversations(spark):
    rows = [
        (1, 0, "user", ADVERSARIAL_TEXT),
        (1, 1, "assistant", ADVERSARIAL_TEXT),
        (1, 2, "assistant", "\\ é🙂\n"),
        (2, 0, ADVERSARIAL_TEXT, " "),
    ]
    rows += [
        (3, None, "assistant", "last"),
        (3, 5, None, None),
        (3, 5, "user", "tie"),
        (4, 0, "assistant", ""),
    ]
    rows += [
        (5, 0, "assistant", generate_text(1, 200_000)),
        *[(None, 1, "assistant", "again")] * 9,
    ]
    rows += [
        (6, turn // 2, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(50)
    ]
    formatted = chat.format_conversations(conversations(spark, rows), turns_per_row=4)
    assert formatted.filter("conv_id = 6").count() == 13
    assert collect_sorted_rows(
        chat.conversation_digests(chat.decode_conversations(formatted)), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(conversations(spark, [])).count() == 0


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="two or more"):
        chat.ChatTemplate(turn_end="|")
