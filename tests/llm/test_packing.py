"""Tests for tokenization against the reference tokenizer, and for packing against exhaustive subset search."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.llm import packing, queries, tokenizing
from tests.llm.rows import (
    documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.sé1ß中🙂",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]
edge_case_texts = (
    st.none()
    | st.text(max_size=12)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
)
histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizing.load_vocabulary()


def check_and_get_sequence_lengths(chunks, capacity):
    """Check that sequences have consecutive IDs, contiguous chunks and no overflow, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=6))
def test_encode_matches_reference_tokenizer_and_round_trips(
    vocabulary, tokenizer, texts
):
    encoded = tokenizing.encode(vocabulary, pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded = tokenizing.decode(
        vocabulary.spellings,
        encoded.flatten().to_numpy(),
        encoded.value_lengths().to_numpy(),
    )
    assert decoded.to_pylist() == [text or "" for text in texts]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None)
@given(available=histograms, capacity=st.integers(0, 90))
def test_best_fit_subset_is_optimal(available, capacity):
    subset = packing.best_fit_subset(available, capacity)
    subset_sums = map(
        sum,
        product(
            *(
                range(0, length * count + 1, length)
                for length, count in available.items()
            )
        ),
    )
    assert sum(length * copies for length, copies in subset.items()) == max(
        total for total in subset_sums if total <= capacity
    )
    assert all(copies <= available[length] for length, copies in subset.items())


@settings(deadline=None)
@given(counts=st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_patterns_use_each_chunk_exactly_once(counts):
    used_counts = Counter()
    for pattern, repeats in packing.plan_patterns(counts, 40):
        assert sum(length * copies for length, copies in pattern.items()) <= 40
        used_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert used_counts == counts


def test_sample_documents_pack_losslessly_with_high_utilisation(
    spark, larger_data, tokenizer
):
    expected = []
    for doc_id, text in read_parquet_rows(larger_data, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    chunks = queries.packed_pieces(spark, larger_data).collect()
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    assert np.mean(check_and_get_sequence_lengths(chunks, 2048)) > 0.995 * 2048


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(1, 30_000)),
        *[(4, "the same row")] * 40,
    ]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(documents(spark, rows), capacity=48), capacity=48
    )
    chunks = packed_df.collect()
    check_and_get_sequence_lengths(chunks, 48)
    sequences = {}
    for row in packing.assemble_sequences(packed_df, capacity=48, pad_id=7).collect():
        sequences[row.sequence_id] = token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert token_ids[row.n_tokens :] == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (48 - row.n_tokens)
        )
    recovered = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        recovered[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert recovered == expected


def test_packing_is_independent_of_partitioning(spark):
    corpus_df = documents(
        spark, [(seed, generate_text(seed, seed % 7)) for seed in range(200)]
    )
    first_df, second_df = (
        packing.pack_chunks(packing.chunk_documents(corpus_df.repartition(n)))
        for n in (1, 4)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_handles_empty_corpus_and_rejects_oversized_chunks(spark):
    assert (
        packing.pack_chunks(packing.chunk_documents(documents(spark, []))).count() == 0
    )
    with pytest.raises(ValueError, match="between 1 and 2"):
        packing.pack_chunks(
            packing.chunk_documents(documents(spark, [(1, "a b c")])), capacity=2
        )
