"""Tests comparing the multi-pattern contamination search with a brute-force n-gram lookup."""

import numpy as np
import pyarrow as pa
import pytest

from stargauge.llm import decontamination, queries
from stargauge.llm.words import LETTERS_AND_DIGITS, Words
from stargauge.runtime.session import setting
from stargauge.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.llm import brute_force
from tests.llm.rows import (
    documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    table,
    collect_sorted_rows,
)

# Synthetic benchmark questions and documents.
QUESTION = "What is 12 times 7, if the Café opens at nine and closes at five?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Needle"),
    (4, "a b"),
    (5, None),
    (6, "?!"),
]
BENCHMARK_ITEMS += [(None, "zz top")] + [
    (20 + number, generate_text(number, 3 + number, vocabulary=2))
    for number in range(12)
]
ROWS = [
    (1, f"Intro. {QUESTION.upper()}"),
    (2, f"x_{QUESTION}_y"),
    (2, f"x_{QUESTION}_y"),
    (2, "clean"),
]
ROWS += [(3, None), (4, "")]
ROWS += [
    (None, "a NEEDLE,needles"),
    (None, "fine"),
    (5, "ends with a"),
    (6, "b starts"),
    (7, "ZZ-Top"),
]
ROWS += [
    (8, f"{generate_text(0, 300_000)} {QUESTION}"),
    *((30 + seed, generate_text(seed, 400, vocabulary=3)) for seed in range(20)),
]


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def test_matches_brute_force_on_sample_documents(spark, larger_data):
    rows = read_parquet_rows(larger_data, "documents", "doc_id", "text")
    items = read_parquet_rows(larger_data, "benchmark", "item_id", "text")
    reports = brute_force.contamination([text for _, text in rows], items)
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(hits),
        )
        for (doc_id, _), (n_words, hits, item_ids) in zip(rows, reports)
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, larger_data)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 28, 20_000], ids=["one pass", "several passes"]
)
def test_matches_brute_force_on_edge_cases_and_short_items(spark, broadcast_bytes):
    reports = brute_force.contamination([text for _, text in ROWS], BENCHMARK_ITEMS)
    corpus = documents(spark, ROWS)
    with setting(spark, BROADCAST_LIMIT_SETTING, str(broadcast_bytes)):
        report_df = decontamination.find_contamination(
            corpus, benchmark(spark, BENCHMARK_ITEMS)
        )
        clean_df = decontamination.drop_contaminated(
            corpus, benchmark(spark, BENCHMARK_ITEMS)
        )
    assert collect_sorted_rows(report_df) == sort_rows(
        (doc_id, *report) for (doc_id, _), report in zip(ROWS, reports)
    )
    assert clean_df.columns == corpus.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row, (_, hits, _) in zip(ROWS, reports) if not hits
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontamination.find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    report_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted_rows(report_df) == [(1, 2, [], [])]


def test_search_skips_most_words_in_clean_text(monkeypatch):
    items = pa.table({"item_id": ["1"], "text": [generate_text(1, 500)]})
    (search_table,) = decontamination.compile_patterns(items, 10).tables
    words = Words(pa.array([generate_text(2, 50_000)]), LETTERS_AND_DIGITS)
    hashed_indices = []
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: hashed_indices.append(indices) or Words.hashes(words, indices),
    )
    assert len(decontamination.find_candidate_ends(words, search_table)) < 200
    assert len(np.concatenate(hashed_indices)) < len(words) / 2
