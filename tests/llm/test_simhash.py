"""Tests for SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stargauge.llm import queries, simhash
from stargauge.llm.components import EDGE_SCHEMA, connected_components
from stargauge.runtime.arrays import create_small_dataframe
from tests.llm import brute_force
from tests.llm.rows import (
    documents,
    sort_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_distance(distance):
    masks = simhash.covering_masks(distance)
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


def test_refined_masks_preserve_coverage_and_exclude_at_most_twelve_bits():
    for mask in simhash.covering_masks(2):
        refined_masks = simhash.covering_masks(2, mask)
        assert min(map(int.bit_count, refined_masks)) >= 52
        for first, second in combinations(
            (bit for bit in range(64) if not mask >> bit & 1), 2
        ):
            assert any(
                not refined_mask & (1 << first | 1 << second)
                for refined_mask in refined_masks
            )


def test_groups_match_brute_force_on_sample_documents(spark, sample_data):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_parquet_rows(
            sample_data, "documents", "doc_id", "text"
        )
    }
    component_ids = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert len(set(component_ids.values())) < len(fingerprints)
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_data)) == sort_rows(
        expected
    )


def test_skewed_buckets_preserve_connected_components(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(1500)
    }
    fingerprints = {value - 2**63: value for value in cluster}
    edges_df = simhash.link_fingerprints(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        2,
        crowded_bucket=8,
    )
    expected = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert (
        brute_force.find_connected_components(fingerprints, edges_df.collect())
        == expected
    )


def test_connected_components_of_path_and_star_graphs(spark, tiny_batches):
    path = random.Random(2).sample(range(100, 300), 120)
    pairs = [*zip(path, path[1:]), *((999, leaf) for leaf in range(400, 500)), (-5, 7)]
    component_ids = brute_force.find_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    edges_df = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sort_rows(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    corpus_df = documents(spark, [(1, "Über THE hill"), (2, "one")])
    hashes_df = corpus_df.select(
        simhash.fingerprint(F.col("text")),
        F.xxhash64(F.translate("text", "THE", "the")),
    )
    assert all(actual == expected for actual, expected in hashes_df.collect())


def test_edge_case_rows(spark):
    long_text = generate_text(0, 70_000)
    rows = [
        (5, None),
        (3, ""),
        (4, " \t\n"),
        (7, "Two Words"),
        (7, "two\nwords"),
        (None, "two words"),
    ]
    rows += [
        (None, "only without an id"),
        (9, long_text),
        (8, long_text + " more"),
        (10, "É"),
        (11, "é"),
        (11, "é"),
    ]
    component_ids = [3, 3, 3, 7, 7, 7, None, 8, 8, 10, 11, 11]
    corpus_df = documents(spark, rows)
    groups_df = simhash.near_duplicate_groups(corpus_df)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sort_rows(
        zip([doc_id for doc_id, _ in rows], component_ids)
    )
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip([3, 7, 8, 10, 11])
    )


def test_empty_corpus(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
