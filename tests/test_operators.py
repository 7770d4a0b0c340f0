"""Test operator and runtime code paths that the job-level tests do not cover."""

from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stargauge.models import optimum
from stargauge.operators import tokens
from stargauge.operators.lookup import join_words
from stargauge.operators.ranking import add_sorted_row_index
from stargauge.operators.tfidf import with_bucket
from stargauge.plans import histograms, text, text_sql
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.scratch import get_shared_folder
from stargauge.runtime.sizing import spread
from stargauge.runtime.summation import BLOCK_SIZE, sum_arrays
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_skew_join_matches_regular_join(spark, how):
    words = ["hot"] * 100 + ["hotunknown"] * 100 + [f"w{i % 50}" for i in range(100)]
    words_df = create_small_dataframe(spark, enumerate(words), "id int, word string")
    lookup_df = create_small_dataframe(
        spark,
        enumerate(["hot", *(f"w{i}" for i in range(30, 70))]),
        "n int, word string",
    )
    assert_same_rows(
        join_words(words_df, lookup_df, how).collect(),
        words_df.join(lookup_df, "word", how).collect(),
    )


def test_large_stop_word_list_falls_back_to_join(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_INLINE_STOP_WORDS", 2)
    assert_matches_sql(
        text.remove_stop_words(spark, awkward_data),
        text_sql.KEPT_TOKENS_SQL,
        awkward_data,
    )


def test_words_hash_to_expected_buckets(spark):
    expected = {"dog": 54556, "bad": 669668, "toy": 770565, "good": 899864}
    assert (
        dict(
            with_bucket(
                create_small_dataframe(spark, zip(expected), "word string")
            ).collect()
        )
        == expected
    )


def test_out_of_range_cluster_id_raises(spark, awkward_data):
    with pytest.raises(PySparkException, match="does not fit a histogram of width 50"):
        histograms.review_cluster_histograms(
            spark, awkward_data, num_clusters=50
        ).collect()


def test_row_indices_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        indexed_df = add_sorted_row_index(
            spark.range(5000).select((F.col("id") * 37 % 5000).alias("key")),
            ["key"],
            "number",
        )
        assert indexed_df.rdd.getNumPartitions() > 1
        assert sorted(indexed_df.collect()) == [(key, key) for key in range(5000)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repartitions_only_scans_with_few_partitions(spark):
    single_partition_df = spark.range(100, numPartitions=1)
    many_partitions_df = spark.range(100, numPartitions=50)
    assert (
        spread(single_partition_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(many_partitions_df, "id") is many_partitions_df


@pytest.mark.parametrize("shuffled", [False, True])
def test_array_sums_by_group(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("nothing_fits_broadcast")
    size, ids = 2 * BLOCK_SIZE + 3, np.arange(100_000)

    def accumulate(batch, totals):
        batch_ids = batch["id"].to_numpy()
        for group in 0, 1:
            np.add.at(
                totals[group],
                batch_ids[batch_ids % 3 == group] % size,
                batch_ids[batch_ids % 3 == group],
            )

    totals = sum_arrays(
        spark.range(len(ids), numPartitions=20), accumulate, size, groups=3
    )
    for group in 0, 1:
        np.testing.assert_array_equal(
            totals[group], np.bincount(ids % size, ids * (ids % 3 == group))
        )
    assert not totals[2].any()


def test_factors_from_many_partitions_are_merged_in_two_stages(spark, monkeypatch):
    monkeypatch.setattr(optimum, "FACTORS_PER_MERGE", 2)
    x = np.random.default_rng(0).normal(size=(200, 3))
    rows = [("train", row @ [1, -2, 3], row) for row in x]
    examples_df = create_small_dataframe(
        spark, rows, "split string, label double, x array<double>"
    )
    factor = optimum.factor_by_split(examples_df.repartition(4), "x")["train"]
    assert factor.count == 200
    assert factor.shortest_solution() == pytest.approx([1, -2, 3])


def make_fake_session(master, conf):
    context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    checkpoint_dir = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
