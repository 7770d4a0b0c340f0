"""Streams end in the same result whatever the order of arrival, the batch sizes and the stops."""

import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stargauge.plans.running_tables import unknown_words
from stargauge.sources import files
from stargauge.sources.inputs import Inputs
from stargauge.streaming import (
    learning,
    loading,
    loading_sql,
    predictions,
    products,
    vocabulary,
)
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.interruptions import Stopped, patch_with_failure
from tests.tables import generate_edge_case_tables, read_rows, write_table, write_tables
from tests.test_against_sql import SQL_BY_JOB

FEED_JOBS = [
    predictions.stream_score_reviews,
    predictions.stream_daily_rmse,
    products.stream_product_ratings,
    vocabulary.stream_document_frequencies,
    vocabulary.stream_unknown_words,
]


def run_microbatches_with_crash(spark, job, data, folder):
    """Deliver the feed as four files, one batch each, with a crash between a write and its commit marker."""
    events = generate_edge_case_tables()["review_feed"]
    random.Random(job.__name__).shuffle(events)
    inputs = Inputs(data, {"review_feed": str(folder / "feed")})

    def deliver(*pieces):
        for piece in pieces:
            write_table(
                folder / "feed" / f"{piece}.parquet", "review_feed", events[piece::4]
            )
        return job(spark, inputs, folder / "output", batch_bytes=1)

    deliver(0)
    with patch_with_failure(files, "write_bytes", at_call=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(1, 2)
    deliver(3)
    return deliver()


@pytest.mark.parametrize("job", FEED_JOBS, ids=lambda job: job.__name__)
def test_the_feed_in_pieces(spark, awkward_data, tmp_path, job):
    assert_matches_sql(
        run_microbatches_with_crash(spark, job, awkward_data, tmp_path),
        SQL_BY_JOB[job],
        awkward_data,
    )


def expected_daily_weights(folder):
    vectors = brute_force.word_vectors(folder)
    days = defaultdict(list)
    for event in {
        event["event_id"]: event for event in read_rows(folder, "review_feed")
    }.values():
        mean = brute_force.mean_vector(
            brute_force.tokens(event["review_text"]), vectors
        )
        if mean is not None and brute_force.is_rated(event):
            days[event["received_at"].date()].append((mean, event["overall"]))
    weights = np.zeros_like(vectors["pet"])
    for row in read_rows(folder, "linear_weights"):
        if row["model_name"] == "embedding":
            weights[row["feature_index"]] = row["weight"]
    for number, day in enumerate(sorted(days), 1):
        weights = weights - np.mean(
            [(weights @ x - y) * x for x, y in days[day]], axis=0
        ) / np.sqrt(number)
    return [(dim, weight, len(days)) for dim, weight in enumerate(weights)]


@pytest.mark.parametrize("fixture", ["sample_data", "reviewless_data"])
def test_online_model(spark, request, fixture):
    data = request.getfixturevalue(fixture)
    assert_same_rows(
        learning.stream_online_linear(spark, data).collect(),
        expected_daily_weights(data),
    )


def test_online_model_from_the_feed_in_pieces(spark, awkward_data, tmp_path):
    result = run_microbatches_with_crash(
        spark, learning.stream_online_linear, awkward_data, tmp_path
    )
    assert_same_rows(result.collect(), expected_daily_weights(awkward_data))


def test_online_model_before_any_file_has_arrived(spark, reviewless_data, tmp_path):
    result = learning.stream_online_linear(
        spark, Inputs(reviewless_data, {"review_feed": str(tmp_path)})
    )
    assert_same_rows(result.collect(), expected_daily_weights(reviewless_data))


def test_files_are_loaded_once_as_they_land(spark, tmp_path):
    names = ["first.json", "second one+%41.json", "third.json"]
    lines = [
        (line_id, names[line_id % 3], line)
        for line_id, _, line in generate_edge_case_tables()["review_lines"]
    ]
    data = write_tables(
        tmp_path / "data", generate_edge_case_tables() | {"review_lines": lines}
    )
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(*arriving):
        for name in arriving:
            (landing / name).write_text(
                "".join(
                    f"{line}\n" for _, file_name, line in lines if file_name == name
                )
            )
        inputs = Inputs(json_lines={"review_lines": str(landing)})
        return loading.stream_ingest_review_json(
            spark, inputs, tmp_path / "output", batch_bytes=1
        )

    with patch_with_failure(files, "write_bytes", at_call=4), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        land(*names[:2])
    assert_matches_sql(land(names[2]), loading_sql.FILE_OUTCOMES_SQL, data)


def test_lines_from_a_table_are_not_loaded_again(spark, awkward_data, tmp_path):
    loading.stream_ingest_review_json(spark, awkward_data, tmp_path)
    again = loading.stream_ingest_review_json(spark, awkward_data, tmp_path)
    assert_matches_sql(again, loading_sql.FILE_OUTCOMES_SQL, awkward_data)


@pytest.mark.parametrize(
    "stopped_commit",
    [1, 2, 3],
    ids=["before the files", "after the files", "in the stream"],
)
def test_a_growing_table_of_lines_is_loaded_once(spark, tmp_path, stopped_commit):
    tables = generate_edge_case_tables()
    old = tables["review_lines"][:40]
    new = [*tables["review_lines"][40:], (5000, "new.json", "{}"), (5001, "", "{}")]

    def load(lines):
        data = write_tables(tmp_path / "data", tables | {"review_lines": lines})
        return loading.stream_ingest_review_json(spark, data, tmp_path / "output")

    load(old if stopped_commit > 1 else [])
    with patch_with_failure(
        files, "write_bytes", at_call=stopped_commit
    ), pytest.raises((Stopped, StreamingQueryException)):
        load(old + new[::2])
    assert_matches_sql(
        load(old + new), loading_sql.FILE_OUTCOMES_SQL, str(tmp_path / "data")
    )


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[0, 1], [2]], [[2], [0, 1, 2]]])
def test_withdrawing_a_huge_rating_leaves_the_others_intact(spark, tmp_path, batches):
    early = datetime(2015, 7, 1)
    late = datetime(2015, 7, 2)
    versions = [(1, 1e18, early), (2, 4.0, early), (1, 5.0, late)]
    events = [
        (2**62 + n, review, "p", rating, "dog", None, at, at)
        for n, (review, rating, at) in enumerate(versions)
    ]
    models = {
        "word_vectors": [("dog", [2.0])],
        "linear_weights": [("embedding", 0, 1.5)],
    }
    inputs = Inputs(
        write_tables(tmp_path, models), {"review_feed": str(tmp_path / "feed")}
    )
    for number, batch in enumerate(batches):
        write_table(
            tmp_path / "feed" / f"{number}.parquet",
            "review_feed",
            [events[n] for n in batch],
        )
        result = products.stream_product_ratings(spark, inputs, tmp_path / "output")
    assert result.collect() == [("p", 2, 3.0, 4.5)]


def test_reviews_that_share_an_entry_of_the_state_keep_their_own_versions(
    spark, tmp_path
):
    early = datetime(2015, 7, 1)
    late = datetime(2015, 7, 2)
    reviews = [-(2**63), -1, 0, 255, 256, 2**63 - 2, 2**63 - 1]
    batches = [
        [(review, 1.0, early) for review in reviews],
        [(0, 8.0, late)],
        [(255, 8.0, late), (0, 2.0, early)],
    ]
    models = {
        "word_vectors": [("dog", [2.0])],
        "linear_weights": [("embedding", 0, 1.5)],
    }
    inputs = Inputs(
        write_tables(tmp_path, models), {"review_feed": str(tmp_path / "feed")}
    )
    for number, batch in enumerate(batches):
        versions = enumerate(batch, 10 * number)
        events = [
            (event, review, "p", rating, "dog", None, at, at)
            for event, (review, rating, at) in versions
        ]
        write_table(tmp_path / "feed" / f"{number}.parquet", "review_feed", events)
        result = products.stream_product_ratings(spark, inputs, tmp_path / "output")
    assert result.collect() == [("p", 7, 3.0, 3.0)]


def test_with_an_interval_a_stream_runs_until_it_is_stopped(
    spark, awkward_data, tmp_path
):
    job = vocabulary.stream_unknown_words
    events = generate_edge_case_tables()["review_feed"]
    feed = tmp_path / "feed"
    arriving = tmp_path / "second.parquet"
    write_table(feed / "first.parquet", "review_feed", events[::2])
    write_table(arriving, "review_feed", events[1::2])
    inputs = Inputs(awkward_data, {"review_feed": str(feed)})
    table = unknown_words(spark, f"{tmp_path}/stream_unknown_words/unknown_words")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job, spark, inputs, tmp_path, interval="1 second")
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                assert table.read().count() > 0
                (feed / arriving.name).hardlink_to(arriving)
                query.processAllAvailable()
            finally:
                query.stop()
    assert_matches_sql(running.result(), SQL_BY_JOB[job], awkward_data)


def test_a_stream_keeps_its_state_in_rocksdb_and_leaves_the_session_as_it_was(
    spark, awkward_data, tmp_path
):
    before = spark.conf.getAll
    vocabulary.stream_unknown_words(spark, awkward_data, tmp_path)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "stream_unknown_words/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == before
    assert spark.streams.active == []
