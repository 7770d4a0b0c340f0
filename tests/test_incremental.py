"""Verify that chunked, repeated and interrupted feed merges produce the same tables as a single merge."""

import pytest

from stargauge.plans import incremental
from stargauge.sources import files
from stargauge.sources.inputs import InputError, Inputs
from tests.comparing import assert_matches_sql
from tests.interruptions import Stopped, patch_with_failure
from tests.tables import generate_edge_case_tables, write_table, write_tables
from tests.test_against_sql import SQL_BY_JOB


def make_feed_chunk_inputs(data_dir, chunk_dir, chunk_index):
    path = chunk_dir / f"piece{chunk_index}.parquet"
    write_table(
        path, "review_feed", generate_edge_case_tables()["review_feed"][chunk_index::3]
    )
    return Inputs(data_dir, {"review_feed": str(path)})


@pytest.mark.parametrize(
    "job", [incremental.upsert_review_histograms, incremental.update_idf_incremental]
)
def test_merge_is_idempotent_and_order_independent(spark, awkward_data, tmp_path, job):
    for chunk_index in 2, 0, 1, 2:
        result_df = job(
            spark,
            make_feed_chunk_inputs(awkward_data, tmp_path, chunk_index),
            tmp_path / "output",
        )
    assert_matches_sql(result_df, SQL_BY_JOB[job], awkward_data)


@pytest.mark.parametrize(
    "job, stopped_commit",
    [
        (incremental.upsert_review_histograms, 1),
        (incremental.upsert_review_histograms, 2),
        (incremental.upsert_review_histograms, 3),
        (incremental.update_idf_incremental, 3),
        (incremental.update_idf_incremental, 4),
    ],
)
def test_rerun_with_new_events_recovers_from_failed_commit(
    spark, awkward_data, tmp_path, job, stopped_commit
):
    with patch_with_failure(
        files, "write_bytes", at_call=stopped_commit
    ), pytest.raises(Stopped):
        job(
            spark,
            make_feed_chunk_inputs(awkward_data, tmp_path, 0),
            tmp_path / "output",
        )
    assert_matches_sql(
        job(spark, awkward_data, tmp_path / "output"), SQL_BY_JOB[job], awkward_data
    )


@pytest.mark.parametrize(
    "job, model",
    [
        (incremental.upsert_review_histograms, "word_clusters"),
        (incremental.update_idf_incremental, "stop_words"),
    ],
)
def test_rejects_update_to_table_built_from_different_inputs(
    spark, tmp_path, job, model
):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", tables)
    job(spark, data_dir, tmp_path / "output")
    for changed_table in model, "reviews":
        write_tables(tmp_path / "data", {changed_table: tables[changed_table][2:]})
        with pytest.raises(InputError, match=f"built from other.* {changed_table}"):
            job(spark, data_dir, tmp_path / "output")
    with pytest.raises(InputError, match="by their id"):
        job(spark, Inputs(data_dir, json_lines={"reviews": data_dir}))
