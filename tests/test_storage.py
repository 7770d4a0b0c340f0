"""Test input reads, output overwrites, stage reuse and batch commits."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from stargauge.plans import histograms, ingest, scoring, text, tfidf
from stargauge.runtime.arrays import create_small_dataframe
from stargauge.runtime.session import setting
from stargauge.sources import files
from stargauge.sources.batch_tables import AppendTable, RunningTable
from stargauge.sources.inputs import Inputs, read_table
from stargauge.sources.outputs import Outputs
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.interruptions import Stopped, patch_with_failure
from tests.tables import generate_edge_case_tables, read_rows, write_tables
from tests.test_against_sql import SQL_BY_JOB

OVERWRITE_JOBS = [
    ingest.ingest_review_json,
    text.store_token_corpus,
    tfidf.tfidf_feature_splits,
    histograms.histogram_feature_splits,
]


@pytest.mark.parametrize("job", OVERWRITE_JOBS, ids=lambda job: job.__name__)
def test_rerun_overwrites_only_its_output_tables(
    spark, awkward_data, reviewless_data, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("kept")
    for data in awkward_data, awkward_data, reviewless_data:
        assert_matches_sql(job(spark, data, tmp_path), SQL_BY_JOB[job], data)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_stored_feature_splits_contain_full_size_ml_vectors(
    spark, awkward_data, tmp_path
):
    tfidf.tfidf_feature_splits(spark, awkward_data, tmp_path)
    histograms.histogram_feature_splits(spark, awkward_data, tmp_path)
    for split in "train", "validation":
        tfidf_rows = spark.read.parquet(
            f"{tmp_path}/tfidf_sets/split={split}"
        ).collect()
        assert {row.features.size for row in tfidf_rows} == {2**20}
        histogram_vectors = [
            row.features
            for row in spark.read.parquet(
                f"{tmp_path}/histogram_sets/split={split}"
            ).collect()
        ]
        assert all(
            vector.size == 2000 and vector.values.sum() == pytest.approx(1)
            for vector in histogram_vectors
        )


def test_rejected_lines_are_quarantined_unchanged(spark, awkward_data, tmp_path):
    statuses = dict(
        ingest.validate_review_lines(spark, awkward_data, tmp_path)
        .drop("file_name")
        .collect()
    )
    lines = [
        (*line.values(), statuses[line["line_id"]])
        for line in read_rows(awkward_data, "review_lines")
    ]
    assert set(statuses.values()) == {
        "ok",
        "blank",
        "malformed",
        "no_rating",
        "no_year",
        "no_text",
    }

    def read_quarantine():
        return spark.read.parquet(f"{tmp_path}/quarantine").collect()

    assert_same_rows(
        read_quarantine(), [line for line in lines if line[3] not in ("ok", "blank")]
    )
    scoring.score_review_json(spark, awkward_data, tmp_path)
    assert_same_rows(
        read_quarantine(), [line[:3] for line in lines if line[3] == "malformed"]
    )
    ingest.ingest_review_json(spark, awkward_data, tmp_path)
    assert_same_rows(
        read_quarantine(), [line[1:3] for line in lines if line[3] == "malformed"]
    )


def test_corrupt_lines_are_classified_consistently_without_failing_jobs(
    spark, tmp_path
):
    # Synthetic corruption: a byte order mark, excessive nesting, control characters and an unpaired surrogate.
    malformed = [
        "\ufeff{}",
        '{"a":' + "[" * 100_000,
        "\0{}",
        "{}\x1a",
        '{"reviewText": "' + '\\"' * 100_000,
    ]
    parseable = [
        '{"reviewText": "\\ud83d \\u0000 \u2028 \x85"}',
        '{"reviewText": "' + '\\"' * 100_000 + '"}',
    ]
    lines = [
        (line_id, f"{line_id}.json", line)
        for line_id, line in enumerate(malformed + parseable)
    ]
    data = write_tables(tmp_path, {"review_lines": lines})
    statuses = [
        row.status
        for row in sorted(ingest.validate_review_lines(spark, data).collect())
    ]
    assert statuses == ["malformed"] * len(malformed) + ["no_rating"] * len(parseable)
    assert ingest.ingest_review_json(spark, data).count() == len(parseable)
    assert ingest.infer_review_schema(spark, data).collect() == [
        ("reviewText", "string", 2, 2)
    ]


def test_json_lines_and_parquet_inputs_give_same_results(spark, tmp_path):
    reviews = generate_edge_case_tables()["reviews"][:135]
    field_names = "productID", "overall", "reviewText", "reviewTime"
    lines = [
        json.dumps(dict(zip(field_names, review[1:]))) + "\r\n" for review in reviews
    ]
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "first.json").write_text("".join(lines[:50]) + "\nnot a record\n")
    (export_dir / "second.json.gz").write_bytes(
        gzip.compress("".join(lines[50:]).encode())
    )
    corpus = [(review[0], review[3]) for review in reviews]
    data = write_tables(
        tmp_path / "tables",
        generate_edge_case_tables() | {"reviews": reviews, "review_corpus": corpus},
    )
    json_inputs = Inputs(
        data,
        json_lines=dict.fromkeys(
            ["reviews", "review_corpus", "review_lines"], str(export_dir)
        ),
    )

    for job in (
        tfidf.tfidf_feature_splits,
        tfidf.product_top_terms,
        text.corpus_vocabulary,
    ):
        assert_same_rows(
            job(spark, json_inputs).drop("review_id").collect(),
            job(spark, data).drop("review_id").collect(),
        )
    indexed_rows = (
        ingest.number_review_records(spark, json_inputs)
        .orderBy("record_index")
        .collect()
    )
    assert [row.file_name for row in indexed_rows] == ["first.json"] * 51 + [
        "second.json.gz"
    ] * 85


def test_json_review_ids_are_stable_and_traceable_to_source_lines(
    spark, tmp_path, caplog
):
    # Every seventh line is deliberately malformed. The rest contain their own file name and line number.
    locations = [
        (name, line_no) for name in ("a.json", "b.json") for line_no in range(1, 101)
    ]
    (tmp_path / "exports").mkdir()
    for name, line_no in locations:
        with (tmp_path / "exports" / name).open("a") as export_file:
            print(
                (
                    json.dumps({"reviewText": f"{name}:{line_no}"})
                    if line_no % 7
                    else "{cut off"
                ),
                file=export_file,
            )
    expected = [
        (key, f"{name}:{line_no}", name, line_no)
        for key, (name, line_no) in enumerate(locations)
        if line_no % 7
    ]

    for split_bytes in "128m", "700":
        inputs = Inputs(
            json_lines={"reviews": f"{tmp_path}/exports"},
            load_folder=f"{tmp_path}/{split_bytes}",
        )
        with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            reviews_df = read_table(spark, inputs, "reviews").select(
                "review_id", "review_text"
            )
        loaded_df = spark.read.parquet(f"{inputs.load_folder}/loaded_reviews")
        lineage_df = reviews_df.join(
            loaded_df.select("review_id", "file_name", "line_number"), "review_id"
        )
        assert_same_rows(lineage_df.collect(), expected)
        rejected = spark.read.parquet(
            f"{inputs.load_folder}/malformed_reviews"
        ).collect()
        assert_same_rows(
            rejected,
            [
                (name, line_no, "{cut off")
                for name, line_no in locations
                if not line_no % 7
            ],
        )
    assert "28 lines are malformed" in caplog.text


def test_stop_words_default_to_english(spark, tmp_path):
    write_tables(tmp_path, {"reviews": [(1, None, None, "This is not my dog", None)]})
    inputs = Inputs(tables={"reviews": f"{tmp_path}/reviews.parquet"})
    assert text.remove_stop_words(spark, inputs).first().kept_text == "dog"
    assert (
        tfidf.tfidf_feature_splits(spark, inputs, tmp_path / "output").collect() == []
    )


def test_invalid_inputs_are_rejected():
    with pytest.raises(ValueError, match="Unknown tables"):
        Inputs(tables={"review": "somewhere"})
    with pytest.raises(ValueError, match="JSON Lines"):
        Inputs(json_lines={"word_vectors": "somewhere"})
    with pytest.raises(ValueError, match="reads 'reviews'"):
        Inputs().location("reviews")


def test_stage_is_rebuilt_only_if_incomplete_stale_or_forced(spark, tmp_path):
    source = tmp_path / "source.txt"
    outputs = Outputs(spark, tmp_path / "output")
    builds = []
    source.write_text("one")

    def is_rebuilt(**settings):
        builds.clear()
        outputs.stage(
            "table",
            lambda: builds.append(outputs.write("table", spark.range(1))),
            [str(source)],
            **settings,
        )
        return bool(builds)

    assert is_rebuilt(size=1) and not is_rebuilt(size=1)
    assert is_rebuilt(size=2) and is_rebuilt(size=2, reuse=False)
    source.write_text("changed")
    assert is_rebuilt(size=2) and not is_rebuilt(size=2)
    with patch_with_failure(files, "write_bytes", at_call=1), pytest.raises(Stopped):
        is_rebuilt(size=3)
    assert is_rebuilt(size=2)


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with patch_with_failure(files, "write_bytes", at_call=1), pytest.raises(Stopped):
        table.commit(0, spark.range(5))
    assert table.read().count() == 0
    for batch_id, n_rows in (0, 2), (0, 9), (1, 3):
        table.commit(batch_id, spark.range(n_rows))
    assert table.read().count() == 5


def test_running_totals_across_snapshots(spark, tmp_path):
    def merge_totals(totals_df, changes_df):
        return totals_df.union(changes_df).groupBy("key").agg(F.sum("n").alias("n"))

    table = RunningTable(
        spark, str(tmp_path), "key int, n bigint", merge_totals, snapshot_every=4
    )
    for batch_id in range(11):
        table.commit(
            batch_id,
            create_small_dataframe(
                spark, [(batch_id % 2, 1 << batch_id)], "key int, n bigint"
            ),
        )
    for before_batch_id in 0, 1, 4, 5, 6, 11:
        assert (
            sum(row.n for row in table.read(before_batch_id).collect())
            == (1 << before_batch_id) - 1
        )
    assert table.next_batch() == 11
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=8",
        "batch=9",
        "batch=10",
    }
