"""Test the end-to-end pipelines that start from raw text, including resuming after a failure."""

from collections import Counter

import pytest

from stargauge import settings
from stargauge.plans import forests, study
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.interruptions import Stopped, patch_with_failure


def list_part_files(output_dir, *table_names):
    return {
        path for name in table_names for path in (output_dir / name).rglob("part-*")
    }


def write_learned_data(spark, data_dir, output_dir):
    """Copy the reviews and a run's learned word vectors and clusters to a new data directory and return its path."""
    sources = {"reviews": f"{data_dir}/reviews.parquet"}
    sources |= {
        name: f"{output_dir}/{name}" for name in ("word_vectors", "word_clusters")
    }
    for name, source in sources.items():
        spark.read.parquet(source).write.parquet(f"{output_dir}/learned/{name}.parquet")
    return f"{output_dir}/learned"


def test_study_resumes_after_failure_and_matches_reference(
    spark, awkward_data, tmp_path
):
    with patch_with_failure(forests, "sweep_forest_sizes", at_call=1), pytest.raises(
        Stopped
    ):
        study.rating_study_end_to_end(spark, awkward_data, tmp_path)
    completed_tables = (
        "token_corpus",
        "word_vectors",
        "word_clusters",
        "tfidf_sets",
        "histogram_linear_sweep",
    )
    files_before_resume = list_part_files(tmp_path, *completed_tables)
    rows = study.rating_study_end_to_end(spark, awkward_data, tmp_path).collect()
    assert list_part_files(tmp_path, *completed_tables) == files_before_resume

    learned_dir = write_learned_data(spark, awkward_data, tmp_path)
    histogram_examples = brute_force.histogram_examples(learned_dir)
    embedding_examples = brute_force.build_embedding_examples(
        learned_dir, brute_force.word_vectors(learned_dir)
    )
    sweeps = {
        "tfidf_linear_sweep": (
            brute_force.build_tfidf_examples(awkward_data, False),
            settings.RAW_TFIDF_STEPS,
            1000,
        ),
        "tfidf_l2_linear_sweep": (
            brute_force.build_tfidf_examples(awkward_data, True),
            settings.UNIT_TFIDF_STEPS,
            5000,
        ),
        "embedding_linear_sweep": (embedding_examples, settings.EMBEDDING_STEPS, 5000),
        "histogram_linear_sweep": (histogram_examples, settings.HISTOGRAM_STEPS, 5000),
    }
    for name, (examples, step_sizes, max_iterations) in sweeps.items():
        expected = [
            (
                name,
                step,
                *brute_force.compute_holdout_error(examples, step, max_iterations),
            )
            for step in step_sizes
        ]
        assert_same_rows([row for row in rows if row.sweep == name], expected)
    split_counts = tuple(len(split.y) for split in histogram_examples.split())
    forest_rows = sorted(row for row in rows if row.sweep == "histogram_forest_sweep")
    assert [row[1:4] for row in forest_rows] == [
        (size, *split_counts) for size in settings.FOREST_SIZES
    ]
    assert len(rows) == 37


def test_text_predictions_match_saved_models(spark, awkward_data, tmp_path):
    study.text_to_forest_predictions(spark, awkward_data, tmp_path, num_clusters=4)
    vector_files = list_part_files(tmp_path, "word_vectors")
    forest_files = list_part_files(tmp_path, "forest_nodes")
    rows = study.text_to_forest_predictions(spark, awkward_data, tmp_path).collect()
    assert list_part_files(tmp_path, "word_vectors") == vector_files
    assert list_part_files(tmp_path, "forest_nodes").isdisjoint(forest_files)

    train, validation = brute_force.histogram_examples(
        write_learned_data(spark, awkward_data, tmp_path)
    ).split()
    nodes = [
        row.asDict() for row in spark.read.parquet(f"{tmp_path}/forest_nodes").collect()
    ]
    expected = zip(validation.y, brute_force.predict_with_forest(nodes, validation))
    assert_same_rows([(row.label, row.prediction) for row in rows], expected)
    assert all(train.y.min() <= row.prediction <= train.y.max() for row in rows)


def test_pipelines_handle_empty_input(spark, reviewless_data):
    assert study.text_to_forest_predictions(spark, reviewless_data).collect() == []
    rows = study.rating_study_end_to_end(spark, reviewless_data).collect()
    assert Counter(row[2:] for row in rows) == {(0, 0, None): 37}
