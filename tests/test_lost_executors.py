"""Test that results are unchanged when cached data and shuffle files are lost between passes."""

import pytest

from stargauge.models import forest_training, kmeans, wide
from stargauge.plans import clusters, forests, ingest, ingest_sql, linear
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.interruptions import simulate_executor_loss, patch_with_executor_loss


@pytest.mark.parametrize(
    "job, module, one_pass",
    [
        (linear.fit_tfidf_linear_weights, wide, "sum_arrays"),
        (clusters.refine_cluster_centres, kmeans, "sum_arrays"),
        (forests.fit_histogram_forest, forest_training, "_find_splits"),
    ],
    ids=["descent", "kmeans", "forest"],
)
def test_training_result_is_unchanged_after_executor_loss(
    spark, awkward_data, job, module, one_pass
):
    expected = job(spark, awkward_data).collect()
    with patch_with_executor_loss(spark, module, one_pass):
        assert_same_rows(job(spark, awkward_data).collect(), expected, tolerance=1e-12)


def test_record_indices_are_unchanged_after_executor_loss(spark, awkward_data):
    indexed_df = ingest.number_review_records(spark, awkward_data)
    simulate_executor_loss(spark)
    assert_matches_sql(indexed_df, ingest_sql.RECORD_NUMBERS_SQL, awkward_data)
