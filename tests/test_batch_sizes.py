"""Verify that Python worker memory usage does not grow with partition size."""

from threading import Event

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stargauge.runtime.concurrency import side_by_side
from stargauge.runtime.summation import BLOCK_SIZE, sum_arrays

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_megabyte_rows(spark, n_rows):
    return spark.range(n_rows, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 1 << 20, "x").alias("block")
    )


def test_sum_arrays_reads_large_rows_in_small_batches(spark):
    def count_by_batch_size(batch, totals):
        totals[0][batch.num_rows] += batch.num_rows

    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    n_rows = sum_arrays(create_megabyte_rows(spark, 40), count_by_batch_size, 41)[0]
    assert n_rows[:10].sum() == n_rows.sum() == 40
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit


def test_batch_size_limit_persists_after_concurrent_job_finishes(spark):
    first_job_done = Event()

    def run_first_job():
        try:
            sum_arrays(spark.range(1), lambda batch, totals: None, 1)
        finally:
            first_job_done.set()

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.num_rows]}) for batch in batches)

    def run_second_job():
        first_job_done.wait()
        return [
            row.n
            for row in create_megabyte_rows(spark, 40)
            .mapInArrow(get_batch_sizes, "n bigint")
            .collect()
        ]

    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    _, batch_sizes = side_by_side(spark, run_first_job, run_second_job)
    assert sum(batch_sizes) == 40 and max(batch_sizes) < 10
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit


def test_sum_arrays_reassembles_chunked_result(spark):
    size = 70 * BLOCK_SIZE + 3

    def add_indices(batch, totals):
        totals[0] += batch.num_rows * np.arange(size)

    assert np.array_equal(
        sum_arrays(spark.range(3), add_indices, size)[0], 3 * np.arange(size)
    )
