"""Concurrent execution of independent Spark pipelines."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stargauge.runtime.sizing import limit_arrow_batch_bytes


def side_by_side[Result](
    spark: SparkSession, *pipelines: Callable[[], Result]
) -> list[Result]:
    """Run each pipeline in its own thread, and return the results in order once all have finished.

    Iterative training leaves executors idle between iterations; other pipelines can use that capacity.
    """
    # Spark config is session-wide, so set the Arrow batch limit around all threads.
    # Otherwise one pipeline could reset the limit while the others are still running.
    with (
        limit_arrow_batch_bytes(spark),
        ThreadPoolExecutor(max(1, len(pipelines))) as pool,
    ):
        futures = [
            pool.submit(inheritable_thread_target(spark)(pipeline))
            for pipeline in pipelines
        ]
    return [future.result() for future in futures]
