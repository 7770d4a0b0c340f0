"""Fault injection helpers that simulate job crashes and executor loss."""

from unittest import mock


class Stopped(Exception):
    """Raised by a patched function to simulate a job crash."""


def patch_with_failure(target, name: str, at_call: int | None = None):
    """Return a patch that counts calls to a function and raises `Stopped` on call number `at_call`, if given."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == at_call:
            raise Stopped
        return original(*args, **kwargs)

    return mock.patch.object(target, name, autospec=True, side_effect=wrapper)


def simulate_executor_loss(spark) -> None:
    """Drop all cached partitions and shuffle outputs to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def patch_with_executor_loss(spark, target, name: str):
    """Return a patch that simulates executor loss before each call to a function."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        simulate_executor_loss(spark)
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)
