"""Registry of the jobs available from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("stargauge.plans", "stargauge.streaming")

Job = Callable[..., DataFrame]

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with the signature (spark, data, ...) as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_jobs.items()))
