"""Registry of the library's jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics history identity models plans quality sources steps streaming".split()
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir, **options)`` as a CLI job."""
    _JOBS[function.__name__] = function
    return function


@cache
def jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package in (import_module(f"marksdue.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_job_summary(function: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(function).splitlines()[0]
