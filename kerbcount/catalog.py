"""Job discovery and lookup by name.

A job is a public function of this package whose first parameters are `(spark, data_dir)`.
"""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("kerbcount.plans", "kerbcount.streaming", "kerbcount.models")


@functools.cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs_by_name = {}
    for package in map(importlib.import_module, _PACKAGES):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: job for name, job in functions if _is_job(job, info.name)
            }
    return jobs_by_name


def _is_job(function: Callable, module_name: str) -> bool:
    is_public = function.__module__ == module_name and not function.__name__.startswith(
        "_"
    )
    return is_public and list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
