"""Job discovery. A job is a public function that requires only ``spark`` and ``tables``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimrisk import plans, streaming


def _is_job(func: Callable) -> bool:
    sig = inspect.signature(func)
    required = [
        name for name, param in sig.parameters.items() if param.default is param.empty
    ]
    return required == ["spark", "tables"] and not func.__name__.startswith("_")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[name] = func
    return jobs


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
