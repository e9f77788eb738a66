"""Discover jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from rainlane import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all modules in ``rainlane.plans``, keyed by name."""
    modules = (
        import_module(entry.name)
        for entry in iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module whose first parameters are ``spark, tables_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_local_and_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_local_and_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "tables_dir",
        ]:
            jobs[name] = function
    return jobs


def writes_files(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job takes an ``output_dir`` for writing files in addition to its result."""
    return "output_dir" in inspect.signature(job).parameters
