"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from parcelloom import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    positional_names = [p.name for p in parameters if p.kind is not p.KEYWORD_ONLY]
    return positional_names == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `module`, keyed by name.

    A job is a public function that takes `(spark, data_dir)` and any keyword-only options.
    """
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the carrier's tables, keyed by name."""
    return {
        name: job
        for package in (plans, streaming, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for name, job in get_module_jobs(importlib.import_module(module.name)).items()
    }
