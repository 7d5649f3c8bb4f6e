"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("kerbflow.plans", "kerbflow.streaming", "kerbflow.models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the job packages, keyed by name."""
    return {
        name: job
        for module in _iter_job_modules()
        for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_table_jobs() -> dict[str, Job]:
    """Return the jobs that read a data directory and can be called as ``job(spark, data_dir)``."""
    return {
        name: job
        for name, job in discover_jobs().items()
        if "data_dir" in inspect.signature(job).parameters
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            yield importlib.import_module(module_info.name)
