"""Look up predefined jobs by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from biograft.queries import (
    estimates,
    extraction,
    indexing,
    learning,
    matching,
    merging,
    requests,
    searching,
    storage,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    extraction,
    merging,
    matching,
    storage,
    indexing,
    searching,
    requests,
    estimates,
    learning,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring, without double backticks."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
