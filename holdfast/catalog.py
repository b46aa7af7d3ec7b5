"""Job discovery for the CLI and for tools that run every job."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _takes_data_dir(member)
    }


def _takes_data_dir(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
