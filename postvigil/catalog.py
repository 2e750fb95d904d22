"""Discovery of query and job entry points, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from postvigil import jobs, plans, streaming
from postvigil.jobs.shelve import stored_listing
from postvigil.jobs.transfer import import_file


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``jobs``, ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    return find_entry_points(
        importlib.import_module(module_info.name)
        for package in (jobs, plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points, plus the jobs that read a file or store instead of a data directory."""
    return get_entry_points() | {
        job.__name__: job for job in (import_file, stored_listing)
    }


def find_entry_points(
    modules: Iterable[ModuleType],
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
