"""Discover named reports and jobs: the public functions that require only ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def _has_query_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def discover_queries(*packages: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions defined in the modules of ``packages``, keyed by name."""
    queries = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _has_query_signature(
                    function
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))
