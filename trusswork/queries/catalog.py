"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from trusswork.queries import (
    basics,
    derived_graphs,
    estimates,
    levels,
    models,
    reports,
    runs,
    structure,
    updates,
)

MODULES = (
    basics,
    runs,
    structure,
    levels,
    reports,
    derived_graphs,
    updates,
    estimates,
    models,
)


def discover_queries(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name. Each takes ``(spark, data_dir)`` and options."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
