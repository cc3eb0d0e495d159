"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cleanmart.queries import (
    cleaning,
    codes,
    conversions,
    curation,
    files,
    learning,
    names,
    profiles,
    repairs,
    streams,
    warehouse,
)

MODULES = (
    files,
    conversions,
    profiles,
    repairs,
    codes,
    names,
    cleaning,
    warehouse,
    streams,
    learning,
    curation,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
