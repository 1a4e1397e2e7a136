"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ringledger.queries import (
    loading,
    portability,
    signalling,
    statistics,
    streams,
    subscribers,
    volte_routing,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    statistics,
    subscribers,
    portability,
    volte_routing,
    signalling,
    streams,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in get_public_functions(module).items()
    }
