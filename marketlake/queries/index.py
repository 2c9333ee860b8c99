"""Look up queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from marketlake.queries import (
    indicators,
    jobs,
    loading,
    market,
    models,
    quality,
    raw_layer,
    refining,
    storage,
    streams,
    triggers,
)

QUERY_MODULES = (
    loading,
    raw_layer,
    refining,
    quality,
    indicators,
    market,
    models,
    storage,
    triggers,
    jobs,
    streams,
)


def queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name and in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
