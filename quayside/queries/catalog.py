"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    accounts,
    events,
    features,
    gold,
    predictions,
    reports,
    scoring,
    streams,
    training,
)

_QUERY_MODULES = (
    events,
    gold,
    reports,
    features,
    training,
    scoring,
    predictions,
    accounts,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
