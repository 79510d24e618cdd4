"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from modelyard.queries import (
    datasets,
    evaluation,
    features,
    jobs,
    scoring,
    splits,
    streams,
    tracking,
    training,
)

_MODULES = (
    jobs,
    datasets,
    features,
    splits,
    training,
    scoring,
    evaluation,
    tracking,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
