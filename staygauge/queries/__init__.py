"""Predefined queries over a directory of input tables (see ``sources.catalog``).

Each takes a SparkSession and that directory and returns a DataFrame. Queries that also write
tables accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "exports",
    "quality",
    "drift",
    "features",
    "sampling",
    "evaluation",
    "history",
    "explanations",
    "serving",
    "logs",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
