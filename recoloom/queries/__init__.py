"""Predefined queries: each function takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir``; call the job directly to
choose the output path. Each ``*_sql`` module holds DuckDB reference SQL for the matching query module,
where the results can be expressed in SQL, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "quality",
    "features",
    "content",
    "collaborative",
    "experiments",
    "monitoring",
)


def discover_queries(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_topic_queries(
    topic: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions for one of the :data:`TOPICS`, keyed by name."""
    return discover_queries(import_module(f"{__name__}.{topic}"))
