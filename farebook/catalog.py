"""Registry of named queries: the public functions in each subject package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = ("operators", "plans", "quality", "reports", "streaming", "graph", "models")


def named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the source data directory."""
    modules = [import_module(f"farebook.{subject}.queries") for subject in SUBJECTS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
