"""Registry of the queries that run against a data directory, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "history",
    "quality",
    "portfolio",
    "streaming",
    "sketches",
    "linkage",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, by name."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"{__package__}.{package}.queries")
        for name, member in vars(module).items():
            is_module_func = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_func and not name.startswith("_"):
                queries[name] = member
    return queries
