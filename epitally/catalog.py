"""Catalog of named queries: public functions taking `(spark, folder)` in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "reports", "audits", "identity", "models", "sources", "jobs")


def get_named_queries(
    *packages: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries in the given packages, keyed by name. Defaults to all packages."""
    return {
        name: query
        for module in (
            import_module(f"epitally.{package}.queries")
            for package in packages or PACKAGES
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(query).parameters)[:2] == ["spark", "folder"]
    }
