"""Predefined queries over a directory of the site's tables.

Each query takes `(spark, sf_dir)` and returns a DataFrame. Queries that run a job write its output
under the session's scratch directory. Where a result can be expressed in plain SQL, a `<QUERY>_SQL`
constant next to the query provides a DuckDB reference implementation that the tests compare against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover this package's queries by their `(spark, sf_dir)` signature and return them keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
