"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` or its nested lambdas reference it."""
    return transform(array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark cannot inline it into downstream filters."""
    return explode(array(expr))
