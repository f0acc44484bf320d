"""Vector operations on `array<double>` columns, referenced by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite_vector(vector_col: str, size: int) -> Column:
    """Check whether an array has exactly `size` elements, none of them null, NaN or infinite."""
    return expr(
        f"size({vector_col}) = {size} AND forall({vector_col}, x -> abs(x) < double('inf'))"
    )


def vector_length(vector_col: str) -> Column:
    """Compute the L2 norm, using `hypot` to avoid overflow and underflow from squaring."""
    return expr(f"aggregate({vector_col}, 0D, (total, x) -> hypot(total, x))")


def unit_vector(vector_col: str) -> Column:
    """Normalize a vector to unit length; zero vectors are unchanged."""
    normalize_sql = (
        f"length -> transform({vector_col}, x -> if(length > 0, x / length, 0D))"
    )
    return expr(
        f"aggregate({vector_col}, 0D, (total, x) -> hypot(total, x), {normalize_sql})"
    )


def dot(a: str, b: str, size: int) -> Column:
    """Compute the dot product, unrolled so that it stays in whole-stage codegen."""
    return expr(" + ".join(["0D", *(f"{a}[{i}] * {b}[{i}]" for i in range(size))]))


def aggregate_vector(agg_func: str, vector_col: str, size: int) -> Column:
    """Apply an aggregate function such as `sum` or `avg` element-wise."""
    aggregates_sql = ", ".join(f"{agg_func}({vector_col}[{i}])" for i in range(size))
    return expr(f"cast(array({aggregates_sql}) AS array<double>)")
