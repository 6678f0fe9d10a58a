"""Numeric expressions that never raise, whether or not ANSI mode is enabled.

Formulas with many fitted terms are returned as SQL strings, which Spark parses in a single call.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Return false where the named column is null, NaN or infinite. The result is never null."""
    return F.expr(f"{column} IS NOT NULL AND abs(double({column})) < double('inf')")


def truncate(column: str) -> Column:
    """Truncate the named column toward zero. Unlike a cast, it saturates instead of overflowing."""
    return F.expr(f"IF({column} < 0, ceil({column}), floor({column})) AS {column}")


def one_hot(category: Column, columns: Sequence[str], values: Iterable) -> list[Column]:
    """Return one 0/1 indicator column per value, whether or not the value occurs in the data."""
    return [
        (category == value).cast("int").alias(name)
        for name, value in zip(columns, values, strict=True)
    ]


def seeded_hash(seed: str, *columns: Column | str) -> Column:
    """Return a seeded pseudorandom 64-bit hash of ``columns``, stable across task retries."""
    return F.xxhash64(F.lit(seed), *columns)


def argmax(columns: Sequence[str]) -> Column:
    """Return the zero-based index of the column with the largest value, or the first on ties."""
    columns_sql = ", ".join(columns)
    return F.expr(
        f"int(array_position(array({columns_sql}), greatest({columns_sql})) - 1)"
    )


def double_sql(value: float) -> str:
    """Format ``value`` as an exact SQL double literal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def squared_distance_sql(columns: Sequence[str], point: Iterable[float]) -> str:
    """Build SQL for the squared Euclidean distance between a row and a fixed point."""
    pairs = zip(columns, point, strict=True)
    return " + ".join(f"pow({name} - {double_sql(value)}, 2D)" for name, value in pairs)


def linear_sql(columns: Sequence[str], intercept: float, coefs: Iterable[float]) -> str:
    """Build SQL for a linear combination of ``columns`` plus an intercept."""
    terms = [
        f"{double_sql(coef)} * {name}"
        for name, coef in zip(columns, coefs, strict=True)
    ]
    return " + ".join([double_sql(intercept), *terms])
