"""Vector arithmetic on short ``array<double>`` columns of a known width.

Sums over the dimensions are unrolled. Unlike higher-order array functions, the resulting
expressions support whole-stage code generation.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, split

# A vector is either an array-valued SQL expression, usually a column name, or a list of constants.
Vector = str | Sequence[float]


def element_exprs(vector: Vector, width: int) -> list[str]:
    """Return a SQL expression for each vector element. Out-of-bounds elements of a column evaluate to null."""
    if isinstance(vector, str):
        return [f"get({vector}, {dim})" for dim in range(width)]
    return [f"double('{float(vector[dim])!r}')" for dim in range(width)]


def array_of(expressions: Sequence[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def constant(value: float | Sequence) -> Column:
    """Build a scalar, vector or matrix literal. A vector of any length is sent to the JVM in one call."""
    if not isinstance(value, Sequence):
        return lit(float(value))
    if not value:
        return array().cast("array<array<double>>")
    if isinstance(value[0], Sequence):
        return array(*map(constant, value))
    return split(lit(",".join(repr(float(element)) for element in value)), ",").cast(
        "array<double>"
    )


def dot(left: Vector, right: Vector, width: int) -> Column:
    """Compute the dot product."""
    pairs = zip(element_exprs(left, width), element_exprs(right, width))
    return expr(" + ".join(f"{a} * {b}" for a, b in pairs))


def squared_distance(left: Vector, right: Vector, width: int) -> Column:
    """Compute the squared Euclidean distance."""
    pairs = zip(element_exprs(left, width), element_exprs(right, width))
    return expr(" + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in pairs))


def total(vector: str, width: int, weight: str = "1") -> Column:
    """Aggregate vectors into their weighted sum, or a zero vector for empty input."""
    return array_of(
        [
            f"coalesce(sum({weight} * {element}), 0D)"
            for element in element_exprs(vector, width)
        ]
    )


def sum_outer_products(vector: str, width: int, weight: str = "1") -> Column:
    """Aggregate the weighted sum of outer products, returning the upper triangle in row-major order."""
    elements = element_exprs(vector, width)
    return array_of(
        [
            f"sum({weight} * {a} * {b})"
            for i, a in enumerate(elements)
            for b in elements[i:]
        ]
    )


def is_within(vector: str, width: int, low: float, high: float) -> Column:
    """Return whether the vector has exactly ``width`` numbers, all in [``low``, ``high``]. Never null.

    Spark orders NaN above all numbers, so the upper bound rejects it. Null elements are rejected
    because ``array_contains`` returns null, not false, when an array with a null has no match.
    """
    return expr(
        f"coalesce(size({vector}) = {width}"
        f" AND array_min({vector}) >= double('{low!r}')"
        f" AND array_max({vector}) <= double('{high!r}')"
        f" AND NOT array_contains({vector}, double('nan')), false)"
    )


def is_finite(vector: str, width: int) -> Column:
    """Return whether the vector has exactly ``width`` numbers, all finite. Never null."""
    return is_within(vector, width, -sys.float_info.max, sys.float_info.max)
