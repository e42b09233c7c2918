"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which is
    quadratic on long texts. Binding it to a lambda argument makes each reference a simple lookup.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def optimizer_barrier(**columns: Column) -> Column:
    """Wrap new columns for a ``select`` so the optimiser cannot inline their expressions.

    The columns come from a single-row generator. Otherwise, predicate pushdown would copy an
    expression into every downstream filter on it and parse the same text twice. Literals would also
    be inlined into generated code, forcing recompilation on every iteration of a fit.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
