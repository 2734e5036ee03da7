"""Helpers that prevent repeated evaluation of an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown past a ``withColumn`` value that later filters use several times.

    The optimizer pushes a filter below a projection by inlining the expression at each reference,
    which multiplies the cost of parsing. It cannot push the filter below a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda.

    Aggregating an empty array passes the initial value straight to the finish function, without
    copying either that value or the result.
    """
    empty_array = F.array().cast("array<int>")
    return F.aggregate(empty_array, value, lambda acc, _: acc, lambda acc: body(acc))
