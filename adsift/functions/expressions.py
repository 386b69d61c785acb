"""Helpers for composing long expressions without re-evaluating subexpressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, explode, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: ColumnOrName, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` to ``value`` in order, evaluating each intermediate result only once.

    Nesting column functions duplicates the inner expression at every reference, and in every call of an array
    lambda. A lambda argument is evaluated only once, so the value is wrapped in a single-element array.
    """
    return reduce(transform, steps, array(value))[0]


def required(value: Column) -> Column:
    """Select ``value`` and drop the rows where it is null.

    A filter would be pushed down below the projection and evaluate an expensive expression twice.
    """
    return explode(array_compact(array(value)))
