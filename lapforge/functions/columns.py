"""General helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, isnotnull, lit, nanvl, transform


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(*names: str) -> Column:
    """Return whether all the named columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def as_bigint(name: str) -> Column:
    """Cast an int column to bigint so that adding or subtracting two values cannot overflow."""
    return col(name).cast("bigint")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN, evaluating the expression only once.
    return nanvl(value % float("inf"), lit(None))


def without_codegen(value: Column) -> Column:
    """Return the value unchanged, but exclude its projection from whole-stage code generation.

    Spark would fuse a wide projection into one method. The JVM doesn't JIT-compile methods over 8000
    bytes, so they run interpreted, ten times slower than the small methods Spark otherwise generates.
    """
    return transform(array(value), lambda x: x)[0]
