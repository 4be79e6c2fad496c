"""Helpers for row-level column expressions.

The optimizer inlines an expression wherever its alias is referenced, including filters and lambdas,
which can turn a per-document cost into a per-word cost. These helpers evaluate it only once and
avoid temporary columns that could collide with the caller's.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    inline,
    lit,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into one column per field in a ``select``, evaluating the struct once."""
    return inline(array(struct))


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def or_empty(text: Column | str) -> Column:
    """Coalesce null text to the empty string."""
    return coalesce(text, lit(""))


def total(values: Column) -> Column:
    """Sum an array as a double, returning 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Compute the prefix sums of an array of positive integers, in time proportional to their total.

    Appending to an array in ``aggregate`` would copy it at every step. Instead, each value is expanded
    into a countdown to 1. The one-based positions of the 1s in the flattened array are the prefix sums.
    """
    countdowns = flatten(transform(values, lambda x: sequence(x, lit(1))))
    return array_compact(transform(countdowns, lambda x, i: when(x == 1, i + 1)))
