"""Helpers that prevent Catalyst from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a select expression that blocks predicate pushdown.

    Catalyst inlines an aliased expression into each filter that uses it, which would, for example,
    parse the same text once per condition.
    """
    return F.explode(F.array(value))
