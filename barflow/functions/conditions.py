"""Null-safe boolean conditions and rule matching."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null. Later rules are not evaluated."""
    return F.coalesce(*[F.when(condition, name) for name, condition in rules.items()])


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, or null if none match."""
    # concat_ws skips nulls like array_compact, but keeps the rules eligible for codegen.
    names = F.concat_ws(
        " ", *[F.when(condition, name) for name, condition in rules.items()]
    )
    return F.split(F.nullif(names, F.lit("")), " ")
