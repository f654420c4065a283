"""Deduplication by key.

Implemented as an aggregation, so duplicates are reduced map-side and each task shuffles only one
row per key, regardless of the number of duplicates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.schemas import ARRIVAL_ORDER, SILVER, UPDATE_KEY


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Return ``columns`` of the first row per key by ``order``, plus per-key ``aggregations``."""
    value_columns = [name for name in columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_columns), F.struct(*order)).alias("first"),
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
        )
        .select(
            *[name if name in keys else f"first.{name}" for name in columns],
            *aggregations,
        )
    )


def closed_first_order() -> Column:
    """Return a sort key that orders closed updates before open ones."""
    return ~F.col("is_kline_closed")


def event_time_desc() -> Column:
    """Return a descending event time sort key; unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not("event_ms")


def deduplicate_updates(
    messages: DataFrame,
    extra_columns: Iterable[str] = (),
    arrival: Sequence[str] = ARRIVAL_ORDER,
    keys: Sequence[str] = UPDATE_KEY,
    **aggregations: Column,
) -> DataFrame:
    """Deduplicate updates to one silver row per symbol and second.

    Prefers closed updates, then the latest event time, then the earliest arrival. Using arrival
    order alone would lose a bar when its closing update shares a second with an open one.
    """
    order = [closed_first_order(), event_time_desc(), *arrival]
    return deduplicate_by_key(
        messages, keys, order, [*SILVER.names, *extra_columns], **aggregations
    )
