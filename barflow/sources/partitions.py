"""Helpers for identifying table partitions and building partition filters."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from barflow.functions.times import SECONDS_PER_HOUR
from barflow.schemas import HOUR_PARTITION

# The values of a table's partition columns, such as a date and an hour.
Partition = tuple
RowCounts = Mapping[Partition, int]

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()
_DAYS_PER_400_YEARS = 146_097
_MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class OutOfRangeDate:
    """A ``date`` substitute for years outside 1-9999, which Spark supports but Python does not."""

    ordinal: int

    def toordinal(self) -> int:
        return self.ordinal

    def __str__(self) -> str:
        cycles, day_in_cycle = divmod(self.ordinal - 1, _DAYS_PER_400_YEARS)
        equivalent_date = date.fromordinal(day_in_cycle + 1)
        year = equivalent_date.year + 400 * cycles
        return f"{year:+05d}-{equivalent_date:%m-%d}".replace("+0000", "0000")


def aggregate_by_partition(
    df: DataFrame, agg_exprs: Sequence[Column], columns: Sequence[str] = HOUR_PARTITION
) -> dict[Partition, tuple]:
    """Compute ``agg_exprs`` and collect one result per table partition present in ``df``."""
    date_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    }
    group_keys = [
        F.unix_date(name).alias(name) if name in date_cols else name for name in columns
    ]
    results = {}
    for row in df.groupBy(*group_keys).agg(*agg_exprs).collect():
        partition = tuple(
            _date_from_epoch_day(row[name]) if name in date_cols else row[name]
            for name in columns
        )
        results[partition] = row[len(columns) :]
    return results


def count_by_partition(
    df: DataFrame, columns: Sequence[str] = HOUR_PARTITION
) -> RowCounts:
    """Return the row count for each table partition present in ``df``."""
    counts = aggregate_by_partition(df, [F.count("*")], columns)
    return {partition: count for partition, (count,) in counts.items()}


def hour_partition_filter(partitions: Collection[Partition]) -> Column:
    """Build a filter for (date, hour) partitions that prunes both partitions and row groups."""
    if not partitions:
        return F.lit(False)
    epoch_hours = _to_epoch_hours(partitions)
    hours_of_day = [hour for _, hour in partitions]
    date_bounds = [
        F.date_from_unix_date(F.lit(epoch_hours[index] // 24)) for index in (0, -1)
    ]
    return (
        F.col("event_date").between(*date_bounds)
        & F.col("event_hour").between(min(hours_of_day), max(hours_of_day))
        & (F.unix_date("event_date").cast("long") * 24 + F.col("event_hour")).isin(
            epoch_hours
        )
    )


def event_time_range_filter(partitions: Collection[Partition], zone: str) -> Column:
    """Build a data-skipping filter on ``event_time`` that covers the given hours in ``zone``.

    Uses a limited number of ranges, split at the largest gaps and padded for DST transitions.
    """
    if not partitions:
        return F.lit(False)
    epoch_hours = _to_epoch_hours(partitions)
    gaps = sorted(pairwise(epoch_hours), key=lambda gap: gap[0] - gap[1])[
        : _MAX_TIME_RANGES - 1
    ]
    gap_bounds = [
        bound for start, end in gaps if end - start > 3 for bound in (start, end)
    ]
    bounds = sorted([epoch_hours[0], *gap_bounds, epoch_hours[-1]])

    def to_utc(hour: int) -> Column:
        return F.to_utc_timestamp(
            F.timestamp_seconds(F.lit(hour * SECONDS_PER_HOUR)), zone
        )

    ranges = zip(bounds[::2], bounds[1::2])
    time_col = F.col("event_time")
    return reduce(
        or_,
        [time_col.between(to_utc(low - 1), to_utc(high + 2)) for low, high in ranges],
    )


def _to_epoch_hours(partitions: Collection[Partition]) -> list[int]:
    return sorted(
        (day.toordinal() - _EPOCH_ORDINAL) * 24 + hour for day, hour in partitions
    )


def _date_from_epoch_day(epoch_day: int | None) -> date | OutOfRangeDate | None:
    if epoch_day is None:
        return None
    ordinal = epoch_day + _EPOCH_ORDINAL
    return (
        date.fromordinal(ordinal)
        if 1 <= ordinal <= date.max.toordinal()
        else OutOfRangeDate(ordinal)
    )
