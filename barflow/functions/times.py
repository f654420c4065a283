"""Helpers for timestamps (TIMESTAMP_LTZ) and local times (TIMESTAMP_NTZ).

Spark's ``date_trunc`` and casts between the two timestamp types depend on the session time zone.
These expressions use integer arithmetic and an explicit time zone instead.
"""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.numbers import floor_div, truncating_div

MARKET_ZONE = "Asia/Ho_Chi_Minh"
SECONDS_PER_HOUR = 3600
MINUTES_PER_DAY = 1440

# 1970 +/- 285,000 years: the timestamp range, less headroom for zone and stream clock offsets.
_MAX_TIMESTAMP_MS = 9 * 10**15
# About 6,300 years, in whole weeks so that window boundaries stay aligned.
_STREAM_CLOCK_OFFSET_US = 330_000 * 7 * 24 * SECONDS_PER_HOUR * 10**6


def from_epoch_ms(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.timestamp_millis(
        F.when(epoch_ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), epoch_ms)
    )


def to_stream_clock(timestamp: Column | str) -> Column:
    """Shift ``timestamp`` thousands of years ahead, to the stream clock for watermarks and windows.

    A new stream's watermark starts at epoch 0, so unshifted pre-epoch rows would count as late.
    """
    micros = F.try_add(F.unix_micros(timestamp), F.lit(_STREAM_CLOCK_OFFSET_US))
    return F.timestamp_micros(F.when(micros < 1000, 1000).otherwise(micros))


def from_stream_clock(stream_time: Column | str) -> Column:
    """Convert a stream clock time back to the original timestamp."""
    return F.timestamp_micros(F.unix_micros(stream_time) - _STREAM_CLOCK_OFFSET_US)


def truncate_to_second(epoch_ms: Column) -> Column:
    """Truncate ``epoch_ms`` toward zero to a whole second, returning milliseconds."""
    return truncating_div(epoch_ms, 1000) * 1000


def span_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned interval of length ``seconds``."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(timestamp), seconds) * seconds)


def window_start(window_time: Column | str, duration: str) -> Column:
    """Return a window's start, given its inclusive end ``window_time`` and its ``duration``."""
    # Use TIMESTAMP_NTZ so that a day is always 24 hours, as it is in a Spark window.
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    micros = F.timestamp_diff(
        "MICROSECOND", epoch, epoch + F.lit(duration).cast("interval")
    )
    return F.timestamp_micros(F.unix_micros(window_time) + 1 - micros)


def is_valid_instant(col_name: str) -> Column:
    """Check that a timestamp is after 1970, to exclude placeholder defaults near the epoch."""
    return F.col(col_name) >= F.expr("TIMESTAMP_LTZ '1971-01-01 00:00:00Z'")


def is_valid_local_time(col_name: str) -> Column:
    """Check that a local time is after 1970, to exclude placeholder defaults near the epoch."""
    return F.col(col_name) >= F.expr("TIMESTAMP_NTZ '1971-01-01 00:00:00'")


def to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Convert ``timestamp`` to local time in ``zone``."""
    return _local_time_from_epoch(
        F.unix_micros(F.from_utc_timestamp(timestamp, zone)), "MICROSECOND"
    )


def to_epoch_minute(local_time: Column | str) -> Column:
    """Convert a local time to whole minutes since 1970-01-01 00:00."""
    return floor_div(F.unix_timestamp(local_time), 60)


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert the result of ``to_epoch_minute`` back to a local time."""
    return _local_time_from_epoch(epoch_minute, "MINUTE")


def period_start_time(epoch_minute: Column, period_minutes: Column | int) -> Column:
    """Return the local start time of the period containing ``epoch_minute``."""
    return from_epoch_minute(epoch_minute - F.pmod(epoch_minute, F.lit(period_minutes)))


def hour_partition_columns(local_time: Column) -> dict[str, Column]:
    """Derive the date and hour partition columns from a local time."""
    return {"event_date": local_time.cast("date"), "event_hour": F.hour(local_time)}


def partition_hour_start() -> Column:
    """Return the local start time of a row's hourly partition."""
    hours = F.unix_date("event_date").cast("long") * 24 + F.col("event_hour")
    return _local_time_from_epoch(hours, "HOUR")


def get_previous_hours(
    run_time: datetime, zone: str, count: int = 1
) -> list[tuple[date, int]]:
    """List (date, hour) in ``zone`` for 1 to ``count`` hours before ``run_time`` (local if naive)."""
    local_tz = ZoneInfo(zone)
    run_time_utc = (
        run_time if run_time.tzinfo else run_time.replace(tzinfo=local_tz)
    ).astimezone(UTC)
    local_times = [
        (run_time_utc - timedelta(hours=i + 1)).astimezone(local_tz)
        for i in range(count)
    ]
    return sorted({(dt.date(), dt.hour) for dt in local_times})


def _local_time_from_epoch(count: Column, unit: str) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr(f"INTERVAL 1 {unit}") * count
    )
