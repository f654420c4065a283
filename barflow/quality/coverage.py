"""Subscription coverage: bars received compared with bars expected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.numbers import floor_div
from barflow.functions.times import MINUTES_PER_DAY
from barflow.operators.series import Series
from barflow.plans.subscriptions import (
    SubscriptionConfig,
    select_top_streams,
    diff_subscriptions,
)
from barflow.schemas import ONE_MINUTE
from barflow.sources.datasets import read_table
from barflow.sources.scratch import checkpointed

_MINUTE_US = 60_000_000
_NO_SUFFIX_CONFIG = SubscriptionConfig(stream_suffix="")
_TIMELINE = Series(
    keys=("stream_symbol",), position="order", block_size=MINUTES_PER_DAY
)


def compute_subscription_coverage(snapshots: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the expected, received and closed minute bars per symbol and subscription period.

    An active subscription is counted up to the last valid snapshot. Subscription changes and bars
    are unioned into one timeline per symbol, and each bar is assigned to the most recent change.
    """
    last_snapshot_us = (
        select_top_streams(snapshots).agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    )
    cutoff = F.timestamp_micros(F.lit(last_snapshot_us).cast("long"))
    changes = diff_subscriptions(snapshots, _NO_SUFFIX_CONFIG).select(
        F.col("stream_name").alias("stream_symbol"), "fetched_at", "change_kind"
    )
    changes = checkpointed(_to_timeline_events(changes, "fetched_at", turn=0))
    periods = _TIMELINE.with_next(changes, "fetched_at").filter(
        F.col("change_kind") == "subscribe"
    )

    bar_start = F.col("kline_start_time")
    is_expected = (bar_start < cutoff) & (F.unix_micros(bar_start) % _MINUTE_US == 0)
    bars = (
        silver.filter((F.col("kline_interval") == ONE_MINUTE) & is_expected)
        .groupBy(F.lower("symbol").alias("stream_symbol"), bar_start)
        .agg(F.bool_or("is_kline_closed").alias("closed"))
    )
    timeline = _to_timeline_events(bars, "kline_start_time", turn=1).unionByName(
        changes, True
    )
    received_counts = (
        _TIMELINE.with_running(timeline, F.max, {"changed_at": "fetched_at"})
        .groupBy("stream_symbol", F.col("changed_at").alias("fetched_at"))
        .agg(
            F.count("closed").alias("seen_minutes"),
            F.count_if("closed").alias("closed_minutes"),
        )
    )
    expected_minutes = _ceil_to_minute(
        F.coalesce("next_fetched_at", cutoff)
    ) - _ceil_to_minute(F.col("fetched_at"))
    return periods.join(received_counts, ["stream_symbol", "fetched_at"]).select(
        "stream_symbol",
        F.col("fetched_at").alias("subscribed_at"),
        F.col("next_fetched_at").alias("dropped_at"),
        expected_minutes.alias("expected_minutes"),
        "seen_minutes",
        "closed_minutes",
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bars reached silver for each symbol and subscription period."""
    snapshots = read_table(spark, data_dir, "ticker_snapshots")
    return compute_subscription_coverage(
        snapshots, read_table(spark, data_dir, "silver_klines")
    )


def _to_timeline_events(df: DataFrame, time_col: str, turn: int) -> DataFrame:
    """Add the timeline's sort key and block. On equal timestamps, lower ``turn`` sorts first."""
    sort_key = F.struct(F.col(time_col).alias("time"), F.lit(turn).alias("turn"))
    block = floor_div(F.unix_micros(time_col), _MINUTE_US * _TIMELINE.block_size)
    return df.withColumns({"order": sort_key, _TIMELINE.block: block})


def _ceil_to_minute(timestamp: Column) -> Column:
    """Round ``timestamp`` up to a whole minute and return it as minutes since the epoch."""
    return -floor_div(-F.unix_micros(timestamp), _MINUTE_US)
