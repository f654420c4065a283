"""Bar transforms: trade aggregation, denormalization, resampling, gap filling and update deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.numbers import all_non_negative
from barflow.functions.times import MINUTES_PER_DAY, is_valid_instant, from_epoch_minute
from barflow.operators.bars import (
    AMOUNT_COLUMNS,
    BARS,
    read_bars,
    read_bars_with_amounts,
    ohlc_aggregates,
    bar_start_time,
)
from barflow.operators.series import Series
from barflow.operators.spreading import repartition_across_cores
from barflow.operators.star import join_star
from barflow.operators.trades import aggregate_minute_bars, deduplicate_trades
from barflow.schemas import GOLD_TABLES, PRICES, UPDATE_KEY
from barflow.sources.datasets import gold_reader, read_table

WIDTHS_IN_MINUTES = (5, 15, 60, 1440)

# A bar normally has one minute of updates, but a stalled feed can repeat one bar indefinitely.
_UPDATES = Series(
    keys=("symbol", "kline_interval", "kline_start_time"),
    position="event_us",
    block_size=86_400_000_000,
)
_DELTA_COLUMNS = {
    "number_of_trades": "added_trades",
    "base_asset_volume": "added_base_volume",
    "quote_asset_volume": "added_quote_volume",
}


def resample(bars: DataFrame, widths: Sequence[int] = WIDTHS_IN_MINUTES) -> DataFrame:
    """Downsample bars to each width, with periods aligned to midnight. Gaps are not filled.

    No period crosses midnight, so a single shuffle by symbol and day covers all widths.
    """
    minute = F.col("minute")
    width = F.col("width_minutes")
    period_start = (minute - minute % MINUTES_PER_DAY % width).alias("period_start")
    return (
        BARS.blocked(bars)
        .repartition("symbol", "day")
        .withColumn("width_minutes", F.explode(F.lit(list(widths))))
        .groupBy("symbol", "day", width, period_start)
        .agg(
            *ohlc_aggregates("minute"),
            *[F.sum(name).alias(name) for name in AMOUNT_COLUMNS],
            F.count("*").alias("bar_count"),
        )
        .withColumn("period_start", from_epoch_minute(F.col("period_start")))
        .withColumn("complete", F.col("bar_count") == width)
        .drop("day")
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill each symbol's missing minutes with the last close and zero volume and trades."""
    minute = F.col("minute")
    prev_minute = F.col("previous_minute")
    # A gap can span years, so split it into one-day chunks and repartition before filling.
    chunk_starts = F.sequence(prev_minute + 1, minute - 1, F.lit(MINUTES_PER_DAY))
    gaps = (
        BARS.with_previous(
            bars.select("symbol", "minute", "close_price"), "minute", "close_price"
        )
        .filter(minute - prev_minute > 1)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("last", F.least(F.col("first") + MINUTES_PER_DAY, minute) - 1)
    )
    chunks = repartition_across_cores(gaps, "symbol", "first")
    filled = chunks.withColumn("minute", F.explode(F.sequence("first", "last"))).select(
        "symbol",
        bar_start_time(),
        *[F.col("previous_close_price").alias(name) for name in PRICES],
        F.lit(0.0).alias("base_asset_volume"),
        F.lit(0).alias("number_of_trades"),
        (minute - prev_minute).alias("stale_minutes"),
    )
    observed = bars.select("*", bar_start_time(), F.lit(0).alias("stale_minutes"))
    return observed.select(*filled.columns).union(filled)


def compute_update_deltas(silver: DataFrame) -> DataFrame:
    """Convert each bar's cumulative trade count and volumes into per-update deltas."""
    updates = (
        silver.filter(
            is_valid_instant("event_time") & is_valid_instant("kline_start_time")
        )
        .filter(all_non_negative("base_asset_volume", "quote_asset_volume"))
        .select(*_UPDATES.keys, "event_time", *_DELTA_COLUMNS)
        .withColumn("event_us", F.unix_micros("event_time"))
    )
    deltas = [
        (F.col(total_col) - F.zeroifnull(f"previous_{total_col}")).alias(delta_col)
        for total_col, delta_col in _DELTA_COLUMNS.items()
    ]
    return (
        _UPDATES.with_previous(updates, "event_time", *_DELTA_COLUMNS)
        .select(*UPDATE_KEY, "kline_start_time", "previous_event_time", *deltas)
        .withColumn("went_back", F.least(*_DELTA_COLUMNS.values()) < 0)
    )


def missing_minutes(bars: DataFrame) -> DataFrame:
    """Find the ranges of minutes with no valid bar between each symbol's consecutive bars."""
    minute = F.col("minute")
    prev_minute = F.col("previous_minute")
    return (
        BARS.with_previous(bars.select("symbol", "minute"), "minute")
        .filter(minute - prev_minute > 1)
        .select(
            "symbol",
            from_epoch_minute(prev_minute + 1).alias("gap_start"),
            from_epoch_minute(minute - 1).alias("gap_end"),
            (minute - prev_minute - 1).alias("missing_minutes"),
        )
    )


def minute_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated trades into one-minute bars with the same fields as the feed."""
    return aggregate_minute_bars(
        deduplicate_trades(read_table(spark, data_dir, "trade_ticks"))
    )


def star_bar_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three star schema tables into a denormalized reporting view of closed updates."""
    return join_star(*map(gold_reader(spark, data_dir), GOLD_TABLES)).drop(
        "is_kline_closed"
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars to 5-minute, 15-minute, hourly and daily bars."""
    return resample(read_bars_with_amounts(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing minutes to backfill for each symbol."""
    return missing_minutes(read_bars(spark, data_dir))


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps between each symbol's first and last bar, and report price staleness."""
    return fill_gaps(read_bars_with_amounts(spark, data_dir))


def update_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count and volume deltas for each silver update."""
    return compute_update_deltas(read_table(spark, data_dir, "silver_klines"))
