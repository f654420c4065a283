"""Turnover analytics: daily totals, VWAP, intraday profiles, volume spikes and large trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.numbers import all_non_negative, all_positive
from barflow.functions.quantiles import approx_quantiles, median_of_sorted
from barflow.functions.times import MINUTES_PER_DAY
from barflow.operators.bars import (
    BARS,
    read_bars,
    read_bars_with_amounts,
    bar_start_time,
    trade_date,
    with_raw_amounts,
)
from barflow.operators.lookups import join_on_symbol
from barflow.operators.ranking import top_n_per_group
from barflow.operators.trades import deduplicate_trades, trade_value
from barflow.sources.datasets import read_table
from barflow.sources.scratch import checkpointed

# Indexed by the grouping ID of a cube over symbol and date.
_GRAINS = ["symbol_day", "symbol", "day", "total"]


def rank_by_daily_turnover(
    bars: DataFrame, quote_asset: str = "USDT", top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` symbols by turnover for each day."""
    daily_totals = (
        bars.filter(F.col("symbol").contains(quote_asset))
        .groupBy(trade_date(), "symbol")
        .agg(
            F.sum("quote_asset_volume").alias("turnover"),
            F.count("*").alias("bar_count"),
            F.max_by("close_price", "minute").alias("last_close"),
        )
    )
    ranked = top_n_per_group(
        daily_totals, ["trade_date"], [F.desc("turnover"), "symbol"], top_n
    )
    return ranked.select(
        "trade_date", "symbol", "place", "turnover", "bar_count", "last_close"
    )


def compute_turnover_totals(bars: DataFrame) -> DataFrame:
    """Aggregate turnover, trade count and taker buy share by symbol and day, with all subtotals."""
    measure_cols = (
        "number_of_trades",
        "quote_asset_volume",
        "taker_buy_quote_asset_volume",
    )
    trades, turnover, taker_turnover = measure_cols
    sums = [F.sum(name).alias(name) for name in measure_cols]
    # The cube expands each input row into four, so pre-aggregate to daily grain first.
    return (
        bars.groupBy("symbol", trade_date())
        .agg(F.count("*").alias("bar_count"), *sums)
        .cube("symbol", "trade_date")
        .agg(
            F.grouping_id().alias("grain"), F.sum("bar_count").alias("bar_count"), *sums
        )
        .select(
            F.lit(_GRAINS)[F.col("grain").cast("int")].alias("grain"),
            "symbol",
            "trade_date",
            "bar_count",
            *measure_cols,
            F.try_divide(taker_turnover, turnover).alias("taker_buy_share"),
            F.try_divide(turnover, trades).alias("mean_trade_value"),
        )
    )


def compute_daily_vwap(bars: DataFrame) -> DataFrame:
    """Compute each symbol's running volume-weighted average price (VWAP), reset daily."""
    has_volume = all_positive("base_asset_volume", "quote_asset_volume")
    running_window = BARS.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_volumes = [
        F.sum(F.when(has_volume, F.col(f"{asset}_asset_volume")).otherwise(0.0))
        .over(running_window)
        .alias(f"day_{asset}_volume")
        for asset in ("base", "quote")
    ]
    return (
        BARS.blocked(bars)
        .select("symbol", bar_start_time(), "close_price", *cumulative_volumes)
        .withColumn("vwap", F.try_divide("day_quote_volume", "day_base_volume"))
        .withColumn("close_to_vwap", F.try_divide("close_price", "vwap"))
    )


def detect_turnover_spikes(
    bars: DataFrame, lookback_minutes: int = 60, min_bars: int = 20, factor: float = 5.0
) -> DataFrame:
    """Return bars whose turnover exceeds ``factor`` times the median over the preceding window."""
    volume = F.col("quote_asset_volume")
    median = F.col("median_volume")
    history = F.collect_list(volume).over(
        BARS.window.rangeBetween(-lookback_minutes, -1)
    )
    valid_bars = bars.filter(all_non_negative("quote_asset_volume"))
    return (
        BARS.over_distance(valid_bars, lookback_minutes, history=history)
        .filter(
            (F.size("history") >= min_bars) & (volume > factor * F.array_min("history"))
        )
        .select(
            "symbol",
            bar_start_time(),
            volume,
            F.size("history").cast("long").alias("history_bars"),
            median_of_sorted(F.sort_array("history")).alias("median_volume"),
        )
        .filter((median > 0) & (volume > factor * median))
        .withColumn("volume_ratio", volume / median)
    )


def compute_hour_of_day_profile(bars: DataFrame) -> DataFrame:
    """Summarize trading activity and price range by symbol and local hour of day.

    The median is exact: each group grows by at most 60 values a day, regardless of trade volume.
    """
    hour_of_day = F.floor(F.col("minute") % MINUTES_PER_DAY / 60).cast("int")
    symbol_window = Window.partitionBy("symbol")
    baseline_volume = F.sum("volume").over(symbol_window) / F.sum("bar_count").over(
        symbol_window
    )
    mean_volume = F.col("volume") / F.col("bar_count")
    return (
        bars.groupBy("symbol", hour_of_day.alias("hour_of_day"))
        .agg(
            F.count("*").alias("bar_count"),
            F.size(F.collect_set(trade_date())).cast("long").alias("day_count"),
            F.avg("number_of_trades").alias("mean_trades"),
            F.sum("quote_asset_volume").alias("volume"),
            F.median(F.col("high_price") / F.col("low_price")).alias("median_range"),
        )
        .select(
            "symbol",
            "hour_of_day",
            "bar_count",
            "day_count",
            "mean_trades",
            mean_volume.alias("mean_quote_volume"),
            F.try_divide(mean_volume, baseline_volume).alias("relative_volume"),
            "median_range",
        )
    )


def summarize_large_trades(trades: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Summarize each symbol's trades at or above the approximate ``quantile`` of trade value."""
    trade_values = trades.select(
        "symbol", "trade_id", "taker_buys", trade_value().alias("value")
    )
    thresholds = checkpointed(
        trade_values.groupBy("symbol").agg(
            F.count("*").alias("trade_count"),
            F.sum("value").alias("turnover"),
            *approx_quantiles("value", threshold_value=quantile),
        )
    )
    return (
        join_on_symbol(trade_values, thresholds, spread_by="trade_id")
        .filter(F.col("value") >= F.col("threshold_value"))
        .groupBy(*thresholds.columns)
        .agg(
            F.count("*").alias("large_count"),
            F.try_divide(F.sum("value"), "turnover").alias("large_share"),
            F.count_if("taker_buys").alias("large_buy_count"),
        )
    )


def top_symbols_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top 100 USDT symbols by turnover, a better subscription metric than price."""
    return rank_by_daily_turnover(read_bars_with_amounts(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by symbol and day, with subtotals and a grand total."""
    return compute_turnover_totals(read_bars_with_amounts(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running intraday VWAP and close-to-VWAP ratio."""
    return compute_daily_vwap(read_bars_with_amounts(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose turnover exceeds five times the symbol's median over the preceding hour."""
    trade_tracks = read_table(spark, data_dir, "trade_tracks")
    return detect_turnover_spikes(
        with_raw_amounts(read_bars(spark, data_dir), trade_tracks)
    )


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's trading activity and price range by local hour of day."""
    return compute_hour_of_day_profile(read_bars_with_amounts(spark, data_dir))


def approx_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value threshold and turnover share of each symbol's largest 1% of trades."""
    return summarize_large_trades(
        deduplicate_trades(read_table(spark, data_dir, "trade_ticks"))
    )
