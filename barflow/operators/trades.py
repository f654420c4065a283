"""Validate and deduplicate trades, and aggregate them into one-minute bars."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barflow.functions.numbers import all_positive
from barflow.functions.times import span_start, to_stream_clock
from barflow.schemas import VOLUMES

TRADE_KEY = ("symbol", "trade_id")
TRADE_ORDER = ("traded_at", "trade_id")


def trade_value() -> Column:
    """Return the notional value of a trade in the quote asset."""
    return F.col("price") * F.col("quantity")


def sum_taker_buys(amount: Column) -> Column:
    """Sum ``amount`` over taker buy trades, treating a null ``taker_buys`` as false."""
    return F.sum(F.when(F.col("taker_buys"), amount).otherwise(0.0))


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep only ticks with a finite, positive price and quantity."""
    return ticks.filter(all_positive("price", "quantity"))


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Drop invalid trades from a batch and deduplicate by symbol and trade ID."""
    return filter_valid_trades(ticks).dropDuplicates(list(TRADE_KEY))


def deduplicate_trade_stream(ticks: DataFrame, lateness: str) -> DataFrame:
    """Drop invalid trades from a stream and deduplicate within one-minute windows.

    Each trade is emitted once the watermark passes its ``window``, which uses the stream clock.
    Unlike streaming ``dropDuplicates``, an aggregation reduces duplicates before the shuffle.
    """
    agg_exprs = [
        F.first(name).alias(name) for name in ticks.columns if name not in TRADE_KEY
    ]
    return (
        filter_valid_trades(ticks)
        .withColumn("clock", to_stream_clock("traded_at"))
        .withWatermark("clock", lateness)
        .groupBy(F.window("clock", "1 minute"), *TRADE_KEY)
        .agg(*agg_exprs)
    )


def group_by_symbol_and_window(trades: DataFrame, window: Column) -> GroupedData:
    """Group ``trades`` by symbol and ``window_time``, the inclusive end of their ``window``.

    For watermarking, this timestamp is equivalent to the window struct, but it takes a quarter
    of the bytes in every shuffle or state store row.
    """
    return (
        trades.withColumn("window", window)
        .withColumn("window_time", F.window_time("window"))
        .groupBy("symbol", "window_time")
    )


def aggregate_minute_bars(trades: DataFrame, timed_by: str = "traded_at") -> DataFrame:
    """Aggregate trades into one-minute OHLCV bars per symbol, with the feed's columns.

    Minutes without trades produce no bar.
    """
    trade_struct = F.struct(*TRADE_ORDER, "price")
    return (
        group_by_symbol_and_window(trades, F.window(timed_by, "1 minute"))
        .agg(
            F.min(trade_struct).alias("first"),
            F.max(trade_struct).alias("last"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.count("*").alias("number_of_trades"),
            F.sum("quantity").alias("base_asset_volume"),
            F.sum(trade_value()).alias("quote_asset_volume"),
            sum_taker_buys(F.col("quantity")).alias("taker_buy_base_asset_volume"),
            sum_taker_buys(trade_value()).alias("taker_buy_quote_asset_volume"),
        )
        .select(
            "symbol",
            span_start("first.traded_at", 60).alias("kline_start_time"),
            F.col("first.price").alias("open_price"),
            F.col("last.price").alias("close_price"),
            "high_price",
            "low_price",
            F.col("first.trade_id").alias("first_trade_id"),
            F.col("last.trade_id").alias("last_trade_id"),
            "number_of_trades",
            *VOLUMES,
        )
    )
