"""Windowed aggregations over the trade stream. State is evicted as the watermark advances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import from_stream_clock, window_start
from barflow.operators.trades import (
    aggregate_minute_bars,
    group_by_symbol_and_window,
    deduplicate_trade_stream,
    sum_taker_buys,
    trade_value,
)
from barflow.sources.datasets import stream_table
from barflow.streaming.runs import ALLOWED_LATENESS, materialize_stream


def build_final_minute_bars(
    ticks: DataFrame, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate trades into one-minute bars, each emitted once after the watermark passes it."""
    return aggregate_minute_bars(
        deduplicate_trade_stream(ticks, lateness), timed_by="window"
    )


def sliding_turnover(
    ticks: DataFrame,
    window_duration: str = "5 minutes",
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute turnover, VWAP and taker buy share per symbol over windows sliding by one minute."""
    trades = deduplicate_trade_stream(ticks, lateness)
    turnover = F.sum(trade_value())
    return (
        group_by_symbol_and_window(
            trades, F.window("window", window_duration, "1 minute")
        )
        .agg(
            F.count("*").alias("trade_count"),
            turnover.alias("turnover"),
            (turnover / F.sum("quantity")).alias("vwap"),
            F.try_divide(sum_taker_buys(trade_value()), turnover).alias(
                "taker_buy_share"
            ),
        )
        .withColumn(
            "window_time",
            from_stream_clock(window_start("window_time", window_duration)),
        )
        .withColumnRenamed("window_time", "window_start")
    )


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute bars and return the finalized bars."""
    return materialize_stream(
        build_final_minute_bars(stream_table(spark, data_dir, "trade_ticks")),
        "minute-bars",
    )


def stream_sliding_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into five-minute sliding windows and return the finalized ones."""
    return materialize_stream(
        sliding_turnover(stream_table(spark, data_dir, "trade_ticks")), "turnover"
    )
