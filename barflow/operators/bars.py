"""Cleaned one-minute bars used as input to reports and models.

A bar's start time is stored as ``minute``, the number of wall-clock minutes since 1970. Bars are
unique per symbol and minute, so a symbol has at most 1,440 per day regardless of trading activity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.numbers import all_positive, amount_or_zero, floor_div
from barflow.functions.times import (
    MINUTES_PER_DAY,
    is_valid_local_time,
    to_epoch_minute,
    from_epoch_minute,
)
from barflow.operators.series import Series
from barflow.schemas import PRICES, UPDATE_KEY, VOLUMES
from barflow.sources.datasets import read_table

BARS = Series(
    keys=("symbol",), position="minute", block_size=MINUTES_PER_DAY, block="day"
)
AMOUNT_COLUMNS = ("number_of_trades", *VOLUMES)


def bar_start_time() -> Column:
    """Return the bar's wall-clock start time as ``kline_start_time``."""
    return from_epoch_minute(F.col("minute")).alias("kline_start_time")


def trade_date() -> Column:
    """Return the bar's start date as ``trade_date``."""
    epoch_day = floor_div(F.col("minute"), MINUTES_PER_DAY).cast("int")
    return F.date_from_unix_date(epoch_day).alias("trade_date")


def taker_share() -> Column:
    """Return the taker buy share of turnover, capped at 1, or 0.5 if there is no turnover."""
    share = F.try_divide("taker_buy_quote_asset_volume", "quote_asset_volume")
    return F.least(F.coalesce(share, F.lit(0.5)), F.lit(1.0))


def ohlc_aggregates(order_by: str) -> list[Column]:
    """Return the OHLC aggregates that roll up bars ordered by ``order_by`` into a longer bar."""
    return [
        F.min_by("open_price", order_by).alias("open_price"),
        F.max_by("close_price", order_by).alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
    ]


def minute_bars(data_tracks: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid record per symbol and minute.

    A record must have a symbol, a valid minute-aligned start time and positive prices.
    """
    return (
        data_tracks.filter(
            F.isnotnull("symbol") & is_valid_local_time("kline_start_time")
        )
        .filter(all_positive(*PRICES))
        .withColumn("minute", to_epoch_minute("kline_start_time"))
        .filter(from_epoch_minute(F.col("minute")) == F.col("kline_start_time"))
        .groupBy("symbol", "minute")
        .agg(
            F.max("event_time").alias("event_time"),
            # Tied rows are duplicates. Plain doubles, unlike a struct, allow hash aggregation.
            *[F.max_by(name, "event_time").alias(name) for name in PRICES],
        )
    )


def with_raw_amounts(bars: DataFrame, trade_tracks: DataFrame) -> DataFrame:
    """Add each bar's raw trade count and volumes, or nulls if no trade row matches."""
    amounts = trade_tracks.dropDuplicates(list(UPDATE_KEY)).select(
        *UPDATE_KEY, F.col("number_of_trades").cast("long"), *VOLUMES
    )
    return bars.join(amounts, list(UPDATE_KEY), "left")


def with_amounts(bars: DataFrame, trade_tracks: DataFrame) -> DataFrame:
    """Add each bar's trade count and volumes, replacing missing or invalid values with 0."""
    cleaned_amounts = {name: amount_or_zero(name) for name in AMOUNT_COLUMNS}
    return with_raw_amounts(bars, trade_tracks).withColumns(cleaned_amounts)


def lag_minutes(column_name: str, minutes: int = 1) -> Column:
    """Lag a column by ``minutes`` for ``BARS.over_distance``; null if the lag spans a gap."""
    is_contiguous = (
        F.lag("minute", minutes).over(BARS.window) == F.col("minute") - minutes
    )
    return F.when(is_contiguous, F.lag(column_name, minutes).over(BARS.window))


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the previous minute's close (``earlier_close``) and ``log_return``, null after a gap."""
    lagged = BARS.over_distance(bars, 1, earlier_close=lag_minutes("close_price"))
    return lagged.withColumn(
        "log_return", F.log(F.col("close_price") / F.col("earlier_close"))
    )


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Add the one-minute ``log_return`` and drop bars where it is null."""
    return with_returns(bars).filter(F.isnotnull("log_return"))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one-minute bars from ``data_dir``, with prices only."""
    return minute_bars(read_table(spark, data_dir, "data_tracks"))


def read_bars_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one-minute bars from ``data_dir``, with prices, trade counts and volumes."""
    return with_amounts(
        read_bars(spark, data_dir), read_table(spark, data_dir, "trade_tracks")
    )
