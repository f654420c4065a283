"""Backtest of a momentum strategy that holds the previous period's top performers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.numbers import floor_div
from barflow.functions.times import from_epoch_minute
from barflow.operators.bars import read_bars, ohlc_aggregates
from barflow.operators.series import Series
from barflow.sources.scratch import checkpointed

_PERIODS = Series(keys=(), position="period", block_size=4096)


def backtest_momentum(
    bars: DataFrame,
    period_minutes: int = 15,
    num_quantiles: int = 10,
    fee_rate: float = 0.001,
) -> DataFrame:
    """Compute the equity curve of equally weighting the top ``1 / num_quantiles`` of symbols.

    Returns one row per period that has a bar. No positions are held after an empty period, and
    a holding with no bar keeps its value. Weight changes between consecutive rows are charged
    at ``fee_rate``.
    """
    period = floor_div(F.col("minute"), period_minutes).alias("period")
    prices = checkpointed(
        bars.groupBy("symbol", period).agg(*ohlc_aggregates("minute"))
    )
    periods = checkpointed(
        _PERIODS.with_next(prices.select("period").distinct(), "period")
    )

    # Each window partition has at most one row per symbol.
    period_window = Window.partitionBy("period")
    rank_window = period_window.orderBy(
        F.desc(F.col("close_price") / F.col("open_price")), "symbol"
    )
    max_rank = floor_div(
        F.count("*").over(period_window) + num_quantiles - 1, num_quantiles
    )
    holdings = checkpointed(
        prices.withColumns(
            {"place": F.row_number().over(rank_window), "places": max_rank}
        )
        .filter(F.col("place") <= F.col("places"))
        .selectExpr(
            "symbol",
            "period + 1 AS period",
            "1 / places AS weight",
            "close_price AS paid",
        )
        .join(periods, "period")
    )
    growth = F.coalesce(F.col("close_price") / F.col("paid"), F.lit(1.0))
    gross_returns = (
        holdings.join(prices, ["symbol", "period"], "left")
        .groupBy("period")
        .agg(F.count("*").alias("holding_count"), F.avg(growth).alias("gross_growth"))
    )
    weight_changes = F.stack(
        F.lit(2), "period", "weight", "next_period", -F.col("weight")
    )
    turnover = (
        holdings.select("symbol", weight_changes.alias("period", "change"))
        .groupBy("symbol", "period")
        .agg(F.abs(F.sum("change")).alias("change"))
        .groupBy("period")
        .agg(F.sum("change").alias("traded_weight"))
    )
    metrics = periods.join(gross_returns, "period", "left").join(
        turnover, "period", "left"
    )
    metrics = metrics.fillna(
        {"holding_count": 0, "gross_growth": 1.0, "traded_weight": 0.0}
    )
    net_log_return = F.log("gross_growth") + F.log1p(-fee_rate * F.col("traded_weight"))
    net_returns = checkpointed(metrics.withColumn("gain", net_log_return))
    return _PERIODS.with_running(net_returns, F.sum, {"total_gain": "gain"}).select(
        from_epoch_minute(F.col("period") * period_minutes).alias("period_start"),
        "holding_count",
        "gross_growth",
        "traded_weight",
        F.exp("total_gain").alias("equity"),
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a top-decile momentum portfolio rebalanced every 15 minutes."""
    return backtest_momentum(read_bars(spark, data_dir))
