"""Per-symbol and market-wide statistics of minute returns."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.quantiles import approx_quantiles
from barflow.functions.times import MINUTES_PER_DAY, period_start_time
from barflow.operators.bars import (
    BARS,
    compute_minute_returns,
    lag_minutes,
    read_bars,
    ohlc_aggregates,
    bar_start_time,
    with_returns,
)
from barflow.operators.ranking import top_n_per_group
from barflow.operators.series import Series
from barflow.sources.scratch import checkpointed

MIN_RETURNS = 30

# Returns with a standard deviation below this are treated as constant.
_ZERO_TOLERANCE = 1e-12
_MARKET_MINUTES = Series(keys=(), position="minute", block_size=MINUTES_PER_DAY)


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top gainers and losers, ranked by open-to-close price ratio."""
    ratio = F.col("price_ratio")
    hourly_bars = (
        bars.groupBy(
            "symbol", period_start_time(F.col("minute"), 60).alias("hour_start")
        )
        .agg(*ohlc_aggregates("minute"), F.count("*").alias("bar_count"))
        .withColumn("price_ratio", F.col("close_price") / F.col("open_price"))
        .filter(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "gainer").otherwise("loser"))
    )
    sort_key = F.when(ratio > 1, -ratio).otherwise(ratio)
    group_cols = ["hour_start", "direction"]
    return top_n_per_group(hourly_bars, group_cols, [sort_key, "symbol"], top_n).select(
        *group_cols, "place", "symbol", "open_price", "close_price", ratio, "bar_count"
    )


def compute_equal_weighted_index(
    bars: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compound mean minute log returns into an index, with counts of rising and falling symbols."""
    minute_stats = checkpointed(
        compute_minute_returns(bars)
        .groupBy("minute")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("close_price") > F.col("earlier_close")).alias("rising"),
            F.count_if(F.col("close_price") < F.col("earlier_close")).alias("falling"),
            F.avg("log_return").alias("mean_return"),
        )
    )
    index_level = (base_level * F.exp("growth")).alias("index_level")
    return _MARKET_MINUTES.with_running(
        minute_stats, F.sum, {"growth": "mean_return"}
    ).select(bar_start_time(), "symbol_count", "rising", "falling", index_level)


def compute_hourly_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and Parkinson range volatility per symbol and hour."""
    log_return = F.col("log_return")
    log_range = F.log(F.col("high_price") / F.col("low_price"))
    return (
        with_returns(bars)
        .groupBy(
            "symbol", "day", period_start_time(F.col("minute"), 60).alias("hour_start")
        )
        .agg(
            F.count("*").alias("bar_count"),
            F.count(log_return).alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.sqrt(F.sum(log_range * log_range) / (4 * math.log(2))).alias(
                "range_volatility"
            ),
        )
        .drop("day")
    )


def compute_return_moments(bars: DataFrame) -> DataFrame:
    """Compute the stddev, skewness, kurtosis and lag-1 autocorrelation of each symbol's returns."""
    closes = BARS.over_distance(
        bars,
        2,
        close_1=lag_minutes("close_price"),
        close_2=lag_minutes("close_price", 2),
    )
    returns = closes.select(
        "symbol",
        F.log(F.col("close_price") / F.col("close_1")).alias("now"),
        F.log(F.col("close_1") / F.col("close_2")).alias("before"),
    ).filter(F.isnotnull("now"))
    # Re-center the cross products from the pairs' means to the overall mean to avoid a second pass.
    paired_mean = F.avg(F.when(F.isnotnull("before"), F.col("now")))
    correction = (paired_mean - F.avg("now")) * (F.avg("before") - F.avg("now"))
    cross_products = F.zeroifnull(
        F.count("before") * (F.covar_pop("now", "before") + correction)
    )
    return (
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.min("now").alias("min_return"),
            F.max("now").alias("max_return"),
            F.stddev_pop("now").alias("deviation"),
            F.skewness("now").alias("skew"),
            F.kurtosis("now").alias("excess_kurtosis"),
            F.try_divide(cross_products, F.count("*") * F.var_pop("now")).alias(
                "autocorrelation"
            ),
        )
        .filter(
            (F.col("return_count") >= MIN_RETURNS)
            & (F.col("min_return") < F.col("max_return"))
        )
    )


def compute_tail_risk(bars: DataFrame) -> DataFrame:
    """Compute each symbol's worst return and approximate return quantiles."""
    return (
        compute_minute_returns(bars)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.min("log_return").alias("worst_return"),
            *approx_quantiles(
                "log_return", p01=0.01, p05=0.05, p50=0.5, p95=0.95, p99=0.99
            ),
        )
    )


def compute_betas(bars: DataFrame) -> DataFrame:
    """Compute each symbol's beta and correlation against the leave-one-out mean market return."""
    returns = compute_minute_returns(bars).select("symbol", "minute", "log_return")
    market_totals = (
        returns.groupBy("minute")
        .agg(F.sum("log_return").alias("total"), F.count("*").alias("symbols"))
        .filter(F.col("symbols") > 1)
    )
    market_return = (F.col("total") - F.col("log_return")) / (F.col("symbols") - 1)
    symbol_std = F.col("own")
    market_std = F.col("market")
    covariance = F.col("covariance")
    beta = F.when(
        symbol_std >= _ZERO_TOLERANCE, covariance / (market_std * market_std)
    ).otherwise(0.0)
    return (
        returns.join(market_totals, "minute")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minute_count"),
            F.stddev_pop("log_return").alias("own"),
            F.stddev_pop(market_return).alias("market"),
            F.covar_pop("log_return", market_return).alias("covariance"),
        )
        .filter(F.col("minute_count") >= MIN_RETURNS)
        .select(
            "symbol",
            "minute_count",
            F.when(market_std >= _ZERO_TOLERANCE, beta).alias("beta"),
            F.when(
                F.least(symbol_std, market_std) >= _ZERO_TOLERANCE,
                covariance / (symbol_std * market_std),
            ).alias("correlation"),
        )
    )


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each hour."""
    return find_top_movers(read_bars(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index for each minute."""
    return compute_equal_weighted_index(read_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly volatility."""
    return compute_hourly_volatility(read_bars(spark, data_dir))


def return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each symbol's minute returns."""
    return compute_return_moments(read_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's one-minute historical value at risk."""
    return compute_tail_risk(read_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market."""
    return compute_betas(read_bars(spark, data_dir))
