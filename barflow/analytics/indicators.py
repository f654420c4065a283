"""Technical indicators over each symbol's full history. Windows are row-based and ignore gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.times import from_epoch_minute
from barflow.operators.bars import BARS, read_bars, bar_start_time
from barflow.sources.scratch import checkpointed

# Relative tolerance within which two moving averages are considered equal.
_CROSSOVER_TOLERANCE = 1e-9


def compute_bollinger_bands(
    bars: DataFrame, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute the moving average of closes with bands at +/- ``num_std`` standard deviations."""
    close = F.col("close_price")
    # Averaging identical closes can add rounding error, but their standard deviation is exactly 0.
    middle_band = F.when(F.col("deviation") == 0, close).otherwise(F.col("mean"))
    return (
        BARS.over_rows(
            _select_close_prices(bars),
            length - 1,
            bar_count=F.count("*").over(_trailing_window(length)),
            mean=F.avg(close).over(_trailing_window(length)),
            deviation=F.stddev_pop(close).over(_trailing_window(length)),
        )
        .filter(F.col("bar_count") == length)
        .select(
            "symbol",
            bar_start_time(),
            close,
            middle_band.alias("middle_band"),
            (middle_band + num_std * F.col("deviation")).alias("upper_band"),
            (middle_band - num_std * F.col("deviation")).alias("lower_band"),
        )
    )


def detect_crossovers(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Find fast/slow moving average crossovers and the price change until the next crossover."""
    spread = F.col("fast_mean") - F.col("slow_mean")
    direction = F.col("direction")
    # Candidates are intraday direction changes, plus each day's first bar with a direction.
    candidates = checkpointed(
        BARS.over_rows(
            _select_close_prices(bars),
            slow - 1,
            bar_count=F.count("*").over(_trailing_window(slow)),
            fast_mean=F.avg("close_price").over(_trailing_window(fast)),
            slow_mean=F.avg("close_price").over(_trailing_window(slow)),
        )
        .filter(
            (F.col("bar_count") == slow)
            & (F.abs(spread) > _CROSSOVER_TOLERANCE * F.col("slow_mean"))
        )
        .withColumn("direction", F.when(spread > 0, "up").otherwise("down"))
        .withColumn(
            "continues", direction.eqNullSafe(F.lag(direction).over(BARS.window))
        )
        .filter(~F.col("continues"))
        .drop("bar_count", "continues")
    )
    crossovers = BARS.with_previous(candidates, "direction").filter(
        direction != F.col("previous_direction")
    )
    return BARS.with_next(crossovers, "minute", "close_price").select(
        "symbol",
        bar_start_time(),
        direction,
        "close_price",
        "fast_mean",
        "slow_mean",
        from_epoch_minute(F.col("next_minute")).alias("next_cross_time"),
        (F.col("next_close_price") / F.col("close_price")).alias("price_ratio"),
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    Each EMA is tracked as an offset from the close, starting at exactly 0. The signal line needs
    no second pass: by partial fractions, an EMA of an EMA is a weighted sum of the two individual
    EMAs. The three lengths must be distinct.
    """
    decay = {length: 1 - 2 / (length + 1) for length in (fast, slow, signal)}
    ema_offset = {length: F.col(f"distance_{length}") for length in decay}
    price_drop = F.zeroifnull(F.col("previous_close_price") - F.col("close_price"))
    increments = BARS.with_previous(
        _select_close_prices(bars), "close_price"
    ).withColumns(
        {f"distance_{length}": price_drop * factor for length, factor in decay.items()}
    )

    def smooth_ema_offset(length: int) -> Column:
        ema_decay = decay[length]
        signal_decay = decay[signal]
        weight = ema_decay * (1 - signal_decay) / (ema_decay - signal_decay)
        return weight * ema_offset[length] + (1 - weight) * ema_offset[signal]

    decay_by_column = {f"distance_{length}": factor for length, factor in decay.items()}
    return BARS.with_decayed_sums(increments, decay_by_column).select(
        "symbol",
        bar_start_time(),
        (F.col("close_price") + ema_offset[fast]).alias(f"ema_{fast}"),
        (F.col("close_price") + ema_offset[slow]).alias(f"ema_{slow}"),
        (ema_offset[fast] - ema_offset[slow]).alias("macd"),
        (smooth_ema_offset(fast) - smooth_ema_offset(slow)).alias("macd_signal"),
    )


def compute_rsi_and_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range using Wilder's smoothing."""
    decay = (length - 1) / length
    change = F.col("close_price") - F.col("previous_close")
    true_range_cols = ("high_price", "low_price", "previous_close")
    metrics = {
        "gain": F.greatest(change, F.lit(0.0)),
        "loss": F.greatest(-change, F.lit(0.0)),
        "average_true_range": F.greatest(*true_range_cols) - F.least(*true_range_cols),
    }
    # The smoothing is seeded with a simple mean, so scale up the initial values to offset
    # their decay over the warm-up period.
    prior_count = F.col("earlier_bars")
    weight = F.when(
        prior_count > 0, F.pow(F.lit(decay), prior_count - length) / length
    ).otherwise(0.0)
    increments = BARS.over_rows(
        bars.select("symbol", "minute", "close_price", "high_price", "low_price"),
        length,
        previous_close=F.lag("close_price").over(BARS.window),
        earlier_bars=F.least(F.row_number().over(BARS.window) - 1, F.lit(length)),
    ).withColumns({name: value * weight for name, value in metrics.items()})
    rsi = F.coalesce(
        100 * F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return (
        BARS.with_decayed_sums(increments, dict.fromkeys(metrics, decay))
        .filter(prior_count == length)
        .select("symbol", bar_start_time(), rsi.alias("rsi"), "average_true_range")
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery time.

    A drawdown ends at the next bar that closes at its running peak. Each day can therefore be
    pre-aggregated to its largest drawdown and its first such bar, and the result is computed from
    those daily rows.
    """
    # The running max of this struct is the highest close, with ties broken by earliest minute.
    levels = _select_close_prices(bars).withColumn(
        "level", F.struct("close_price", (-F.col("minute")).alias("earliness"))
    )
    close = F.col("close_price")
    peak = F.col("peak.close_price")
    minute_at_peak = F.when(close == peak, F.col("minute"))
    rest_of_day_window = (
        Window.partitionBy("symbol", "day")
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later_days_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recovery = F.coalesce(
        "fall.recovery_that_day", F.min("first_at_peak").over(later_days_window)
    )
    drawdown = F.struct(
        (1 - close / peak).alias("depth"),
        (-F.col("minute")).alias("earliness"),
        close,
        "peak",
        "recovery_that_day",
    )
    max_drawdowns = (
        BARS.with_running(levels, F.max, {"peak": "level"})
        .withColumn("recovery_that_day", F.min(minute_at_peak).over(rest_of_day_window))
        .groupBy("symbol", "day")
        .agg(
            F.max(drawdown).alias("fall"), F.min(minute_at_peak).alias("first_at_peak")
        )
        .withColumn("recovery", recovery)
        .groupBy("symbol")
        .agg(
            F.max("fall").alias("fall"), F.max_by("recovery", "fall").alias("recovery")
        )
    )
    detail_cols = {
        "peak_time": from_epoch_minute(-F.col("fall.peak.earliness")),
        "peak_price": F.col("fall.peak.close_price"),
        "trough_time": from_epoch_minute(-F.col("fall.earliness")),
        "trough_price": F.col("fall.close_price"),
        "recovery_time": from_epoch_minute(F.col("recovery")),
    }
    depth = F.col("fall.depth")
    return max_drawdowns.select(
        "symbol",
        depth.alias("max_drawdown"),
        *[F.when(depth > 0, value).alias(name) for name, value in detail_cols.items()],
    )


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 20-bar Bollinger Bands at two standard deviations."""
    return compute_bollinger_bands(read_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of each symbol's 5-bar and 20-bar moving averages."""
    return detect_crossovers(read_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 12- and 26-bar EMAs, MACD line and signal line."""
    return macd(read_bars(spark, data_dir))


def rsi_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 14-bar relative strength index and average true range."""
    return compute_rsi_and_atr(read_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery time."""
    return compute_max_drawdowns(read_bars(spark, data_dir))


def _select_close_prices(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "minute", "close_price")


def _trailing_window(length: int) -> WindowSpec:
    return BARS.window.rowsBetween(1 - length, Window.currentRow)
