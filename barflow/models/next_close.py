"""Next-minute close forecasts from a regression of the next return on the current bar's return."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.numbers import floor_div
from barflow.functions.times import from_epoch_minute
from barflow.models.examples import (
    build_bar_pairs,
    report_metrics,
    split_train_test_by_time,
)
from barflow.operators.bars import read_bars, bar_start_time
from barflow.operators.lookups import join_on_symbol
from barflow.operators.series import Series
from barflow.sources.scratch import checkpointed, new_scratch_path

MIN_PAIRS = 30

# Keeps forecasts finite and positive when near-zero training returns produce an extreme slope.
_MAX_GROWTH = 1e9
_HOURS = Series(keys=("symbol",), position="hour", block_size=1024)
_SUMS_DDL = "symbol string, pairs bigint, sum_xy double, sum_xx double"


@dataclass(frozen=True)
class SlopeModels:
    """Per-symbol least-squares regressions of ``next_move`` on ``move``, with no intercept.

    Models are saved as sufficient statistics, which also give the pooled slope across all symbols.
    Unseen symbols and those with fewer than ``MIN_PAIRS`` pairs fall back to the pooled slope.
    """

    own_slopes: DataFrame
    pooled_slope: float

    @classmethod
    def fit(cls, pairs: DataFrame, path: str) -> "SlopeModels":
        """Fit on ``build_bar_pairs`` output, save under a new ``path``, and reload the models."""
        pairs.groupBy("symbol").agg(*_regression_sums()).write.parquet(f"{path}/sums")
        return cls.load(pairs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SlopeModels":
        sums = spark.read.schema(_SUMS_DDL).parquet(f"{path}/sums")
        symbol_slopes = sums.filter(F.col("pairs") >= MIN_PAIRS).select(
            "symbol", _slope(F.col("sum_xy"), F.col("sum_xx")).alias("own_slope")
        )
        return cls(
            symbol_slopes, sums.agg(_slope(F.sum("sum_xy"), F.sum("sum_xx"))).first()[0]
        )

    def forecast(self, bars: DataFrame, spread_by: str) -> DataFrame:
        """Add ``own_model``, ``slope`` and ``predicted_close`` to a batch or stream of bars."""
        growth_factor = F.pow(F.col("close_price") / F.col("open_price"), "slope")
        return (
            join_on_symbol(bars, self.own_slopes, spread_by, "left")
            .withColumn("own_model", F.isnotnull("own_slope"))
            .withColumn("slope", F.coalesce("own_slope", F.lit(self.pooled_slope)))
            .withColumn("predicted_close", F.col("close_price") * growth_factor)
            .drop("own_slope")
        )


def train_and_forecast(bars: DataFrame, path: str) -> DataFrame:
    """Fit on the earlier bars, save the models under ``path`` and forecast the later bars.

    Reports the test MSE alongside that of a no-change baseline.
    """
    train, test = split_train_test_by_time(bars)
    models = SlopeModels.fit(train, path)
    lower_bound = F.col("close_price") / _MAX_GROWTH
    upper_bound = F.col("close_price") * _MAX_GROWTH
    forecasts = checkpointed(
        models.forecast(test, "minute")
        .filter("own_model")
        .withColumn(
            "predicted_close",
            F.least(F.greatest("predicted_close", lower_bound), upper_bound),
        )
    )
    log_error = F.log(F.col("predicted_close") / F.col("next_close"))
    metrics = forecasts.agg(
        F.count("*").alias("test_pairs"),
        F.avg(log_error * log_error).alias("model_mse"),
        F.avg(F.col("next_move") * F.col("next_move")).alias("no_change_mse"),
    )
    report_metrics(metrics, path)
    return forecasts.select("symbol", bar_start_time(), "next_close", "predicted_close")


def evaluate_walk_forward(bars: DataFrame) -> DataFrame:
    """Refit each symbol's slope every hour on all earlier pairs and evaluate it on that hour.

    Both the fit and its error are derived from sums, so a single hourly aggregation is enough.
    """
    hour = floor_div(F.col("minute") + 1, 60).alias("hour")
    hourly_sums = checkpointed(
        build_bar_pairs(bars)
        .groupBy("symbol", hour)
        .agg(
            *_regression_sums(),
            F.sum(F.col("next_move") * F.col("next_move")).alias("sum_yy"),
        )
    )
    cumulative_columns = {
        "train_pairs": "pairs",
        "train_xy": "sum_xy",
        "train_xx": "sum_xx",
    }
    slope = F.col("slope")
    squared_error = (
        F.col("sum_yy") - 2 * slope * F.col("sum_xy") + slope * slope * F.col("sum_xx")
    )
    return (
        _HOURS.with_running(hourly_sums, F.sum, cumulative_columns, inclusive=False)
        .filter(F.col("train_pairs") >= MIN_PAIRS)
        .withColumn("slope", _slope(F.col("train_xy"), F.col("train_xx")))
        .select(
            "symbol",
            from_epoch_minute(F.col("hour") * 60).alias("hour_start"),
            "train_pairs",
            F.col("pairs").alias("test_pairs"),
            slope,
            F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.col("pairs")).alias(
                "model_rmse"
            ),
            F.sqrt(F.col("sum_yy") / F.col("pairs")).alias("no_change_rmse"),
        )
    )


def next_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per symbol on the first 80% of the time range and forecast the rest."""
    return train_and_forecast(
        read_bars(spark, data_dir), new_scratch_path(spark, "slopes")
    )


def forecast_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an hourly walk-forward evaluation of the forecast against a no-change baseline."""
    return evaluate_walk_forward(read_bars(spark, data_dir))


def _regression_sums() -> list[Column]:
    return [
        F.count("*").alias("pairs"),
        F.sum(F.col("move") * F.col("next_move")).alias("sum_xy"),
        F.sum(F.col("move") * F.col("move")).alias("sum_xx"),
    ]


def _slope(sum_xy: Column, sum_xx: Column) -> Column:
    return F.zeroifnull(F.try_divide(sum_xy, sum_xx))
