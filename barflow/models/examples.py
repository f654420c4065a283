"""Training examples for forecasting models: each bar paired with its next-minute outcome."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.bars import BARS, lag_minutes
from barflow.sources.scratch import checkpointed

log = logging.getLogger(__name__)


def build_bar_pairs(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Pair each bar with the next minute's close (``next_close``), dropping bars without one.

    ``move`` is the bar's ln(close / open) and ``next_move`` is ln(next close / close).
    ``extra_columns`` are retained alongside the bar's open and close prices.
    """
    bar_struct = F.struct("minute", "open_price", "close_price", *extra_columns)
    packed_bars = bars.select(
        "symbol", "minute", "close_price", bar_struct.alias("bar")
    )
    return (
        BARS.over_distance(packed_bars, 1, first=lag_minutes("bar"))
        .filter(F.isnotnull("first"))
        .select("symbol", "first.*", F.col("close_price").alias("next_close"))
        .withColumns(
            {
                "move": F.log(F.col("close_price") / F.col("open_price")),
                "next_move": F.log(F.col("next_close") / F.col("close_price")),
            }
        )
    )


def split_train_test_by_time(
    bars: DataFrame, *extra_columns: str, train_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Split the bar pairs into train (the first ``train_percent`` of the time range) and test."""
    bars = checkpointed(
        bars.select("symbol", "minute", "open_price", "close_price", *extra_columns)
    )
    min_minute, max_minute = bars.agg(
        F.zeroifnull(F.min("minute")), F.zeroifnull(F.max("minute"))
    ).first()
    is_train = (F.col("minute") - min_minute) * 100 < (
        max_minute - min_minute
    ) * train_percent
    pairs = build_bar_pairs(bars, *extra_columns)
    return pairs.filter(is_train), pairs.filter(~is_train)


def report_metrics(metrics: DataFrame, path: str) -> dict:
    """Save a single row of test metrics as JSON next to the model, then log and return it."""
    metrics.write.json(f"{path}/test_scores")
    report = (
        metrics.sparkSession.read.json(f"{path}/test_scores", metrics.schema)
        .first()
        .asDict()
    )
    log.info("Test scores of the model in %s: %s", path, report)
    return report
