"""Rolling-window ticker statistics for every bar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.operators.bars import read_bars_with_amounts, bar_start_time

SPANS_IN_HOURS = (1, 24)


def compute_rolling_ticker(
    bars: DataFrame, spans: Sequence[int] = SPANS_IN_HOURS
) -> DataFrame:
    """Compute open, high, low, turnover and price change over each trailing span at every bar.

    Spark re-aggregates a sliding frame for every row, which would scan 1,440 bars per row for a
    24-hour span. To avoid this, time is partitioned into blocks the length of the span. Each span
    is then a prefix of the current block plus a suffix of the previous block, both of which are
    running aggregates with constant cost per row (the van Herk/Gil-Werman algorithm).
    """
    span_minutes = F.col("span_hours") * 60
    is_current = F.col("blocks_ahead") == 0
    replicated_bars = (
        bars.withColumn("span_hours", F.explode(F.lit(list(spans))))
        .withColumn("blocks_ahead", F.explode(F.lit([0, 1])))
        .withColumn(
            "block", F.floor(F.col("minute") / span_minutes) + F.col("blocks_ahead")
        )
        .withColumn("offset", F.col("minute") % span_minutes)
    )
    block_window = Window.partitionBy("symbol", "span_hours", "block")
    frame = (Window.unboundedPreceding, Window.currentRow)
    prefix = _build_partial_aggregates(
        is_current, block_window.orderBy("offset").rowsBetween(*frame)
    )
    suffix = _build_partial_aggregates(
        ~is_current,
        block_window.orderBy(F.desc("offset"), "blocks_ahead").rowsBetween(*frame),
    )
    span_aggregates = {
        "bar_count": prefix["bars"] + suffix["bars"],
        "span_open": F.coalesce(suffix["open"], prefix["open"]),
        "span_high": F.greatest(prefix["high"], suffix["high"]),
        "span_low": F.least(prefix["low"], suffix["low"]),
        "span_quote_volume": prefix["volume"] + suffix["volume"],
        "span_trades": prefix["trades"] + suffix["trades"],
    }
    price_ratio = (F.col("close_price") / F.col("span_open")).alias("price_ratio")
    return (
        replicated_bars.withColumns(span_aggregates)
        .filter(is_current)
        .select("symbol", bar_start_time(), "span_hours", *span_aggregates, price_ratio)
    )


def rolling_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 1-hour and 24-hour ticker statistics."""
    return compute_rolling_ticker(read_bars_with_amounts(spark, data_dir))


def _build_partial_aggregates(
    condition: Column, window: WindowSpec
) -> dict[str, Column]:
    def mask_column(name: str) -> Column:
        return F.when(condition, F.col(name))

    aggregates = {
        "bars": F.count_if(condition),
        "open": F.min_by("open_price", mask_column("minute")),
        "high": F.max(mask_column("high_price")),
        "low": F.min(mask_column("low_price")),
        "volume": F.sum(mask_column("quote_asset_volume").otherwise(0)),
        "trades": F.sum(mask_column("number_of_trades").otherwise(0)),
    }
    return {name: aggregate.over(window) for name, aggregate in aggregates.items()}
