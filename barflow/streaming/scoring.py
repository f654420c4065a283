"""Score closed bars from the silver stream with saved forecast models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.functions.numbers import all_positive
from barflow.models.examples import build_bar_pairs
from barflow.models.next_close import SlopeModels
from barflow.operators.bars import read_bars
from barflow.plans.upserts import append_new_keys
from barflow.schemas import ONE_MINUTE, UPDATE_KEY
from barflow.sources.datasets import stream_table
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import Table
from barflow.streaming.runs import StreamRun, await_streams

_FORECAST_DDL = (
    "event_time timestamp_ltz, symbol string, own_model boolean, slope double, "
    "predicted_close double, event_date date"
)


def forecast_table(spark: SparkSession, path: str) -> Table:
    """Return the forecast table at ``path``, partitioned by local date."""
    return Table(
        spark, path, StructType.fromDDL(_FORECAST_DDL), ["event_date"], gathers=False
    )


def start_forecasts(
    silver: DataFrame, models: SlopeModels, table: Table, run: StreamRun
) -> StreamingQuery:
    """Start appending a forecast of the next close for each closed one-minute bar.

    Only one forecast is written per bar, even if silver redelivers the bar after a compaction.
    """
    closed_bars = silver.filter(
        F.col("is_kline_closed")
        & (F.col("kline_interval") == ONE_MINUTE)
        & all_positive("open_price", "close_price")
    )
    forecasts = models.forecast(closed_bars, spread_by="event_time").select(
        *table.schema.names
    )
    return run.each_batch(
        forecasts, lambda batch, _: append_new_keys(table, batch, UPDATE_KEY)
    )


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save models on warehouse data, score the silver stream and return the forecasts."""
    scratch_dir = new_scratch_path(spark, "forecasts")
    models = SlopeModels.fit(
        build_bar_pairs(read_bars(spark, data_dir)), f"{scratch_dir}/models"
    )
    table = forecast_table(spark, f"{scratch_dir}/forecasts")
    silver = stream_table(spark, data_dir, "silver_klines")
    await_streams(
        start_forecasts(silver, models, table, StreamRun(f"{scratch_dir}/checkpoint"))
    )
    return table.read().drop("event_date")
