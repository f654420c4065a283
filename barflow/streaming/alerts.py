"""Streaming alerts raised when a symbol's price has moved one percent since its last alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.functions.conditions import is_true
from barflow.operators.lookups import join_on_symbol
from barflow.operators.price_moves import ANCHORS_DDL, PriceBand, find_alerts
from barflow.operators.trades import deduplicate_trades
from barflow.sources.datasets import stream_table
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import Table, empty_dataframe
from barflow.streaming.runs import StreamRun, await_streams

ONE_PERCENT_BAND = PriceBand()

_TRADE_DDL = "symbol string, trade_id bigint, traded_at timestamp_ltz, price double"
_ALERT_DDL = f"{_TRADE_DDL}, anchor_price double, direction string, alert_number bigint"


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the alerts table under ``path``."""
    return _batch_partitioned_table(spark, f"{path}/alerts", _ALERT_DDL)


def late_trades_table(spark: SparkSession, path: str) -> Table:
    """Return the table of trades that arrived after a newer trade for their symbol was processed."""
    return _batch_partitioned_table(spark, f"{path}/passed_over", _TRADE_DDL)


def start_price_alerts(
    ticks_df: DataFrame, path: str, run: StreamRun, band: PriceBand = ONE_PERCENT_BAND
) -> StreamingQuery:
    """Start a query that evaluates trades in (time, ID) order and writes alerts under ``path``.

    Anchor state alternates between two tables next to the checkpoint. Each micro-batch reads one
    and writes the other, so a retried batch starts from the same state.
    """
    spark = ticks_df.sparkSession

    def get_anchors_path(batch_id: int) -> str:
        return run.part(f"anchors-{batch_id % 2}").checkpoint

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch_partition(table: Table, df: DataFrame) -> None:
            table.overwrite_partitions(
                df.withColumn("batch", F.lit(batch_id)).to(table.schema)
            )

        trades_df = deduplicate_trades(batch_df)
        if batch_id == 0:
            anchors_df = empty_dataframe(spark, StructType.fromDDL(ANCHORS_DDL))
        else:
            anchors_df = spark.read.schema(ANCHORS_DDL).parquet(
                get_anchors_path(batch_id - 1)
            )
            trades_df = join_on_symbol(trades_df, anchors_df, "trade_id", "left")
            sort_key = F.array(F.unix_micros("traded_at"), "trade_id")
            is_late = is_true(sort_key <= F.array("last_us", "last_id"))
            write_batch_partition(
                late_trades_table(spark, path), trades_df.filter(is_late)
            )
            trades_df = trades_df.filter(~is_late)
        alerts_df, anchors_df = find_alerts(trades_df, anchors_df, band)
        write_batch_partition(alert_table(spark, path), alerts_df)
        anchors_df.write.mode("overwrite").parquet(get_anchors_path(batch_id))

    return run.part("stream").each_batch(ticks_df, process_batch)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over the trades with a one-percent threshold and return the alerts."""
    scratch_dir = new_scratch_path(spark, "alerts")
    ticks_df = stream_table(spark, data_dir, "trade_ticks")
    await_streams(
        start_price_alerts(
            ticks_df, scratch_dir, StreamRun(f"{scratch_dir}/checkpoint")
        )
    )
    return alert_table(spark, scratch_dir).read().drop("batch")


def _batch_partitioned_table(spark: SparkSession, path: str, columns_ddl: str) -> Table:
    schema = StructType.fromDDL(f"{columns_ddl}, batch bigint")
    return Table(spark, path, schema, ["batch"], gathers=False)
