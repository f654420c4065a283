"""Streaming jobs that maintain the latest quotes, hourly bars and feed session tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from barflow.functions.numbers import all_positive, amount_or_zero
from barflow.functions.times import (
    SECONDS_PER_HOUR,
    from_epoch_ms,
    hour_partition_columns,
    is_valid_instant,
    span_start,
    to_stream_clock,
    to_local_time,
)
from barflow.operators.bars import ohlc_aggregates
from barflow.operators.dedup import (
    closed_first_order,
    deduplicate_by_key,
    event_time_desc,
)
from barflow.operators.messages import parse_messages
from barflow.plans.upserts import update_if_changed, upsert
from barflow.schemas import (
    ARRIVAL_ORDER,
    HOUR_PARTITION,
    ONE_MINUTE,
    PRICES,
    SILVER,
    UPDATE_KEY,
    struct_of,
)
from barflow.sources.datasets import stream_table
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import cached, new_scratch_path
from barflow.sources.tables import Table
from barflow.streaming.runs import (
    ALLOWED_LATENESS,
    StreamRun,
    await_streams,
    materialize_stream,
)

QUOTE_BUCKETS = 8

_QUOTE_COLUMNS = (
    "kline_start_time",
    "is_kline_closed",
    *PRICES,
    "base_asset_volume",
    "number_of_trades",
)
_SUM_COLUMNS = ("number_of_trades", "quote_asset_volume")


def latest_quotes_table(spark: SparkSession, path: str) -> Table:
    """Return the latest quotes table at ``path``, partitioned by symbol hash bucket."""
    schema = _select_silver_schema("symbol", "event_ms", *_QUOTE_COLUMNS, "bucket")
    return Table(spark, path, schema, partition_by=["bucket"])


def start_latest_quotes(
    records: DataFrame, quotes_table: Table, run: StreamRun
) -> StreamingQuery:
    """Start upserting each symbol's latest one-minute update; late data never overwrites it."""
    messages = parse_messages(records, "kline_interval", *_QUOTE_COLUMNS).filter(
        (F.col("kline_interval") == ONE_MINUTE) & all_positive("close_price")
    )
    order = [event_time_desc(), closed_first_order(), *ARRIVAL_ORDER]
    latest_quotes = deduplicate_by_key(
        messages, ["symbol"], order, ["symbol", "event_ms", *_QUOTE_COLUMNS]
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            bucket_counts = count_by_partition(batch, quotes_table.partition_by)
            upsert(
                quotes_table,
                batch,
                ["symbol"],
                bucket_counts,
                update_if_changed(["event_ms", *_QUOTE_COLUMNS]),
            )

    bucket = F.pmod(F.hash("symbol"), F.lit(QUOTE_BUCKETS))
    return run.each_batch(
        latest_quotes.withColumn("bucket", bucket), write_batch, mode="update"
    )


def hourly_bar_table(spark: SparkSession, path: str) -> Table:
    """Return the hourly bars table at ``path``, partitioned by UTC hour."""
    columns = (
        "symbol",
        "hour_start",
        *PRICES,
        *_SUM_COLUMNS,
        "bar_count",
        *HOUR_PARTITION,
    )
    return Table(spark, path, _select_silver_schema(*columns))


def start_hourly_bars(
    silver: DataFrame, hourly_table: Table, run: StreamRun
) -> StreamingQuery:
    """Start maintaining hourly bars, recomputing an hour when a late or revised minute bar arrives.

    A revision can lower an hour's high, so the hour must be rebuilt from its minute bars. These are
    stored in a table next to the checkpoint rather than in the state store, because revisions can
    arrive arbitrarily late. Each batch reads only the affected hour partitions, and redelivered
    minute bars do not create duplicates.
    """
    key_columns = [*UPDATE_KEY, "kline_start_time"]
    columns = (*key_columns, *PRICES, *_SUM_COLUMNS, *HOUR_PARTITION)
    minute_table = Table(
        silver.sparkSession,
        run.part("minutes").checkpoint,
        _select_silver_schema(*columns),
    )
    closed_bars = (
        silver.filter(
            F.col("is_kline_closed") & (F.col("kline_interval") == ONE_MINUTE)
        )
        .filter(is_valid_instant("kline_start_time") & all_positive(*PRICES))
        .withColumns(hour_partition_columns(to_local_time("kline_start_time", "UTC")))
        .select(*columns)
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        if partitions := count_by_partition(batch):
            update_condition = update_if_changed([*PRICES, *_SUM_COLUMNS])
            upsert(
                minute_table,
                batch.dropDuplicates(key_columns),
                key_columns,
                partitions,
                update_condition,
            )
            hourly_table.load_partitions(
                _roll_up_hours(minute_table.read_partitions(partitions)), partitions
            )

    return run.part("stream").each_batch(closed_bars, write_batch)


def feed_sessions(
    records: DataFrame, gap: str = "1 minute", lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Sessionize messages per symbol with inactivity timeout ``gap``, emitting closed sessions."""
    return (
        parse_messages(records, "is_kline_closed")
        .withColumn("sent_at", from_epoch_ms(F.col("event_ms")))
        .withColumn("clock", to_stream_clock("sent_at"))
        .filter(F.isnotnull("clock"))
        .withWatermark("clock", lateness)
        .groupBy("symbol", F.session_window("clock", gap))
        .agg(
            F.min("sent_at").alias("session_start"),
            F.max("sent_at").alias("session_last"),
            F.count("*").alias("message_count"),
            F.count_if("is_kline_closed").alias("closed_count"),
        )
        .drop("session_window")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new latest quotes table and return its contents."""
    scratch_dir = new_scratch_path(spark, "quotes")
    quotes_table = latest_quotes_table(spark, f"{scratch_dir}/board")
    records = stream_table(spark, data_dir, "kline_topic")
    await_streams(
        start_latest_quotes(
            records, quotes_table, StreamRun(f"{scratch_dir}/checkpoint")
        )
    )
    return quotes_table.read().drop("bucket")


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into a new hourly bars table and return its contents."""
    scratch_dir = new_scratch_path(spark, "hourly-bars")
    hourly_table = hourly_bar_table(spark, f"{scratch_dir}/hours")
    silver = stream_table(spark, data_dir, "silver_klines")
    await_streams(
        start_hourly_bars(silver, hourly_table, StreamRun(f"{scratch_dir}/checkpoint"))
    )
    return hourly_table.read().drop(*HOUR_PARTITION)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic and return the closed sessions. Gaps between sessions are outages."""
    return materialize_stream(
        feed_sessions(stream_table(spark, data_dir, "kline_topic")), "sessions"
    )


def _roll_up_hours(minute_bars: DataFrame) -> DataFrame:
    hour_start = span_start("kline_start_time", SECONDS_PER_HOUR).alias("hour_start")
    return (
        minute_bars.groupBy("symbol", "kline_start_time", *HOUR_PARTITION)
        .agg(
            *[
                F.max_by(name, "event_time").alias(name)
                for name in (*PRICES, *_SUM_COLUMNS)
            ]
        )
        .groupBy("symbol", hour_start, *HOUR_PARTITION)
        .agg(
            *ohlc_aggregates("kline_start_time"),
            *[F.sum(amount_or_zero(name)).alias(name) for name in _SUM_COLUMNS],
            F.count("*").alias("bar_count"),
        )
    )


def _select_silver_schema(*names: str) -> StructType:
    types = {field.name: field.dataType for field in SILVER}
    types.update(
        event_ms=LongType(),
        bucket=IntegerType(),
        hour_start=TimestampType(),
        bar_count=LongType(),
    )
    return struct_of(**{name: types[name] for name in names})
