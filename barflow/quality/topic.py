"""Checks for missing, duplicate and late topic records and their downstream impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.conditions import first_matching_rule
from barflow.functions.numbers import floor_div, truncating_div
from barflow.functions.times import SECONDS_PER_HOUR, from_epoch_ms, span_start
from barflow.operators.messages import event_second, parse_messages
from barflow.operators.series import Series
from barflow.schemas import ARRIVAL_ORDER
from barflow.sources.datasets import read_raw_table, read_table
from barflow.sources.scratch import checkpointed

TRIGGER_SECONDS = 600

# Inclusive upper bound of each delay band, in milliseconds.
DELAY_BANDS = {
    "in_order": 0,
    "second": 1_000,
    "minute": 60_000,
    "ten_minutes": 600_000,
    "hour": 3_600_000,
}

# Split into offset blocks, because a topic has few partitions and each is too large for one task.
LOG_SERIES = Series(
    keys=("topic_partition",), position="log_offset", block_size=1 << 16
)


def find_offset_gaps(records: DataFrame, log_series: Series = LOG_SERIES) -> DataFrame:
    """Return the ranges of missing offsets between consecutive records of each partition."""
    offsets = records.select("topic_partition", "log_offset", "logged_at")
    offset = F.col("log_offset")
    previous_offset = F.col("previous_log_offset")
    return (
        log_series.with_previous(offsets, "log_offset", "logged_at")
        .filter(offset - previous_offset > 1)
        .select(
            "topic_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_records"),
            F.col("previous_logged_at").alias("logged_before"),
            F.col("logged_at").alias("logged_after"),
        )
    )


def profile_lateness(records: DataFrame, log_series: Series = LOG_SERIES) -> DataFrame:
    """Bucket messages by their delay behind the partition's running maximum event time."""
    # The messages are read twice below, and checkpointing is far cheaper than parsing them again.
    required_cols = ("topic_partition", "log_offset", "event_ms", "is_kline_closed")
    messages = checkpointed(
        parse_messages(records, "is_kline_closed").select(*required_cols)
    )
    delay_ms = F.col("newest_ms") - F.col("event_ms")
    band = first_matching_rule(
        {name: delay_ms <= limit for name, limit in DELAY_BANDS.items()}
    )
    return (
        log_series.with_running(messages, F.max, {"newest_ms": "event_ms"})
        .groupBy("topic_partition", F.coalesce(band, F.lit("longer")).alias("band"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if("is_kline_closed").alias("closed_count"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def duplicate_report(records: DataFrame) -> DataFrame:
    """Count duplicates per symbol, split into redeliveries and distinct same-second updates."""
    logged_us = F.unix_micros("logged_at")
    # Group by a digest to avoid shuffling the payload, which is ten times larger.
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    return (
        parse_messages(records)
        .groupBy("symbol", event_second(), digest)
        .agg(
            F.count("*").alias("copies"),
            (F.max(logged_us) - F.min(logged_us)).alias("span_us"),
        )
        .groupBy("symbol")
        .agg(
            F.sum("copies").alias("message_count"),
            F.countDistinct("event_second").alias("key_count"),
            (F.sum("copies") - F.count("*")).alias("redelivered"),
            (F.count("*") - F.countDistinct("event_second")).alias("displaced"),
            truncating_div(F.max("span_us"), 1000).alias("longest_repeat_ms"),
        )
    )


def find_displaced_closing_updates(records: DataFrame) -> DataFrame:
    """Find each symbol and second where an open update arrived first and a closing one later."""
    is_closed = F.col("is_kline_closed")
    update = F.struct(*ARRIVAL_ORDER, is_closed, "kline_start_time", "close_price")
    return (
        parse_messages(records, "is_kline_closed", "kline_start_time", "close_price")
        .groupBy("symbol", event_second(), "event_time")
        .agg(
            F.min(update).alias("kept"),
            F.min(F.when(is_closed, update)).alias("lost"),
            F.count_if(is_closed).alias("closed_messages"),
        )
        .filter(~F.col("kept.is_kline_closed") & (F.col("closed_messages") > 0))
        .select(
            "symbol",
            "event_time",
            F.col("kept.kline_start_time").alias("kept_start_time"),
            F.col("kept.close_price").alias("kept_close_price"),
            F.col("lost.kline_start_time").alias("lost_start_time"),
            F.col("lost.close_price").alias("lost_close_price"),
            "closed_messages",
        )
    )


def count_keys_missed_by_load(
    records: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Count the keys in each event hour that reach silver too late for the end-of-hour load."""
    visible_at = (
        F.unix_seconds(span_start(F.min("logged_at"), trigger_seconds))
        + trigger_seconds
    )
    hour_start = floor_div(F.col("event_second"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    is_missed = F.col("visible") >= F.col("hour_start") + SECONDS_PER_HOUR
    return (
        parse_messages(records, "is_kline_closed")
        .groupBy("symbol", event_second())
        .agg(visible_at.alias("visible"), F.bool_or("is_kline_closed").alias("closed"))
        .withColumn("hour_start", hour_start)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("key_count"),
            F.count_if(is_missed).alias("missed_keys"),
            F.count_if(is_missed & F.col("closed")).alias("missed_closed_keys"),
            F.timestamp_seconds(F.max("visible")).alias("complete_at"),
        )
        .withColumn(
            "hour_start", from_epoch_ms(F.try_multiply("hour_start", F.lit(1000)))
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing topic offsets, which the silver stream silently skips."""
    return find_offset_gaps(read_table(spark, data_dir, "kline_topic"))


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order messages arrive, to show how many a watermark would drop."""
    return profile_lateness(read_raw_table(spark, data_dir, "kline_topic"))


def topic_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages silver's deduplication removes per symbol."""
    return duplicate_report(read_raw_table(spark, data_dir, "kline_topic"))


def lost_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the closed bars dropped by deduplicating to the first update of each second."""
    return find_displaced_closing_updates(
        read_raw_table(spark, data_dir, "kline_topic")
    )


def missed_hour_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving keys that hourly loads miss, to size the reload lookback window."""
    return count_keys_missed_by_load(read_raw_table(spark, data_dir, "kline_topic"))
