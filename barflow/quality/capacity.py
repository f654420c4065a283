"""Capacity planning metrics: throughput per trigger, lag, key cardinality and hot symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.quantiles import approx_quantiles
from barflow.functions.times import SECONDS_PER_HOUR, span_start
from barflow.operators.messages import event_second, parse_messages
from barflow.quality.topic import TRIGGER_SECONDS
from barflow.sources.datasets import read_raw_table, read_table
from barflow.sources.endpoints import RECORDS_PER_BATCH
from barflow.sources.scratch import checkpointed

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_throughput(
    records: DataFrame,
    trigger_seconds: int = TRIGGER_SECONDS,
    batch_limit: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Compute the record count, bytes, busiest partition and peak rate per trigger interval."""
    interval = F.col("span_start")
    partition = F.col("topic_partition")
    second = F.col("second")
    # The first grouping set leaves `second` null, and the other leaves `topic_partition` null.
    is_partition_total = partition.isNotNull()
    return (
        records.groupBy(partition, span_start("logged_at", 1).alias("second"))
        .agg(F.count("*").alias("records"), F.sum(F.length("payload")).alias("bytes"))
        .withColumn("span_start", span_start(second, trigger_seconds))
        .groupingSets(
            [(interval, partition), (interval, second)], interval, partition, second
        )
        .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
        .groupBy(interval)
        .agg(
            F.sum(F.when(is_partition_total, F.col("records"))).alias("record_count"),
            F.sum(F.when(is_partition_total, F.col("bytes")).otherwise(0)).alias(
                "payload_bytes"
            ),
            F.count(partition).alias("partition_count"),
            F.min_by(
                partition,
                F.when(is_partition_total, F.struct(-F.col("records"), partition)),
            ).alias("busiest_partition"),
            F.max(F.when(~is_partition_total, F.col("records"))).alias(
                "peak_per_second"
            ),
        )
        .withColumn("over_limit", F.col("record_count") > batch_limit)
    )


def compute_ingest_lag(records: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of event-to-log lag per arrival hour."""
    lag_ms = F.unix_millis("logged_at") - F.col("event_ms")
    return (
        parse_messages(records)
        .groupBy(span_start("logged_at", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.max(lag_ms).alias("max_lag_ms"),
            *approx_quantiles(lag_ms, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols and keys, per arrival hour and overall.

    The total merges the hourly HyperLogLog sketches, so the topic is scanned only once.
    """
    return (
        parse_messages(records)
        .groupBy(span_start("logged_at", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", event_second()), _SKETCH_BITS).alias(
                "keys"
            ),
        )
        .rollup("hour_start")
        .agg(
            F.sum("messages").alias("message_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
        )
        .select(
            F.when(F.isnull("hour_start"), "total").otherwise("hour").alias("grain"),
            "*",
        )
    )


def find_hot_symbols(records: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the symbols that account for at least ``min_percent`` percent of all messages.

    Each task shuffles one partial count per symbol, so exact counts are as cheap as a sketch.
    """
    symbol_counts = checkpointed(
        parse_messages(records)
        .groupBy("symbol")
        .agg(F.count("*").alias("estimated_messages"))
    )
    total_messages = symbol_counts.agg(F.sum("estimated_messages")).scalar()
    return symbol_counts.withColumn("total_messages", total_messages).filter(
        F.col("estimated_messages") * 100 >= F.col("total_messages") * min_percent
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic throughput per ten-minute trigger against the silver stream's batch limit."""
    return compute_throughput(read_table(spark, data_dir, "kline_topic"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag from the exchange to the topic."""
    return compute_ingest_lag(read_raw_table(spark, data_dir, "kline_topic"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's symbol and key cardinality, for sizing streaming state."""
    return estimate_distinct_keys(read_raw_table(spark, data_dir, "kline_topic"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the symbols that would cause data skew when partitioning by symbol alone."""
    return find_hot_symbols(read_raw_table(spark, data_dir, "kline_topic"))
