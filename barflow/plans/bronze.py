"""Batch jobs that process raw topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.messages import (
    decode,
    encode_message,
    envelope_reject_reason,
    number_reject_reason,
    typed_records,
)
from barflow.schemas import SILVER
from barflow.sources.datasets import read_raw_table, read_table
from barflow.sources.endpoints import Endpoint, format_for_sink
from barflow.sources.scratch import new_scratch_path


def validate_and_split_records(records: DataFrame, path: str) -> DataFrame:
    """Split topic records into ``verdict=passed`` and ``verdict=quarantined`` under a new ``path``.

    A single write produces both partitions, so each record is parsed once and written to exactly
    one of them with its payload unchanged. Returns the quarantined records with their ``reason``.
    """
    validated = (
        decode(records)
        .select(
            *records.columns,
            F.coalesce(envelope_reject_reason(), number_reject_reason()).alias("reason")
        )
        .withColumn(
            "verdict", F.when(F.isnull("reason"), "passed").otherwise("quarantined")
        )
    )
    validated.write.partitionBy("verdict").parquet(path)
    stored = records.sparkSession.read.schema(validated.schema).parquet(path)
    return stored.filter(F.col("verdict") == "quarantined").drop("verdict")


def republish_closed_bars(silver: DataFrame, sink: Endpoint) -> None:
    """Publish silver's closed bars to ``sink`` as feed messages, keyed by symbol."""
    records = silver.filter("is_kline_closed").select(
        F.col("symbol").alias("record_key"),
        F.unix_millis("event_time").alias("event_ms"),
        encode_message().cast("binary").alias("payload"),
    )
    sink.append(format_for_sink(records, sink))


def bronze_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records to the silver schema, keeping milliseconds and topic offsets for tracing."""
    typed = typed_records(
        read_raw_table(spark, data_dir, "kline_topic"), keep_milliseconds=True
    )
    return typed.select("topic_partition", "log_offset", *SILVER.names)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records that default values would mask; return them with the reason."""
    records = read_raw_table(spark, data_dir, "kline_topic")
    payload_bytes = F.coalesce(F.length("payload"), F.lit(0)).cast("long")
    return validate_and_split_records(
        records, new_scratch_path(spark, "screened")
    ).select(
        "topic_partition",
        "log_offset",
        "logged_at",
        "reason",
        payload_bytes.alias("payload_bytes"),
    )


def closed_bar_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay silver's closed bars as feed messages and return the records written to the sink."""
    sink = Endpoint(new_scratch_path(spark, "republished"))
    republish_closed_bars(read_table(spark, data_dir, "silver_klines"), sink)
    message = F.col("payload").cast("string").alias("message")
    return sink.read(spark).select("record_key", "event_ms", message)
