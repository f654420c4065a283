"""Sources and sinks configured in settings: Kafka topics, file directories and connectors."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barflow.schemas import FRAMES, TOPIC
from barflow.sources import files

log = logging.getLogger(__name__)

RECORDS_PER_BATCH = 100_000

# Start from the earliest offset and tolerate data loss.
KAFKA_SOURCE_DEFAULTS = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
FILE_STREAM_DEFAULTS = {"ignoreMissingFiles": "true"}
# Require all in-sync replicas to acknowledge each message.
KAFKA_SINK_DEFAULTS = {"kafka.acks": "all", "kafka.retries": "3"}

_MAX_SAMPLED_FILES = 16


@dataclass(frozen=True)
class Endpoint:
    """A Spark source or sink, defined by a format, options and (for files) a path."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def with_defaults(self, **defaults: str) -> "Endpoint":
        """Return a copy with default options added. Existing options take precedence."""
        return replace(self, options={**defaults, **self.options})

    def table(self, name: str) -> "Endpoint":
        """Return the endpoint for table ``name`` in this directory or database."""
        if self.path:
            return replace(self, path=f"{self.path}/{name}")
        return replace(self, options={**self.options, "dbtable": name})

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all available data as a batch DataFrame."""
        return spark.read.load(
            self.path, self.format, schema, **self._source_options(spark)
        )

    def read_stream(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Stream from the earliest available data, tolerating data loss."""
        options = {
            **(FILE_STREAM_DEFAULTS if self.path else {}),
            **self._source_options(spark),
        }
        return spark.readStream.load(self.path, self.format, schema, **options)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the sink."""
        df.write.save(self.path, self.format, "append", **self._sink_options())

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of the running query. Idempotent for file sinks.

        Files are written to a hidden per-batch staging directory, then moved into place. A retry
        reuses the completed staging write and moves only the remaining files.
        """
        spark = df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self.format == "delta":
            self.with_defaults(txnAppId=query_id, txnVersion=str(batch_id)).append(df)
        elif not self.path:
            self.append(df)
        else:
            staging_dir = f"{self.path}/_batches/{query_id}/{batch_id}"
            if not files.glob_exists(spark, f"{staging_dir}/*/ready"):
                attempt_dir = files.TempFolder(spark, staging_dir).path
                replace(self, path=attempt_dir).append(df)
                files.touch(spark, f"{attempt_dir}/ready")
            ready_dir = files.glob_paths(spark, f"{staging_dir}/*/ready")[
                0
            ].removesuffix("/ready")
            files.move_into(spark, f"{ready_dir}/part-*", self.path)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df``. The caller must set the checkpoint and trigger."""
        writer = df.writeStream.format(self.format).options(**self._sink_options())
        return writer.option("path", self.path) if self.path else writer

    def _source_options(self, spark: SparkSession) -> Mapping[str, str]:
        if not self.is_kafka:
            return self.options
        # Topics have few partitions, so split their offset ranges to use all cores.
        partition_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism)
        }
        return {**KAFKA_SOURCE_DEFAULTS, **partition_options, **self.options}

    def _sink_options(self) -> Mapping[str, str]:
        return (
            {**KAFKA_SINK_DEFAULTS, **self.options} if self.is_kafka else self.options
        )


def is_ready(spark: SparkSession, source: Endpoint) -> bool:
    """Check that the source path exists or, for Kafka, that the broker is up and has the topic."""
    if not source.is_kafka:
        return not source.path or files.glob_exists(spark, source.path)
    # Fail fast on a missing connector or invalid option, since retrying would not help.
    topic_df = source.read(spark)
    try:
        topic_df.isEmpty()
    except Exception as error:
        log.warning("The topic cannot be read yet: %s", error)
        return False
    return True


def with_batch_limit(spark: SparkSession, source: Endpoint, records: int) -> Endpoint:
    """Return ``source`` rate-limited to about ``records`` records per micro-batch.

    Kafka limits by record count. File streams read whole files up to a byte limit, which is
    estimated from the average record size in a sample of files. Neither reads in event-time order,
    so only limit streams whose result does not depend on batch order.
    """
    if source.is_kafka:
        return source.with_defaults(maxOffsetsPerTrigger=str(records))
    schema = None if source.format == "text" else TOPIC
    sample_files = source.read(spark, schema).inputFiles()[:_MAX_SAMPLED_FILES]
    stats = []
    if sample_files:
        sample_df = spark.read.load(
            sample_files, source.format, schema, **source.options
        )
        stats = (
            sample_df.groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
            .collect()
        )
    if not stats:
        return source.with_defaults(maxFilesPerTrigger=str(_MAX_SAMPLED_FILES))
    avg_record_bytes = sum(row.file_size for row in stats) / sum(
        row["count"] for row in stats
    )
    return source.with_defaults(
        maxBytesPerTrigger=str(max(1, int(records * avg_record_bytes)))
    )


def read_topic(
    spark: SparkSession, source: Endpoint, streaming: bool = False
) -> DataFrame:
    """Read topic records from Kafka, files with the topic schema, or JSON Lines files."""
    read_fn = source.read_stream if streaming else source.read
    if source.is_kafka:
        return read_fn(spark).select(
            F.col("offset").alias("log_offset"),
            F.col("partition").cast("long").alias("topic_partition"),
            F.col("timestamp").alias("logged_at"),
            F.col("key").cast("string").alias("record_key"),
            F.col("value").alias("payload"),
        )
    if source.format == "text":
        # Text lines have no offset, so use their hash as a deterministic tiebreaker.
        lines_df = read_fn(spark).select(
            F.xxhash64("value").alias("log_offset"),
            F.lit(0).alias("topic_partition"),
            F.col("_metadata.file_modification_time").alias("logged_at"),
            F.col("value").cast("binary").alias("payload"),
        )
        return lines_df.to(TOPIC)
    return read_fn(spark, TOPIC)


def stream_frames(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Stream socket frames from files with the frame schema, text files or a Kafka topic."""
    if source.format not in ("kafka", "text"):
        return source.read_stream(spark, FRAMES)
    return read_topic(spark, source, streaming=True).select(
        F.col("log_offset").alias("frame_id"),
        F.col("logged_at").alias("received_at"),
        F.col("payload").cast("string").alias("frame_text"),
    )


def format_for_sink(records: DataFrame, sink: Endpoint) -> DataFrame:
    """Convert records with ``record_key`` and ``payload`` to the schema that ``sink`` expects."""
    if sink.is_kafka:
        return records.select(
            F.col("record_key").alias("key"), F.col("payload").alias("value")
        )
    if sink.format == "text":
        return records.select(F.col("payload").cast("string"))
    return records
