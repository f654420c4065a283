"""Ingest bar messages from socket frames into bronze, filtering out control and invalid frames."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.frames import (
    select_bar_records,
    classify_frames,
    unreadable_frames,
)
from barflow.schemas import BRONZE
from barflow.sources import files
from barflow.sources.datasets import stream_table
from barflow.sources.endpoints import Endpoint, format_for_sink
from barflow.sources.jobs import run_concurrently
from barflow.sources.scratch import cached, new_scratch_path
from barflow.streaming.runs import StreamRun, await_streams


def start_bronze(
    frames: DataFrame, bronze: Endpoint, quarantine: Endpoint, run: StreamRun
) -> StreamingQuery:
    """Start routing bar messages to ``bronze`` and malformed frames to ``quarantine``.

    Payloads are written byte for byte, which preserves fields that are not in the silver schema.
    """
    if bronze.path:
        # Create the directory so downstream streams can start before the first message arrives.
        files.make_folder(frames.sparkSession, bronze.path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        writers = [
            partial(
                bronze.append_batch, format_for_sink(select_bar_records(batch), bronze)
            ),
            partial(quarantine.append_batch, unreadable_frames(batch)),
        ]
        with cached(batch):
            run_concurrently(
                batch.sparkSession, lambda writer: writer(batch_id), writers
            )

    return run.each_batch(classify_frames(frames), write_batch)


def bronze_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the socket frames into a new bronze table and return its messages."""
    scratch_dir = new_scratch_path(spark, "bronze")
    bronze = Endpoint(f"{scratch_dir}/messages")
    frames = stream_table(spark, data_dir, "feed_frames")
    run = StreamRun(f"{scratch_dir}/checkpoint")
    await_streams(
        start_bronze(frames, bronze, Endpoint(f"{scratch_dir}/quarantine"), run)
    )
    return bronze.read(spark, BRONZE).select(
        F.col("log_offset").alias("frame_id"),
        F.col("logged_at").alias("received_at"),
        F.col("payload").cast("string").alias("message"),
        F.col("record_key").alias("symbol"),
        "event_ms",
    )
