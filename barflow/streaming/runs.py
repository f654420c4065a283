"""Helpers to start, monitor and stop streaming queries."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from barflow.session import state_store_defaults
from barflow.sources.endpoints import Endpoint
from barflow.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

ALLOWED_LATENESS = "1 minute"
# Observation names for reporting the ``rows`` metric before and after watermark filtering.
OFFERED, ON_TIME = "offered", "on_time"

_STREAM_SETTINGS = {
    # Merge sessions locally before a hot symbol's messages are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Emit results finalized by the watermark even when no new data arrives.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
# A query copies the session config on start, so overrides are applied only while it starts.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``10 minutes``), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for jobs with multiple queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def append_to(self, df: DataFrame, sink: Endpoint) -> StreamingQuery:
        """Start appending ``df`` to ``sink``. File sinks have exactly-once semantics."""
        return self._start(df.sparkSession, sink.stream_writer(df).outputMode("append"))

    def each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query calling ``write_batch``, which must be idempotent if a batch is replayed."""

        def write_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Stateful queries disable AQE, but writes need it to split skewed hour partitions.
            with _override_conf(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch, batch_id)

        writer = df.writeStream.outputMode(mode).foreachBatch(write_with_aqe)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        with _START_LOCK, _override_conf(
            spark, _STREAM_SETTINGS | state_store_defaults(spark)
        ):
            return writer.start()


def await_streams(*queries: StreamingQuery, until: Event | None = None) -> None:
    """Wait for the queries to terminate or for ``until`` to be set, logging each batch's progress.

    All queries are stopped on exit, including when one of them fails.
    """
    last_logged = dict.fromkeys(queries, "")
    running = list(queries)
    try:
        while running and not (until and until.is_set()):
            running = [query for query in running if not query.awaitTermination(1)]
            last_logged = {
                query: _log_batches(query, since)
                for query, since in last_logged.items()
            }
    finally:
        for query in queries:
            query.stop()


def count_late_rows(progress: StreamingQueryProgress) -> int:
    """Return the number of rows dropped by the watermark in a batch.

    For aggregations Spark counts late groups rather than rows, so observed metrics take precedence.
    """
    metrics = progress.observedMetrics
    if OFFERED in metrics and ON_TIME in metrics:
        return metrics[OFFERED].rows - metrics[ON_TIME].rows
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def materialize_stream(df: DataFrame, label: str) -> DataFrame:
    """Write a stream's available data to a new scratch table and return its contents."""
    scratch_dir = new_scratch_path(df.sparkSession, label)
    sink = Endpoint(f"{scratch_dir}/rows")
    await_streams(StreamRun(f"{scratch_dir}/checkpoint").append_to(df, sink))
    return sink.read(df.sparkSession, df.schema)


def _log_batches(query: StreamingQuery, since: str) -> str:
    """Log batches that started after ``since`` and return the latest progress timestamp."""
    latest = query.lastProgress
    if latest is None or latest.timestamp == since:
        return since
    for progress in query.recentProgress:
        if (
            since < progress.timestamp <= latest.timestamp
            and "addBatch" in progress.durationMs
        ):
            log.log(
                logging.WARNING if count_late_rows(progress) else logging.INFO,
                "Batch %d read %d rows and dropped %d as late",
                progress.batchId,
                sum(source.numInputRows for source in progress.sources),
                count_late_rows(progress),
            )
    return latest.timestamp


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
