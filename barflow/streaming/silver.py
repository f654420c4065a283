"""Stream the topic into silver, deduplicating by symbol and second with one of three strategies:

* ``start_silver`` keeps an update from the first batch containing the key, with no lateness limit.
* ``start_silver_dropping_late`` does the same, but drops records older than the watermark.
* ``start_silver_closed_wins`` waits for the watermark, so closed-bar updates always take priority.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.once import pushdown_barrier
from barflow.functions.times import MARKET_ZONE, from_epoch_ms, to_stream_clock
from barflow.operators.dedup import deduplicate_updates
from barflow.operators.messages import (
    NO_EXTRA_FIELDS,
    UNSTORABLE_TIME,
    ExtraFields,
    validate_records,
    rejected_record,
    typed_records,
    parse_valid_messages,
)
from barflow.plans.upserts import append_new_keys, insert_missing
from barflow.schemas import SILVER, UPDATE_KEY
from barflow.sources.datasets import stream_table
from barflow.sources.endpoints import Endpoint
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import cached, new_scratch_path
from barflow.sources.tables import Table, silver_table
from barflow.streaming.runs import (
    ALLOWED_LATENESS,
    OFFERED,
    ON_TIME,
    StreamRun,
    await_streams,
)

# The live stream uses the records_per_batch setting. Backfilling a whole topic at that batch
# size would underutilize the cluster, so the backfill limit scales with the number of cores.
BACKLOG_RECORDS_PER_CORE = 500_000


def start_silver(
    records: DataFrame,
    table: Table,
    quarantine: Endpoint,
    run: StreamRun,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
    record_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Start appending one row per key to silver, regardless of lateness or redelivery.

    Tracking every key in the state store would require unbounded state. Instead, each batch is
    deduplicated against the existing keys in the affected hour partitions, which also makes batch
    replays idempotent. The messages' ``extra_fields`` and the records' ``record_columns`` are
    stored as additional columns. Only records whose event time cannot be represented as a
    timestamp are written to ``quarantine``.
    """
    parsed = (
        typed_records(records, zone, extra_fields=extra_fields)
        .withColumn("reason", F.when(F.isnull("event_time"), UNSTORABLE_TIME))
        .withColumn("rejected", rejected_record(records))
        .select(*SILVER.names, *extra_fields.values(), *record_columns, "rejected")
    )

    def deduplicate_and_write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(
            batch.dropDuplicates([*UPDATE_KEY, "rejected"]), batch_id, table, quarantine
        )

    return run.each_batch(parsed, deduplicate_and_write)


def start_silver_dropping_late(
    records: DataFrame,
    table: Table,
    run: StreamRun,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
    lateness: str = ALLOWED_LATENESS,
    record_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Start appending the first message for each key, dropping those older than the watermark.

    An aggregation collapses duplicates before the shuffle and evicts keys behind the watermark.
    Duplicates are counted per batch, so the difference between the input and output counts is
    exactly the number of late messages, which ``await_streams`` logs.
    """
    row_struct = F.struct(*SILVER.names, *extra_fields.values(), *record_columns)
    deduped = (
        parse_valid_messages(records, zone, extra_fields)
        .observe(OFFERED, F.count("*").alias("rows"))
        .withColumns(
            {"clock": to_stream_clock("event_time"), "batch": F.current_timestamp()}
        )
        .withWatermark("clock", lateness)
        .groupBy(*UPDATE_KEY, "clock", "batch")
        .agg(F.first(row_struct).alias("row"), F.count("*").alias("copies"))
        .observe(ON_TIME, F.zeroifnull(F.sum("copies")).alias("rows"))
        .select("row.*")
    )
    return run.each_batch(
        deduped,
        lambda batch, _: append_new_keys(table, batch, UPDATE_KEY),
        mode="update",
    )


def start_silver_closed_wins(
    records: DataFrame,
    table: Table,
    quarantine: Endpoint,
    run: StreamRun,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start appending each key's highest-priority update once the watermark passes its second.

    Rejected records have no event time to wait on and are written to ``quarantine`` immediately.
    """
    validated = validate_records(records, zone, extra_fields)
    validated = _with_reusable_shuffle(
        validated.withColumn("rejected", rejected_record(records)).drop("payload")
    )
    messages = (
        validated.filter(F.isnull("rejected"))
        .withColumn("clock", to_stream_clock(from_epoch_ms(F.col("event_ms"))))
        .withWatermark("clock", lateness)
        .withColumn("second", F.window("clock", "1 second"))
    )
    deduped = deduplicate_updates(
        messages, extra_fields.values(), keys=[*UPDATE_KEY, "second"]
    )
    rejected = validated.filter(F.isnotnull("reason")).select("rejected")
    return run.each_batch(
        deduped.unionByName(rejected, allowMissingColumns=True),
        lambda batch, batch_id: _write_batch(batch, batch_id, table, quarantine),
    )


def silver_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new silver table in size-limited batches and return its contents."""
    scratch_dir = new_scratch_path(spark, "silver")
    table = silver_table(spark, f"{scratch_dir}/silver")
    records_per_batch = BACKLOG_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    records = stream_table(spark, data_dir, "kline_topic", records_per_batch)
    run = StreamRun(f"{scratch_dir}/checkpoint")
    await_streams(
        start_silver(records, table, Endpoint(f"{scratch_dir}/quarantine"), run)
    )
    return table.read()


def stream_closed_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new silver table, preferring closed bars, and return its contents."""
    scratch_dir = new_scratch_path(spark, "silver")
    table = silver_table(spark, f"{scratch_dir}/silver")
    records = stream_table(spark, data_dir, "kline_topic")
    run = StreamRun(f"{scratch_dir}/checkpoint")
    await_streams(
        start_silver_closed_wins(
            records, table, Endpoint(f"{scratch_dir}/quarantine"), run
        )
    )
    return table.read()


def _with_reusable_shuffle(records: DataFrame) -> DataFrame:
    """Shuffle ``records`` so two plan branches share the exchange instead of rereading the source.

    Spark reuses an exchange only if neither branch pushes its own filter or projection into it.
    """
    packed = records.select(F.struct("*").alias("record")).repartition(
        "record.log_offset"
    )
    return packed.select(pushdown_barrier(F.col("record")).alias("record")).select(
        "record.*"
    )


def _write_batch(
    batch: DataFrame, batch_id: int, table: Table, quarantine: Endpoint
) -> None:
    """Append new keys to silver and quarantine ``rejected`` records, whose partition is null."""
    # Avoid Spark's file sink: its metadata log would hide later merges and compactions from readers.
    with cached(batch):
        partition_counts = dict(count_by_partition(batch))
        is_rejected = F.isnotnull("rejected")
        if partition_counts.pop((None, None), 0):
            quarantine.append_batch(
                batch.filter(is_rejected).select("rejected.*"), batch_id
            )
        insert_missing(
            table,
            batch.filter(~is_rejected).drop("rejected"),
            UPDATE_KEY,
            partition_counts,
        )
