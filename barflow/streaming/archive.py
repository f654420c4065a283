"""A raw archive of the topic, used to replay records after their retention period expires."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.functions.numbers import floor_div
from barflow.functions.times import MARKET_ZONE, hour_partition_columns, to_local_time
from barflow.operators.series import Series
from barflow.schemas import TOPIC
from barflow.sources.datasets import read_table, stream_table
from barflow.sources.files import TempFolder
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import new_scratch_path, shared_root
from barflow.sources.tables import Table, table_class
from barflow.streaming.runs import StreamRun, await_streams

ARRIVAL_HOUR_PARTITION = ("arrival_date", "arrival_hour")

_OFFSET_KEY = ["topic_partition", "log_offset"]
_METADATA_DDL = "batch_number bigint, arrival_date date, arrival_hour int"
# Order globally by offset so that all topic partitions advance together.
_OFFSET_SERIES = Series(keys=(), position="log_offset", block_size=1 << 16)


def archive_table(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Return the archive table. It includes the topic's columns, so topic consumers can read it."""
    schema = StructType([*TOPIC, *StructType.fromDDL(_METADATA_DDL)])
    return table_class(format)(
        spark, path, schema, ARRIVAL_HOUR_PARTITION, _OFFSET_KEY, format
    )


def start_archive(
    records_df: DataFrame,
    archive: Table,
    run: StreamRun,
    limit: int,
    zone: str = MARKET_ZONE,
) -> StreamingQuery:
    """Start archiving raw records exactly once, in numbered batches of at most ``limit`` records.

    File streams deliver whole files, so oversized micro-batches are split by offset. Resume offsets
    are read from the archive itself, so losing the checkpoint does not create duplicates.
    """
    archived_df = archive.read()
    last_batch = archived_df.agg(F.max("batch_number")).first()[0] or 0
    # The last batch may be only partially written, so deduplicate against its records by key.
    last_batch_keys_df = archived_df.filter(F.col("batch_number") == last_batch).select(
        *_OFFSET_KEY
    )
    max_offsets = _get_max_offsets(
        archived_df.filter(F.col("batch_number") < last_batch)
    )
    arrival_cols = dict(
        zip(
            ARRIVAL_HOUR_PARTITION,
            hour_partition_columns(to_local_time("logged_at", zone)).values(),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal last_batch
        spark = batch_df.sparkSession
        new_df = batch_df.filter(_is_after_offsets(max_offsets)).join(
            last_batch_keys_df, _OFFSET_KEY, "left_anti"
        )
        numbered_df = _OFFSET_SERIES.with_running(
            new_df.withColumn("one", F.lit(1)), F.sum, {"place": "one"}
        )
        batch_number = floor_div(F.col("place") - 1, limit) + last_batch + 1
        output_df = numbered_df.withColumns(
            {"batch_number": batch_number, **arrival_cols}
        ).to(archive.schema)

        staging = TempFolder(spark, shared_root(spark))
        output_df.write.partitionBy("batch_number").parquet(staging.path)
        staged_df = spark.read.schema(archive.schema).parquet(staging.path)
        for (number,) in sorted(count_by_partition(staged_df, ["batch_number"])):
            archive.append(staged_df.filter(F.col("batch_number") == number))
            last_batch = number
        max_offsets.update(_get_max_offsets(staged_df))
        staging.remove()

    return run.each_batch(records_df, process_batch)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new archive, a quarter per batch, and list the archived records."""
    scratch_dir = new_scratch_path(spark, "archive")
    archive = archive_table(spark, f"{scratch_dir}/archive")
    limit = max(1, (read_table(spark, data_dir, "kline_topic").count() + 3) // 4)
    records_df = stream_table(spark, data_dir, "kline_topic")
    await_streams(
        start_archive(
            records_df, archive, StreamRun(f"{scratch_dir}/checkpoint"), limit
        )
    )
    digest = F.sha2("payload", 256).alias("payload_sha256")
    return archive.read().select(
        *_OFFSET_KEY,
        "logged_at",
        "record_key",
        digest,
        *ARRIVAL_HOUR_PARTITION,
        "batch_number",
    )


def _get_max_offsets(records_df: DataFrame) -> dict[int, int]:
    """Return the highest offset for each topic partition."""
    return dict(
        records_df.groupBy("topic_partition").agg(F.max("log_offset")).collect()
    )


def _is_after_offsets(offsets: dict[int, int]) -> Column:
    map_arrays = [
        F.lit(list(items)).cast("array<long>") for items in (offsets, offsets.values())
    ]
    max_offset = F.try_element_at(F.map_from_arrays(*map_arrays), "topic_partition")
    return max_offset.isNull() | (F.col("log_offset") > max_offset)
