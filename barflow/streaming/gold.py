"""Streaming warehouse loads and the end-to-end medallion pipeline from socket frames to gold."""

from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.times import MARKET_ZONE
from barflow.operators.dedup import deduplicate_updates
from barflow.operators.messages import ExtraFields, parse_valid_messages
from barflow.operators.star import (
    STAR_COLUMNS,
    join_star,
    union_gold_tables,
    summarise_by_symbol,
)
from barflow.plans.gold_upkeep import merge_silver
from barflow.plans.upserts import upsert
from barflow.schemas import GOLD_TABLES, UPDATE_KEY
from barflow.sources.datasets import stream_table
from barflow.sources.endpoints import Endpoint, read_topic
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import cached, new_scratch_path
from barflow.sources.tables import Table, silver_table
from barflow.sources.warehouse import Warehouse, lake_warehouse
from barflow.streaming.bronze import start_bronze
from barflow.streaming.runs import StreamRun, await_streams


@dataclass(frozen=True)
class Chain:
    """Storage for each medallion pipeline layer, plus the extra fields to retain in silver."""

    bronze: Endpoint
    unreadable_frames: Endpoint
    silver: Table
    warehouse: Warehouse
    extra_fields: ExtraFields = field(default_factory=dict)

    @classmethod
    def under(cls, spark: SparkSession, path: str, zone: str = MARKET_ZONE) -> "Chain":
        """Configure all layers under ``path``, which reports can then use as a data directory."""
        return cls(
            Endpoint(f"{path}/kline_topic"),
            Endpoint(f"{path}/unreadable_frames"),
            silver_table(spark, f"{path}/silver_klines"),
            lake_warehouse(spark, path, zone),
        )


def start_gold(
    silver: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Start upserting silver batches into the three gold tables, so no end-of-hour rows are missed."""

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            merge_silver(batch, warehouse)

    return run.each_batch(silver, write_batch)


def run_medallion_pipeline(
    frames: DataFrame, layers: Chain, run: StreamRun, until: Event | None = None
) -> None:
    """Run the bronze, silver and gold stages, each reading the previous stage's output.

    With a trigger interval the stages run concurrently until stopped; otherwise, sequentially.
    """
    stages = (
        lambda: start_bronze(
            frames, layers.bronze, layers.unreadable_frames, run.part("bronze")
        ),
        lambda: _start_silver_upsert(frames.sparkSession, layers, run.part("silver")),
        lambda: start_gold(
            layers.silver.read_stream(), layers.warehouse, run.part("gold")
        ),
    )
    if run.interval:
        await_streams(*[start() for start in stages], until=until)
    else:
        for start in stages:
            await_streams(start(), until=until)


def stream_gold_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into a new warehouse and return each table's row counts by symbol."""
    scratch_dir = new_scratch_path(spark, "gold")
    warehouse = lake_warehouse(spark, scratch_dir)
    silver = stream_table(spark, data_dir, "silver_klines")
    await_streams(start_gold(silver, warehouse, StreamRun(f"{scratch_dir}/checkpoint")))
    return summarise_by_symbol(union_gold_tables(warehouse.read))


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the medallion pipeline on the socket frames and return the completed bars."""
    scratch_dir = new_scratch_path(spark, "chain")
    layers = Chain.under(spark, scratch_dir)
    frames = stream_table(spark, data_dir, "feed_frames")
    run_medallion_pipeline(frames, layers, StreamRun(f"{scratch_dir}/checkpoint"))
    bars = join_star(*[layers.warehouse.read(table) for table in GOLD_TABLES])
    return bars.filter(F.col("has_data") & F.col("has_trade")).select(*STAR_COLUMNS)


def _start_silver_upsert(
    spark: SparkSession, layers: Chain, run: StreamRun
) -> StreamingQuery:
    """Start upserting the highest-priority update per symbol and second, regardless of lateness."""
    # Store the ranking columns in silver so later updates can be compared with existing rows.
    silver = layers.silver.widened("event_ms bigint, log_offset bigint")
    extra_columns = ["event_ms", "log_offset", *layers.extra_fields.values()]

    def has_higher_priority(existing_row: Column) -> Column:
        return _dedup_priority(
            F.struct("is_kline_closed", "event_ms", "log_offset")
        ) > _dedup_priority(existing_row)

    def write_batch(batch: DataFrame, _: int) -> None:
        deduped = deduplicate_updates(batch, extra_columns, arrival=["log_offset"])
        with cached(deduped):
            upsert(
                silver,
                deduped,
                UPDATE_KEY,
                count_by_partition(deduped),
                has_higher_priority,
            )

    records = read_topic(spark, layers.bronze, streaming=True).select(
        "log_offset", "payload"
    )
    messages = parse_valid_messages(records, layers.warehouse.zone, layers.extra_fields)
    return run.each_batch(messages.drop("payload"), write_batch)


def _dedup_priority(row: Column) -> Column:
    return F.struct(
        row["is_kline_closed"].alias("closed"),
        row["event_ms"].alias("newer"),
        F.bitwise_not(row["log_offset"]).alias("earlier_frame"),
    )
