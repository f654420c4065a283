"""Retention jobs that limit silver's size by archiving old, superseded open updates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import SECONDS_PER_HOUR, is_valid_instant
from barflow.operators.star import union_tables
from barflow.plans.upserts import delete_keys, insert_missing
from barflow.schemas import HOUR_PARTITION, UPDATE_KEY
from barflow.sources.datasets import read_table
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import new_scratch_path, materialize_to_parquet
from barflow.sources.tables import Table, silver_table

RETENTION_HOURS = 12

_BAR_KEY_COLUMNS = ["symbol", "kline_interval", "kline_start_time"]


def find_superseded_updates(
    silver: DataFrame, run_time: datetime, retention_hours: int
) -> DataFrame:
    """Return superseded open updates from more than ``retention_hours`` before the run's hour.

    An open update is superseded if its bar has a closed row or a later update. Rows with default
    timestamps belong to no bar and are excluded.
    """
    cutoff = (
        int(run_time.timestamp() // SECONDS_PER_HOUR) - retention_hours
    ) * SECONDS_PER_HOUR
    valid_updates = silver.filter(
        is_valid_instant("event_time") & is_valid_instant("kline_start_time")
    )
    bar_states = valid_updates.groupBy(*_BAR_KEY_COLUMNS).agg(
        F.bool_or("is_kline_closed").alias("has_closed"),
        F.max("event_time").alias("newest"),
    )
    event_time = F.col("event_time")
    candidates = valid_updates.filter(
        ~F.col("is_kline_closed") & (event_time < F.timestamp_seconds(F.lit(cutoff)))
    )
    superseded = candidates.join(bar_states, _BAR_KEY_COLUMNS).filter(
        F.col("has_closed") | (event_time < F.col("newest"))
    )
    return superseded.select(*silver.columns)


def archive_superseded_updates(
    silver: Table,
    archive: Table,
    run_time: datetime,
    retention_hours: int = RETENTION_HOURS,
) -> None:
    """Move ``find_superseded_updates`` rows to the archive, rewriting only the affected hours.

    Rows are archived before they are deleted, so an interrupted run loses no data and a rerun
    creates no duplicates.
    """
    silver.finish_rewrites()
    expired = find_superseded_updates(silver.read(), run_time, retention_hours)
    expired = materialize_to_parquet(expired, new_scratch_path(silver.spark, "expired"))
    hours = count_by_partition(expired)
    insert_missing(archive, expired, UPDATE_KEY, hours)
    delete_keys(silver, expired, UPDATE_KEY, hours)


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of silver as of the latest load run; return each row's location."""
    scratch_dir = new_scratch_path(spark, "retention")
    tables = {
        name: silver_table(spark, f"{scratch_dir}/{name}")
        for name in ("silver", "archive")
    }
    tables["silver"].append(read_table(spark, data_dir, "silver_klines"))
    runs = read_table(spark, data_dir, "load_runs")
    latest_start_seconds = runs.agg(F.max(F.unix_seconds("started_at"))).first()[0]
    if latest_start_seconds is not None:
        archive_superseded_updates(
            *tables.values(), datetime.fromtimestamp(latest_start_seconds, UTC)
        )
    all_rows = union_tables(
        {name: table.as_declared().read() for name, table in tables.items()}
    )
    stored_in = F.col("table_name").alias("stored_in")
    return all_rows.select(
        *UPDATE_KEY, *HOUR_PARTITION, "is_kline_closed", "close_price", stored_in
    )
