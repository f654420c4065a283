"""Warehouse repair that reloads only the hour partitions that differ from silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import hour_partition_columns
from barflow.operators.star import union_gold_tables
from barflow.plans.gold_loads import load_hours
from barflow.plans.gold_upkeep import create_scratch_warehouse
from barflow.quality.warehouse import MISMATCH_COLUMNS, reconcile
from barflow.schemas import HOUR_PARTITION
from barflow.sources.datasets import gold_reader, read_table
from barflow.sources.partitions import hour_partition_filter, count_by_partition
from barflow.sources.scratch import checkpointed
from barflow.sources.warehouse import Warehouse


def repair(
    silver: DataFrame, warehouse: Warehouse, by_event_time: bool = False
) -> DataFrame:
    """Reload the hours that are out of sync in any table of a lake-backed warehouse.

    Unlike a backfill, this skips hours that are already in sync. Returns each table and hour that
    was out of sync, with its mismatch count (``defects``) and its row count after the repair.
    """
    out_of_sync = checkpointed(
        reconcile(silver, warehouse.read, warehouse.zone)
        .filter(~F.col("in_sync"))
        .withColumns(hour_partition_columns(F.col("hour_start")))
    )
    hours = count_by_partition(out_of_sync)
    load_hours(silver, warehouse, hours, by_event_time)

    join_keys = ["table_name", *HOUR_PARTITION]
    counts_after = (
        union_gold_tables(warehouse.read)
        .filter(hour_partition_filter(hours))
        .groupBy(*join_keys)
        .count()
    )
    return out_of_sync.join(counts_after, join_keys, "left").select(
        "table_name",
        "hour_start",
        sum(map(F.col, MISMATCH_COLUMNS)).alias("defects"),
        F.zeroifnull("count").alias("rows_after"),
    )


def gold_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the warehouse from silver and return the repaired hours."""
    warehouse = create_scratch_warehouse(spark, gold_reader(spark, data_dir))
    silver = read_table(spark, data_dir, "silver_klines")
    return repair(silver, warehouse, by_event_time=True)
