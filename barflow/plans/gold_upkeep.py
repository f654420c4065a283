"""Warehouse maintenance jobs that enforce primary key uniqueness and clustering by symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.once import pushdown_barrier
from barflow.functions.times import (
    hour_partition_columns,
    is_valid_instant,
    to_local_time,
)
from barflow.operators.star import (
    STAR_COLUMNS,
    GoldTableReader,
    build_gold_rows,
    routing_filter,
    reject_reason,
    rejected_rows,
    union_gold_tables,
    summarise_by_symbol,
)
from barflow.plans.upserts import (
    UpsertResult,
    update_if_changed,
    insert_missing,
    upsert,
)
from barflow.schemas import CLUSTER_ORDER, GOLD_TABLES, UPDATE_KEY, GoldTable
from barflow.sources.datasets import gold_reader, read_table
from barflow.sources.jobs import run_concurrently
from barflow.sources.partitions import RowCounts, aggregate_by_partition
from barflow.sources.scratch import new_scratch_path, materialize_to_parquet
from barflow.sources.warehouse import REJECTS_TABLE_NAME, Warehouse, lake_warehouse


def expected_row_counts(silver: DataFrame) -> dict[str, RowCounts]:
    """Return the expected row count per non-empty hour for each gold table and the quarantine."""
    is_valid = reject_reason().isNull()
    table_filters = {
        table.name: is_valid & routing_filter(table) for table in GOLD_TABLES
    } | {REJECTS_TABLE_NAME: ~is_valid}
    counts_by_hour = aggregate_by_partition(
        silver, [F.count_if(condition) for condition in table_filters.values()]
    )
    return {
        name: {
            hour: counts[index]
            for hour, counts in counts_by_hour.items()
            if counts[index]
        }
        for index, name in enumerate(table_filters)
    }


def with_event_hour_partition(silver: DataFrame, zone: str) -> DataFrame:
    """Derive the hour partition columns from ``event_time``, matching an imported warehouse."""
    with_local_time = silver.withColumn(
        "local_time", pushdown_barrier(to_local_time("event_time", zone))
    )
    return with_local_time.withColumns(
        hour_partition_columns(F.col("local_time"))
    ).drop("local_time")


def merge_silver(silver: DataFrame, warehouse: Warehouse) -> dict[str, UpsertResult]:
    """Upsert silver into a lake-backed warehouse by primary key and quarantine invalid rows.

    The state table is merged first because the other two reference it.
    """
    expected_counts = expected_row_counts(silver)

    def merge_table(table: GoldTable) -> UpsertResult:
        gold_rows = build_gold_rows(silver, table, warehouse.zone)
        update_condition = update_if_changed(table.compared_columns)
        return upsert(
            warehouse.tables[table.name],
            gold_rows,
            UPDATE_KEY,
            expected_counts[table.name],
            update_condition,
        )

    state_table, *child_tables = GOLD_TABLES
    results = [
        merge_table(state_table),
        *run_concurrently(silver.sparkSession, merge_table, child_tables),
    ]
    insert_missing(
        warehouse.rejects,
        rejected_rows(silver),
        UPDATE_KEY,
        expected_counts[REJECTS_TABLE_NAME],
    )
    return {table.name: result for table, result in zip(GOLD_TABLES, results)}


def recluster(
    spark: SparkSession, read_gold_table: GoldTableReader, path: str
) -> DataFrame:
    """Write the three tables under a new ``path``, deduplicated by key; return counts per symbol.

    The files of a clustered table cover disjoint ranges of symbol and time, so a query for one
    symbol skips most of them. A high-volume symbol spans several files.
    """

    def rewrite_table(table: GoldTable) -> tuple[str, DataFrame]:
        df = read_gold_table(table).dropDuplicates(list(UPDATE_KEY))
        if table.clustered:
            df = df.repartitionByRange(*CLUSTER_ORDER).sortWithinPartitions(
                *CLUSTER_ORDER
            )
        return table.name, materialize_to_parquet(
            df.to(table.schema), f"{path}/{table.name}"
        )

    rewritten = dict(run_concurrently(spark, rewrite_table, GOLD_TABLES))
    stats_before = summarise_by_symbol(union_gold_tables(read_gold_table)).alias(
        "before"
    )
    stats_after = summarise_by_symbol(
        union_gold_tables(lambda table: rewritten[table.name])
    ).alias("after")
    return stats_before.join(stats_after, ["table_name", "symbol"]).select(
        "table_name",
        "symbol",
        F.col("before.row_count").alias("rows_before"),
        F.col("after.row_count").alias("rows_after"),
        "after.first_event_time",
        "after.last_event_time",
    )


def import_tables(read_gold_table: GoldTableReader, warehouse: Warehouse) -> None:
    """Append an export of the three gold tables to a lake-backed warehouse."""

    def import_table(table: GoldTable) -> None:
        df = read_gold_table(table).to(table.schema)
        warehouse.tables[table.name].append(
            df.withColumns(hour_partition_columns(F.col("event_time")))
        )

    run_concurrently(warehouse.rejects.spark, import_table, GOLD_TABLES)


def create_scratch_warehouse(
    spark: SparkSession, read_gold_table: GoldTableReader
) -> Warehouse:
    """Create a warehouse in scratch space, seeded from ``read_gold_table``."""
    warehouse = lake_warehouse(spark, new_scratch_path(spark, "gold"))
    import_tables(read_gold_table, warehouse)
    return warehouse


def gold_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into a copy of the warehouse; return its rows with their ``outcome``."""
    read_gold_table = gold_reader(spark, data_dir)
    warehouse = create_scratch_warehouse(
        spark, lambda table: read_gold_table(table).dropDuplicates(list(UPDATE_KEY))
    )
    silver = read_table(spark, data_dir, "silver_klines").filter(
        is_valid_instant("event_time")
    )
    results = merge_silver(with_event_hour_partition(silver, warehouse.zone), warehouse)
    merged = union_gold_tables(
        lambda table: results[table.name].added_to(warehouse.read(table))
    )
    return merged.select("table_name", *STAR_COLUMNS, "outcome")


def gold_dedupe_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and recluster the warehouse; return row counts per symbol."""
    return recluster(
        spark, gold_reader(spark, data_dir), new_scratch_path(spark, "reclustered")
    )
