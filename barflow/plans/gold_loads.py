"""Hourly, scheduled and backfill loads of whole silver hour partitions into the warehouse.

A load overwrites its target hours, so retries and manual reruns never create duplicates.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import (
    SECONDS_PER_HOUR,
    partition_hour_start,
    hour_partition_columns,
    get_previous_hours,
    to_local_time,
)
from barflow.operators.star import (
    STAR_COLUMNS,
    build_gold_rows,
    routing_filter,
    rejected_rows,
    union_tables,
    union_gold_tables,
)
from barflow.plans.gold_upkeep import (
    with_event_hour_partition,
    expected_row_counts,
    create_scratch_warehouse,
)
from barflow.schemas import GOLD_TABLES, HOUR_PARTITION, GoldTable
from barflow.sources.datasets import gold_reader, read_table
from barflow.sources.endpoints import Endpoint
from barflow.sources.jobs import run_concurrently
from barflow.sources.partitions import (
    Partition,
    event_time_range_filter,
    hour_partition_filter,
    count_by_partition,
)
from barflow.sources.scratch import checkpointed, new_scratch_path
from barflow.sources.warehouse import (
    REJECTS_TABLE_NAME,
    Warehouse,
    connector_warehouse,
    lake_warehouse,
)

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 60.0


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table: ``row_count`` rows written out of ``offered_rows``.

    Unless the write failed, the remaining rows already existed in an append-only table.
    """

    table_name: str
    offered_rows: int
    row_count: int
    error: str | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error else "loaded"


class LoadFailedError(RuntimeError):
    """Raised when at least one table fails to load. ``report`` holds the result for every table."""

    def __init__(self, report: list[TableLoadResult]):
        failures = [
            f"{result.table_name}: {result.error}" for result in report if result.error
        ]
        super().__init__("; ".join(failures))
        self.report = report


def load_hours(
    silver: DataFrame,
    warehouse: Warehouse,
    hours: Collection[Partition],
    by_event_time: bool = False,
) -> list[TableLoadResult]:
    """Load the given hours of silver, state table first, and quarantine invalid rows.

    Every table is attempted even if an earlier one fails; ``LoadFailedError`` is raised at the end.
    With ``by_event_time``, a row's hour comes from its event time instead of its stored partition.
    """
    if by_event_time:
        candidates = silver.filter(event_time_range_filter(hours, warehouse.zone))
        silver = with_event_hour_partition(candidates, warehouse.zone)
    source_rows = silver.filter(hour_partition_filter(hours))
    expected_counts = expected_row_counts(source_rows)
    rows_by_table = {
        table.name: build_gold_rows(source_rows, table, warehouse.zone)
        for table in GOLD_TABLES
    }
    rows_by_table[REJECTS_TABLE_NAME] = rejected_rows(source_rows)

    report = []
    for name, df in rows_by_table.items():
        row_counts = dict.fromkeys(hours, 0) | expected_counts[name]
        input_count = sum(row_counts.values())
        try:
            written_count = warehouse.target(name).load_partitions(df, row_counts)
        except Exception as error:
            log.exception("Could not load %s", name)
            report.append(TableLoadResult(name, input_count, 0, repr(error)))
        else:
            report.append(TableLoadResult(name, input_count, written_count))
            log.info(
                "Loaded %s: %d of %d rows in %d hours",
                name,
                written_count,
                input_count,
                len(hours),
            )
    if any(result.error for result in report):
        raise LoadFailedError(report)
    return report


def run_with_retry(
    load_fn: Callable[[], list[TableLoadResult]],
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> list[TableLoadResult]:
    """Run ``load_fn``, retrying once after a delay if it fails."""
    try:
        return load_fn()
    except Exception as error:
        log.warning("The load failed and is retried in %s s: %s", delay_seconds, error)
    sleep(delay_seconds)
    return load_fn()


def run_schedule(
    silver: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Execute ``runs``, each loading the hour before its start; return row counts per hour.

    A run overwrites earlier loads of the same hour, so all runs are combined into a single load
    of their target hours. Hours that no run targets are not backfilled.
    """
    one_hour_earlier = F.timestamp_seconds(
        F.unix_seconds("started_at") - SECONDS_PER_HOUR
    )
    runs = runs.withColumns(
        hour_partition_columns(to_local_time(one_hour_earlier, warehouse.zone))
    )
    hours = count_by_partition(runs)
    run_with_retry(lambda: load_hours(silver, warehouse, hours), retry_delay_seconds)

    run_summary = runs.groupBy(*HOUR_PARTITION).agg(
        F.count("*").alias("run_count"),
        F.max(F.struct("started_at", "run_id"))["run_id"].alias("last_run_id"),
    )
    stored = {
        name.replace("tracks", "rows"): df
        for name, df in _read_gold_tables(warehouse).items()
    }
    counts = _count_rows_per_hour(
        {**stored, REJECTS_TABLE_NAME: warehouse.rejects.read()}
    ).filter(hour_partition_filter(hours))
    return run_summary.join(counts, list(HOUR_PARTITION), "left").fillna(0)


def backfill(
    silver: DataFrame,
    warehouse: Warehouse,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
    by_event_time: bool = False,
) -> DataFrame:
    """Reload silver from ``first_hour`` through ``last_hour`` in local time (all hours by default).

    Skips hours with no silver rows and the 1970 partition, which holds rows with no timestamp.
    Returns the row counts before and after the load, per table and hour.
    """
    source_rows = (
        with_event_hour_partition(silver, warehouse.zone) if by_event_time else silver
    )
    in_range = source_rows.filter(F.year("event_date") > 1970)
    if first_hour:
        in_range = in_range.filter(partition_hour_start() >= _hour_literal(first_hour))
    if last_hour:
        in_range = in_range.filter(partition_hour_start() <= _hour_literal(last_hour))
    counts_before = checkpointed(
        _count_rows_per_hour({**_read_gold_tables(warehouse), "silver": in_range})
    )
    is_reloaded = F.col("silver") > 0
    hours = count_by_partition(counts_before.filter(is_reloaded))
    load_hours(silver, warehouse, hours, by_event_time)

    rejects = warehouse.rejects.read().filter(hour_partition_filter(hours))
    rejects_by_table = {
        f"rejected_{table.name}": rejects.filter(routing_filter(table))
        for table in GOLD_TABLES
    }
    counts_after = _count_rows_per_hour(_read_gold_tables(warehouse) | rejects_by_table)
    report_structs = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            partition_hour_start().alias("hour_start"),
            is_reloaded.alias("reloaded"),
            F.col(f"before.{table.name}").alias("rows_before"),
            F.zeroifnull(f"after.{table.name}").alias("rows_after"),
            F.zeroifnull(f"rejected_{table.name}").alias("rejected_rows"),
        )
        for table in GOLD_TABLES
    ]
    return (
        counts_before.alias("before")
        .join(counts_after.alias("after"), list(HOUR_PARTITION), "left")
        .select(F.inline(F.array(*report_structs)))
        .filter(F.col("reloaded") | (F.col("rows_before") > 0))
    )


def gold_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hour before the latest run into an empty warehouse; return its three tables."""
    warehouse = lake_warehouse(spark, new_scratch_path(spark, "gold"))
    runs = read_table(spark, data_dir, "load_runs")
    latest_start_seconds = runs.agg(F.max(F.unix_seconds("started_at"))).first()[0]
    if latest_start_seconds is not None:
        hours = get_previous_hours(
            datetime.fromtimestamp(latest_start_seconds, UTC), warehouse.zone
        )
        load_hours(read_table(spark, data_dir, "silver_klines"), warehouse, hours)
    return union_gold_tables(warehouse.read).select(
        "table_name", *STAR_COLUMNS, "ignore_field"
    )


def gold_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all load runs against an empty warehouse; return row counts per hour."""
    return run_schedule(
        read_table(spark, data_dir, "silver_klines"),
        read_table(spark, data_dir, "load_runs"),
        lake_warehouse(spark, new_scratch_path(spark, "gold")),
    )


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all of silver into a copy of the warehouse; return row counts before and after."""
    warehouse = create_scratch_warehouse(spark, gold_reader(spark, data_dir))
    silver = read_table(spark, data_dir, "silver_klines")
    return backfill(silver, warehouse, by_event_time=True)


def gold_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of silver into an append-only copy of the warehouse, simulating a database sink.

    Returns row counts per table: valid input rows, inserted rows, rows that already existed,
    rejected rows, and total rows after the load.
    """
    database = Endpoint(new_scratch_path(spark, "gold"))

    def copy_table(table: GoldTable) -> None:
        database.table(table.name).append(
            read_table(spark, data_dir, table.name).to(table.schema)
        )

    run_concurrently(spark, copy_table, GOLD_TABLES)
    warehouse = connector_warehouse(
        spark, database, database.table(REJECTS_TABLE_NAME).path
    )
    silver = read_table(spark, data_dir, "silver_klines")
    results = {
        result.table_name: result
        for result in load_hours(silver, warehouse, count_by_partition(silver))
    }

    def build_load_summary(table: GoldTable) -> DataFrame:
        result = results[table.name]
        counts = {
            "offered_rows": result.offered_rows,
            "added_rows": result.row_count,
            "already_stored": result.offered_rows - result.row_count,
        }
        rejected_count = (
            warehouse.rejects.read().filter(routing_filter(table)).agg(F.count("*"))
        )
        stored_count = warehouse.read(table).agg(F.count("*").alias("stored_rows"))
        return stored_count.select(
            *[F.lit(count).cast("long").alias(name) for name, count in counts.items()],
            rejected_count.scalar().alias("rejected_rows"),
            F.lit(result.status).alias("status"),
            "stored_rows",
        )

    return union_gold_tables(build_load_summary)


def _read_gold_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read each gold table, deriving the hour partition columns that connector tables lack."""
    tables = {table.name: warehouse.read(table) for table in GOLD_TABLES}
    partition_columns = hour_partition_columns(F.col("event_time"))
    return {
        name: df if "event_hour" in df.columns else df.withColumns(partition_columns)
        for name, df in tables.items()
    }


def _count_rows_per_hour(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per hour, with a row count column named after each table."""
    hours = union_tables(
        {name: df.select(*HOUR_PARTITION) for name, df in tables.items()}
    )
    counts = [F.count_if(F.col("table_name") == name).alias(name) for name in tables]
    return hours.groupBy(*HOUR_PARTITION).agg(*counts)


def _hour_literal(local_time: datetime) -> Column:
    return F.lit(f"{local_time:%Y-%m-%d %H}:00").cast("timestamp_ntz")
