"""Tests for warehouse loads: ordering, idempotency, failure handling and file layout."""

from dataclasses import replace
from datetime import date
from itertools import pairwise

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barflow.operators.star import build_gold_rows, union_gold_tables
from barflow.plans.gold_loads import (
    LoadFailedError,
    backfill,
    load_hours,
    run_schedule,
    run_with_retry,
)
from barflow.plans.gold_repair import repair
from barflow.plans.gold_upkeep import merge_silver, recluster
from barflow.quality.warehouse import count_constraint_violations, reconcile
from barflow.schemas import (
    CLUSTER_ORDER,
    GOLD_TABLES,
    LOAD_RUNS,
    SILVER,
    TRADE_TRACKS,
    UPDATE_KEY,
)
from barflow.sources.datasets import gold_reader
from barflow.sources.endpoints import Endpoint
from barflow.sources.tables import Table, empty_dataframe
from barflow.sources.warehouse import (
    connector_warehouse,
    build_create_table_sql,
    lake_warehouse,
)
from tests.support.comparing import list_data_files, collect_sorted_rows
from tests.support.failures import fail_once
from tests.support.rows import (
    HOUR,
    SECOND,
    create_dataframe,
    utc_timestamp,
    make_silver_row,
    market_local_time,
)

TEN = (date(2025, 3, 4), 10)
ELEVEN = (date(2025, 3, 4), 11)


@pytest.fixture
def silver(spark):
    rows = [
        make_silver_row(),
        make_silver_row(SECOND, closed=False),
        make_silver_row(symbol="Đ" * 20),
        make_silver_row(symbol="X" * 21),
        make_silver_row(HOUR),
    ]
    return create_dataframe(spark, rows, SILVER)


@pytest.fixture
def warehouse(spark, tmp_path):
    return lake_warehouse(spark, str(tmp_path))


def get_gold_row_counts(warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in GOLD_TABLES]


def test_reload_overwrites_only_target_hour(silver, warehouse, tmp_path):
    load_hours(silver, warehouse, [ELEVEN])
    other_hour_files = list_data_files(tmp_path)

    load_hours(silver, warehouse, [TEN])
    report = load_hours(silver, warehouse, [TEN])

    assert [(load.table_name, load.row_count) for load in report] == [
        ("state_tracks", 2),
        ("trade_tracks", 3),
        ("data_tracks", 2),
        ("rejected_rows", 1),
    ]
    assert get_gold_row_counts(warehouse) == [3, 4, 3]
    assert collect_sorted_rows(warehouse.rejects.read(), "symbol", "reason") == [
        ("X" * 21, "long_symbol")
    ]
    assert other_hour_files <= list_data_files(tmp_path)


def test_reload_clears_tables_with_no_source_rows(silver, warehouse):
    load_hours(silver, warehouse, [TEN])
    load_hours(silver.filter("NOT is_kline_closed"), warehouse, [TEN])

    assert get_gold_row_counts(warehouse) == [0, 1, 0]
    assert warehouse.rejects.read().isEmpty()


def test_quarantines_rows_with_nulls_in_required_columns(spark, warehouse):
    rows = [
        make_silver_row(),
        make_silver_row(symbol=None),
        make_silver_row(SECOND, closed=None),
    ]

    load_hours(create_dataframe(spark, rows, SILVER), warehouse, [TEN])

    assert get_gold_row_counts(warehouse) == [1, 1, 1]
    assert collect_sorted_rows(warehouse.rejects.read(), "reason") == [
        ("null_key",),
        ("null_state",),
    ]


def test_load_attempts_all_tables_before_raising(silver, warehouse, tmp_path):
    (tmp_path / "a_file").touch()
    unwritable_table = replace(
        warehouse.tables["trade_tracks"], path=f"{tmp_path}/a_file/trade_tracks"
    )
    broken_warehouse = replace(
        warehouse, tables={**warehouse.tables, "trade_tracks": unwritable_table}
    )

    with pytest.raises(LoadFailedError, match="trade_tracks") as exc_info:
        load_hours(silver, broken_warehouse, [TEN])

    statuses = [load.status for load in exc_info.value.report]
    assert statuses == ["loaded", "failed", "loaded", "loaded"]
    assert get_gold_row_counts(warehouse) == [2, 0, 2]


def test_retry_completes_hourly_load_without_duplicates(
    spark, silver, warehouse, monkeypatch
):
    fail_once(monkeypatch, Table, "load_partitions", "trade_tracks")
    runs_df = create_dataframe(
        spark, [{"run_id": 1, "started_at": utc_timestamp(HOUR + SECOND)}], LOAD_RUNS
    )

    report_df = run_schedule(silver, runs_df, warehouse, retry_delay_seconds=0)

    assert collect_sorted_rows(report_df) == [(*TEN, 1, 1, 2, 3, 2, 1)]


def test_load_retries_once_after_delay(monkeypatch):
    events = []
    monkeypatch.setattr("barflow.plans.gold_loads.sleep", events.append)

    def failing_load():
        events.append("load")
        raise OSError

    with pytest.raises(OSError):
        run_with_retry(failing_load)
    assert events == ["load", 60, "load"]


def test_backfill_respects_range_and_defaults_to_all_hours(silver, warehouse):
    report_df = backfill(
        silver, warehouse, market_local_time(HOUR), market_local_time(HOUR)
    )
    assert set(collect_sorted_rows(report_df, "hour_start", "rows_after")) == {
        (market_local_time(HOUR), 1)
    }

    backfill(silver, warehouse)
    assert (
        collect_sorted_rows(reconcile(silver, warehouse.read), "in_sync")
        == [(True,)] * 6
    )


def test_repair_scales_partition_count_with_row_count(spark, warehouse, monkeypatch):
    silver_df = create_dataframe(
        spark, [make_silver_row(i * SECOND) for i in range(100)], SILVER
    )
    original_repartition = type(silver_df).repartition
    partition_counts = []

    def repartition_spy(df, num_partitions, *cols):
        if cols == UPDATE_KEY:
            partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, *cols)

    monkeypatch.setattr("barflow.quality.warehouse._ROWS_PER_TASK", 10)
    monkeypatch.setattr(type(silver_df), "repartition", repartition_spy)

    assert (
        collect_sorted_rows(repair(silver_df, warehouse), "defects", "rows_after")
        == [(100, 100)] * 3
    )
    assert len(partition_counts) == 6 and min(partition_counts) >= 10


def test_repair_skips_hours_already_in_sync(silver, warehouse, tmp_path):
    load_hours(silver, warehouse, [ELEVEN])
    in_sync_files = list_data_files(tmp_path)
    load_hours(silver.filter("is_kline_closed"), warehouse, [TEN])

    assert collect_sorted_rows(repair(silver, warehouse)) == [
        ("trade_tracks", market_local_time(), 1, 3)
    ]
    assert in_sync_files <= list_data_files(tmp_path)
    assert repair(silver, warehouse).isEmpty()


def test_merge_is_idempotent_after_partial_failure(silver, warehouse, monkeypatch):
    fail_once(monkeypatch, Table, "append", "data_tracks")
    with pytest.raises(InterruptedError):
        merge_silver(silver, warehouse)

    merge_silver(silver, warehouse)

    assert get_gold_row_counts(warehouse) == [3, 4, 3]
    assert warehouse.rejects.read().count() == 1


def test_merge_into_existing_hours_scans_silver_at_most_five_times(
    spark, silver, warehouse
):
    merge_silver(silver.limit(2).withColumn("close_price", F.lit(9.0)), warehouse)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    outcomes = merge_silver(
        silver.mapInArrow(count_scanned_rows, silver.schema), warehouse
    )
    merged_df = union_gold_tables(
        lambda table: outcomes[table.name].added_to(warehouse.read(table))
    )

    assert set(collect_sorted_rows(merged_df, "outcome")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert rows_scanned.value <= 5 * silver.count()


def test_append_only_warehouse_skips_existing_keys(spark, silver, tmp_path):
    database = Endpoint(str(tmp_path))
    for table in GOLD_TABLES:
        database.table(table.name).append(empty_dataframe(spark, table.schema))
    warehouse = connector_warehouse(spark, database, f"{tmp_path}/rejects")

    initial_loads = load_hours(silver, warehouse, [TEN])
    report_df = backfill(silver, warehouse).filter("table_name = 'trade_tracks'")

    assert get_gold_row_counts(warehouse) == [3, 4, 3]
    assert collect_sorted_rows(report_df, "rows_before", "rows_after") == [
        (0, 1),
        (3, 3),
    ]
    assert database.table("trade_tracks").read(spark).schema == TRADE_TRACKS.schema
    reloads = load_hours(silver, warehouse, [TEN, ELEVEN])[:3]
    assert [(load.offered_rows, load.row_count) for load in initial_loads[:3]] == [
        (2, 2),
        (3, 3),
        (2, 2),
    ]
    assert [(load.offered_rows, load.row_count) for load in reloads] == [
        (3, 0),
        (4, 0),
        (3, 0),
    ]


def test_reclustered_files_are_sorted_and_do_not_overlap(
    spark, set_conf, rough_dir, tmp_path
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    recluster(spark, gold_reader(spark, rough_dir), str(tmp_path))

    for table_name in ("trade_tracks", "data_tracks"):
        keys_per_file = sorted(
            [
                tuple(row.values())
                for row in pq.read_table(path).select(CLUSTER_ORDER).to_pylist()
            ]
            for path in list_data_files(tmp_path / table_name)
        )
        assert len(keys_per_file) > 1
        assert all(
            prev < curr
            for prev, curr in pairwise(key for keys in keys_per_file for key in keys)
        )


def test_nulls_in_required_columns_are_counted(spark):
    rows = [
        {"event_time": market_local_time(), "symbol": "A"},
        {"symbol": "B", "is_kline_closed": True},
    ]
    summary_df = count_constraint_violations(
        lambda table: create_dataframe(spark, rows, table.schema)
    )

    assert collect_sorted_rows(
        summary_df.filter("rule_name = 'not_null'"), "table_name", "breaking_rows"
    ) == [
        ("data_tracks", 1),
        ("state_tracks", 2),
        ("trade_tracks", 1),
    ]


def test_ddl_enforces_primary_and_foreign_keys():
    insert_sql = "INSERT INTO data_tracks (event_time, symbol) VALUES ('2025-03-04 10:00:00', 'A')"
    with duckdb.connect() as conn:
        for table in GOLD_TABLES:
            conn.execute(build_create_table_sql(table))
            assert conn.table(table.name).columns == table.schema.names
        with pytest.raises(duckdb.ConstraintException, match="foreign key"):
            conn.execute(insert_sql)
        conn.execute(
            "INSERT INTO state_tracks VALUES ('2025-03-04 10:00:00', 'A', true)"
        )
        conn.execute(insert_sql)
        with pytest.raises(duckdb.ConstraintException, match="(?i)primary key"):
            conn.execute(insert_sql)


def test_load_with_open_bars_satisfies_ddl_constraints(silver):
    with duckdb.connect() as conn:
        for table in GOLD_TABLES:
            conn.execute(build_create_table_sql(table))
            arrow_table = (
                build_gold_rows(silver, table).select(*table.schema.names).toArrow()
            )
            conn.from_arrow(arrow_table).insert_into(table.name)

        assert [len(conn.table(table.name)) for table in GOLD_TABLES] == [3, 4, 3]
