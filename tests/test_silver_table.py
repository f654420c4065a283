"""Tests for silver writes, merges, schema evolution and compaction, including failure recovery."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barflow.plans.compaction import compact, compaction_report
from barflow.plans.silver import (
    CONTRACT_TYPE,
    append_with_extra_fields,
    merge_replay,
    rebuild,
)
from barflow.schemas import SILVER, TOPIC
from barflow.sources.partitions import hour_partition_filter
from barflow.sources.tables import Table, quarantine_table, silver_table
from tests.support.comparing import list_data_files, collect_sorted_rows
from tests.support.rows import (
    DAY,
    HOUR,
    SECOND,
    create_dataframe,
    utc_timestamp,
    message,
    make_silver_row,
    make_topic_records,
    market_local_time,
    write_parquet,
)

FIRST_HOUR_PARTITION = "event_date=2025-03-04/event_hour=10"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Silver table with an open and a closed row in its first hour, and one row in the next."""
    table = silver_table(spark, f"{tmp_path}/silver")
    rows = [
        make_silver_row(closed=False),
        make_silver_row(SECOND),
        make_silver_row(HOUR),
    ]
    table.append(create_dataframe(spark, rows, SILVER))
    return table


@pytest.fixture
def replay(spark):
    updates = [(500, True), (SECOND, True), (2 * SECOND, False), (2 * HOUR, True)]
    payloads = [message(offset, closed=closed, c="9") for offset, closed in updates]
    return create_dataframe(spark, make_topic_records(payloads), TOPIC)


def inject_failure_during_swap(monkeypatch):
    """Make the next rewrite fail after deleting the old files but before writing the new ones."""

    def delete_partition_and_fail(table, *_):
        monkeypatch.undo()
        shutil.rmtree(f"{table.path}/{FIRST_HOUR_PARTITION}")
        raise InterruptedError

    monkeypatch.setattr(Table, "_overwrite_touched", delete_partition_and_fail)


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = silver_table(spark, f"{tmp_path}/nothing").read()
    assert (df.columns, df.count()) == (SILVER.names, 0)


def test_partition_filter_matches_date_hour_pairs(spark):
    offsets = [0, HOUR, DAY, DAY + HOUR]
    df = create_dataframe(
        spark, [make_silver_row(offset) for offset in offsets], SILVER
    )
    hours = [
        (market_local_time(offset).date(), market_local_time(offset).hour)
        for offset in (HOUR, DAY)
    ]

    assert collect_sorted_rows(
        df.filter(hour_partition_filter(hours)), "event_time"
    ) == [(utc_timestamp(HOUR),), (utc_timestamp(DAY),)]


def test_append_does_not_commit_orphaned_temporary_files(spark, table):
    orphan_file = Path(
        table.path,
        "_temporary/0/task_1_0001_m_000000",
        FIRST_HOUR_PARTITION,
        "part.parquet",
    )
    write_parquet(orphan_file, [make_silver_row(9 * SECOND)], SILVER)

    table.append(create_dataframe(spark, [make_silver_row(9 * SECOND)], SILVER))

    assert table.read().count() == 4


def test_replay_restores_closed_bars_without_rewriting_other_partitions(table, replay):
    second_hour_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/{FIRST_HOUR_PARTITION}"
    )

    merged_df = merge_replay(replay, table).added_to(table.read())

    assert collect_sorted_rows(
        merged_df, "event_time", "is_kline_closed", "close_price", "outcome"
    ) == [
        (utc_timestamp(0), True, 9.0, "updated"),
        (utc_timestamp(SECOND), True, 3.0, "unchanged"),
        (utc_timestamp(2 * SECOND), False, 9.0, "inserted"),
        (utc_timestamp(HOUR), True, 3.0, "kept"),
        (utc_timestamp(2 * HOUR), True, 9.0, "inserted"),
    ]
    assert second_hour_files <= (files := list_data_files(table.path))
    merge_replay(replay, table)
    assert list_data_files(table.path) == files


def test_interrupted_replay_completes_on_retry(table, replay, monkeypatch):
    inject_failure_during_swap(monkeypatch)
    with pytest.raises(InterruptedError):
        merge_replay(replay, table)

    merge_replay(replay, table)

    close_prices = [
        close
        for _, close in collect_sorted_rows(table.read(), "event_time", "close_price")
    ]
    assert close_prices == [9.0, 3.0, 9.0, 3.0, 9.0]


def test_new_column_needs_no_rewrite_and_is_preserved_by_merge(spark, table, replay):
    old_files = list_data_files(table.path)
    payloads = [
        message(offset) | {"ct": "PERPETUAL"} for offset in (SECOND, 5 * SECOND)
    ]

    append_with_extra_fields(
        create_dataframe(spark, make_topic_records(payloads), TOPIC),
        table,
        CONTRACT_TYPE,
    )
    assert old_files < list_data_files(table.path)
    merge_replay(replay, table)

    with_contract_type_df = table.read().filter("contract_type IS NOT NULL")
    assert collect_sorted_rows(
        with_contract_type_df, "event_time", "contract_type"
    ) == [(utc_timestamp(5 * SECOND), "PERPETUAL")]


def test_rebuild_overwrites_all_partitions_and_quarantines_malformed_records(
    spark, table, tmp_path
):
    records_df = create_dataframe(
        spark, make_topic_records([message(100), message(900, closed=True), "["]), TOPIC
    )
    quarantine = quarantine_table(spark, f"{tmp_path}/quarantine")

    rebuild(records_df, table, quarantine)

    assert collect_sorted_rows(table.read(), "is_kline_closed", "message_count") == [
        (True, 2)
    ]
    assert collect_sorted_rows(quarantine.read(), "payload", "reason") == [
        (b"[", "not_object")
    ]


def test_failed_overwrite_preserves_existing_rows(spark, table):
    failing_df = create_dataframe(spark, [make_silver_row()], SILVER).filter(
        F.raise_error("made up").isNull()
    )

    with pytest.raises(Exception, match="made up"):
        table.overwrite(failing_df)

    assert table.read().count() == 3


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    second_hour_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/{FIRST_HOUR_PARTITION}"
    )
    for second in (5, 6):
        table.append(
            create_dataframe(
                spark, [make_silver_row(second * SECOND, close_price=None)], SILVER
            )
        )
    rows_before = collect_sorted_rows(table.read())

    report_df = compaction_report(table, compact(table))

    counts = collect_sorted_rows(
        report_df, "event_hour", "row_count", "files_before", "files_after"
    )
    assert counts == [(10, 4, 3, 1), (11, 1, 1, 1)]
    assert collect_sorted_rows(table.read()) == rows_before
    assert second_hour_files <= list_data_files(table.path)


def test_interrupted_compaction_recovers_without_data_loss(spark, table, monkeypatch):
    table.append(create_dataframe(spark, [make_silver_row(5 * SECOND)], SILVER))
    rows_before = collect_sorted_rows(table.read())
    inject_failure_during_swap(monkeypatch)
    with pytest.raises(InterruptedError):
        compact(table)

    compact(table)

    assert collect_sorted_rows(table.read()) == rows_before
