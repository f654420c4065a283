"""Tests for Delta table writes. The writer is mocked because the connector is not bundled."""

from datetime import date
from unittest.mock import MagicMock

import pytest

from barflow.schemas import SILVER
from barflow.sources.tables import DeltaTable, silver_table
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import (
    DAY,
    HOUR,
    create_dataframe,
    utc_timestamp,
    make_silver_row,
)

HOURS = {(date(2025, 3, 4), 11): 1, (date(2025, 3, 5), 10): 1, (date(2025, 3, 6), 1): 0}


@pytest.fixture
def rows(spark):
    return create_dataframe(
        spark,
        [make_silver_row(offset_ms) for offset_ms in (0, HOUR, DAY, DAY + HOUR)],
        SILVER,
    )


@pytest.fixture
def writer(rows, monkeypatch) -> MagicMock:
    mock_writer = MagicMock()
    for method_name in ("format", "partitionBy", "option", "mode"):
        getattr(mock_writer, method_name).return_value = mock_writer
    monkeypatch.setattr(type(rows), "write", mock_writer)
    return mock_writer


@pytest.fixture
def table(spark, tmp_path) -> DeltaTable:
    return silver_table(spark, str(tmp_path), "delta")


def test_table_without_delta_log_reads_as_empty(table):
    assert isinstance(table, DeltaTable)
    assert (table.read().columns, table.read_partitions(HOURS).count()) == (
        SILVER.names,
        0,
    )


def test_append_partitions_by_hour_and_merges_schema(table, rows, writer):
    table.append(rows)

    writer.format.assert_called_once_with("delta")
    writer.mode.assert_called_once_with("append")
    writer.partitionBy.assert_called_once_with("event_date", "event_hour")
    writer.option.assert_any_call("mergeSchema", True)


@pytest.mark.parametrize(("hours", "offsets"), [(HOURS, [HOUR, DAY]), ({}, [])])
def test_load_overwrites_only_target_partitions_in_one_write(
    table, rows, writer, hours, offsets
):
    table.load_partitions(rows, hours)

    (options,) = [call.kwargs for call in writer.save.call_args_list]
    replaced_rows = collect_sorted_rows(
        rows.filter(options["replaceWhere"]), "event_time"
    )
    assert (options["mode"], replaced_rows) == (
        "overwrite",
        [(utc_timestamp(offset_ms),) for offset_ms in offsets],
    )


def test_rewrite_uses_dynamic_overwrite_without_staging_copy(
    table, rows, writer, tmp_path
):
    table.rewrite_partitions(rows)

    options = writer.save.call_args.kwargs
    assert options == {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
    assert not list(tmp_path.iterdir())
