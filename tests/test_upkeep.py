"""Tests for archiving, quarantine replay, retention and cleaning. Malformed input is synthetic."""

import json
import math
from collections import Counter

import pytest

from barflow.plans.quarantine import replay_quarantine
from barflow.plans.retention import archive_superseded_updates
from barflow.plans.silver import rebuild
from barflow.plans.trade_cleaning import clean_trades, trade_table
from barflow.schemas import SILVER, TOPIC, TRADES
from barflow.sources.endpoints import Endpoint
from barflow.sources.tables import Table, quarantine_table, silver_table
from barflow.streaming.archive import archive_table, start_archive, topic_archive
from barflow.streaming.runs import StreamRun, await_streams
from tests.support.comparing import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)
from tests.support.failures import fail_once
from tests.support.rows import (
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    write_stream_file,
    encode_payload,
    create_dataframe,
    utc_timestamp,
    message,
    make_silver_row,
    make_topic_records,
    make_trade,
)


def test_archive_completes_partial_batch_and_respects_batch_limit(spark, tmp_path):
    archive = archive_table(spark, f"{tmp_path}/archive")
    topic = Endpoint(f"{tmp_path}/topic")
    records = make_topic_records([message(), None, b"\xff", message()] * 2)
    records += [
        record | {"topic_partition": 1}
        for record in make_topic_records(["a", "b"], 10**6)
    ]
    partition_values = {"arrival_date": utc_timestamp().date(), "arrival_hour": 10}
    existing_rows = [
        records[i] | partition_values | {"batch_number": 1 + i // 2} for i in (0, 1, 3)
    ]
    archive.append(create_dataframe(spark, existing_rows, archive.schema))
    write_stream_file(tmp_path / "topic", records, TOPIC)

    for checkpoint in ("first", "second"):
        run = StreamRun(f"{tmp_path}/{checkpoint}")
        await_streams(
            start_archive(topic.read_stream(spark, TOPIC), archive, run, limit=3)
        )

    assert collect_sorted_rows(archive.read(), *TOPIC.names) == collect_sorted_rows(
        topic.read(spark)
    )
    batch_numbers = [
        batch
        for _, batch in collect_sorted_rows(
            archive.read(), "log_offset", "batch_number"
        )
    ]
    assert batch_numbers == [1, 1, 3, 2, 3, 3, 4, 4, 4, 5]


def test_entire_topic_is_archived_in_four_batches_by_offset(spark, rough_dir):
    sql = """
        SELECT topic_partition, log_offset, logged_at, record_key,
            sha256(payload) AS payload_sha256,
            (logged_at + INTERVAL 7 HOUR)::DATE AS arrival_date,
            hour(logged_at + INTERVAL 7 HOUR) AS arrival_hour
        FROM kline_topic
    """

    archived_df = topic_archive(spark, rough_dir)

    assert_same_rows(
        archived_df.drop("batch_number").toArrow(), run_sql(rough_dir, sql)
    )
    positions = collect_sorted_rows(
        archived_df, "topic_partition", "batch_number", "log_offset"
    )
    batch_sizes = Counter(batch for _, batch, _ in positions)
    assert sorted(batch_sizes) == [1, 2, 3, 4] and max(
        batch_sizes.values()
    ) == math.ceil(len(positions) / 4)
    assert positions == sorted(
        positions, key=lambda position: (position[0], position[2])
    )


def test_retried_quarantine_replay_deduplicates_repaired_records_by_second(
    spark, tmp_path, monkeypatch
):
    def uppercase_kline_key(update: dict) -> dict:
        return {key.replace("k", "K"): value for key, value in update.items()}

    cases = [
        (json.dumps([message(100, closed=True, c="7")]), "restored"),
        ({"data": message(900)}, "superseded"),
        (
            json.dumps(
                [
                    {
                        "data": uppercase_kline_key(
                            message() | {"E": f"0{START_MS + SECOND}"}
                        )
                    }
                ]
            ),
            "restored",
        ),
        (message() | {"E": START_MS + 2999.9}, "restored"),
        (message() | {"E": START_MS + 2999.9}, "superseded"),
        (json.dumps([message(), message()]), "unreadable"),
        ({"k": None, "data": message()}, "unreadable"),
        ({"data": json.dumps(message())}, "unreadable"),
        *[
            (message() | {"E": event_time}, "unreadable")
            for event_time in ("-1", " 1", True, 1e30, str(2**63))
        ],
        (None, "unreadable"),
    ]
    records_df = create_dataframe(
        spark,
        make_topic_records([*(payload for payload, _ in cases), message(500)]),
        TOPIC,
    )
    silver = silver_table(spark, f"{tmp_path}/silver")
    quarantine = quarantine_table(spark, f"{tmp_path}/quarantine")
    rebuild(records_df, silver, quarantine)
    fail_once(monkeypatch, Table, "rewrite_partitions", "quarantine")
    with pytest.raises(InterruptedError):
        replay_quarantine(quarantine, silver)

    outcomes = collect_sorted_rows(
        replay_quarantine(quarantine, silver), "log_offset", "outcome"
    )

    assert outcomes == list(enumerate(outcome for _, outcome in cases))
    close_prices = collect_sorted_rows(silver.read(), "event_time", "close_price")
    assert close_prices == [
        (utc_timestamp(0), 7.0),
        (utc_timestamp(SECOND), 3.0),
        (utc_timestamp(2 * SECOND), 3.0),
    ]
    expected_quarantined = [
        (offset, encode_payload(payload))
        for offset, (payload, outcome) in enumerate(cases)
        if outcome == "unreadable"
    ]
    assert (
        collect_sorted_rows(quarantine.read(), "log_offset", "payload")
        == expected_quarantined
    )


def test_retention_keeps_latest_state_per_bar_after_retry(spark, tmp_path, monkeypatch):
    expired_rows = [
        make_silver_row(offset, closed=False)
        for offset in (0, 2 * SECOND, MINUTE, 2 * HOUR - SECOND)
    ]
    retained_rows = [
        make_silver_row(SECOND),
        make_silver_row(MINUTE + SECOND, closed=False),
        make_silver_row(
            5 * MINUTE, closed=False, kline_start_time=utc_timestamp(-START_MS)
        ),
        make_silver_row(6 * MINUTE, kline_start_time=utc_timestamp(-START_MS)),
        make_silver_row(
            2 * HOUR, closed=False, kline_start_time=utc_timestamp(2 * HOUR - MINUTE)
        ),
        make_silver_row(
            2 * HOUR + SECOND, kline_start_time=utc_timestamp(2 * HOUR - MINUTE)
        ),
    ]
    silver, archive = (
        silver_table(spark, f"{tmp_path}/{name}") for name in ("silver", "archive")
    )
    silver.append(create_dataframe(spark, expired_rows + retained_rows, SILVER))
    unaffected_files = list_data_files(
        f"{silver.path}/event_date=2025-03-04/event_hour=12"
    )
    fail_once(monkeypatch, Table, "_overwrite_touched", "silver")
    with pytest.raises(InterruptedError):
        archive_superseded_updates(silver, archive, utc_timestamp(15 * HOUR - 1))

    archive_superseded_updates(silver, archive, utc_timestamp(15 * HOUR - 1))

    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        create_dataframe(spark, expired_rows, SILVER)
    )
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        create_dataframe(spark, retained_rows, SILVER)
    )
    assert unaffected_files and unaffected_files <= list_data_files(silver.path)


def test_cleaning_quarantines_outliers_and_skips_them_when_inferring_sides(
    spark, tmp_path
):
    prices = [4.0, 8.0, 8.0, 40.0, None, 2.0, 3.0, 4.0, 1.9, 4.0]
    rows = [
        make_trade(i, i // 2 * HOUR, price, taker_buys=None)
        for i, price in enumerate(prices)
    ]
    rows += [rows[0], *[make_trade(20 + i, i, 10.0**i, symbol="FEW") for i in range(4)]]
    clean, quarantine = (
        trade_table(spark, f"{tmp_path}/{name}") for name in ("clean", "aside")
    )

    for _ in range(2):
        clean_trades(create_dataframe(spark, rows, TRADES), clean, quarantine)

    expected_sides = {0: None, 1: True, 2: True, 5: False, 6: True, 7: True, 9: True}
    expected = [
        (trade_id, 1 + (trade_id == 0), side, side is not None)
        for trade_id, side in expected_sides.items()
    ]
    expected += [(20 + i, 1, True, False) for i in range(4)]
    clean_rows = collect_sorted_rows(
        clean.read(), "trade_id", "deliveries", "taker_buys", "side_inferred"
    )
    assert clean_rows == expected
    quarantined_rows = collect_sorted_rows(
        quarantine.read(), "trade_id", "status", "median_price"
    )
    assert quarantined_rows == [
        (3, "outlier", 4.0),
        (4, "invalid", None),
        (8, "outlier", 4.0),
    ]
