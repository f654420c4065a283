"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.models.next_close import SlopeModels
from barflow.schemas import DATA_TRACKS, FRAMES, GOLD_TABLES, SILVER, TOPIC, TRADES
from barflow.session import ROCKSDB_SETTINGS
from barflow.sources.endpoints import Endpoint, with_batch_limit, read_topic
from barflow.sources.tables import Table, silver_table
from barflow.sources.warehouse import lake_warehouse
from barflow.streaming import alerts, boards, silver, trade_check, trades
from barflow.streaming.bronze import start_bronze
from barflow.streaming.gold import Chain, run_medallion_pipeline, start_gold
from barflow.streaming.runs import StreamRun, await_streams, materialize_stream
from barflow.streaming.scoring import forecast_table, start_forecasts
from tests.support.comparing import list_data_files, collect_sorted_rows, sql_rows
from tests.support.failures import fail_once, remove_last_commit
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    write_stream_file,
    utc_timestamp,
    message,
    make_silver_row,
    make_websocket_frames,
    make_topic_records,
    make_trade,
    market_local_time,
)
from tests.support.shuffles import get_last_batch_shuffles


@dataclass
class FileStreamSource:
    """Test source that writes rows to a landing directory and reads it as a stream."""

    spark: SparkSession
    folder: Path
    schema: StructType

    def after(self, rows: list[dict]) -> DataFrame:
        write_stream_file(self.folder, rows, self.schema)
        return Endpoint(str(self.folder)).read_stream(self.spark, self.schema)


@pytest.fixture
def landing(spark, tmp_path) -> Callable[[StructType], FileStreamSource]:
    return lambda schema: FileStreamSource(
        spark, tmp_path / f"landing-{schema.names[0]}", schema
    )


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def sink(tmp_path) -> Endpoint:
    return Endpoint(f"{tmp_path}/sink")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return silver_table(spark, f"{tmp_path}/silver")


@pytest.fixture(autouse=True)
def state_as_on_a_cluster(set_conf) -> None:
    """Use the RocksDB state store, with row counts enabled so tests can verify state eviction."""
    for name, value in ROCKSDB_SETTINGS.items():
        set_conf(name, "true" if name.endswith("trackTotalNumberOfRows") else value)


def test_bronze_writes_frames_exactly_once(spark, landing, run, sink, tmp_path):
    frame_source = landing(FRAMES)
    quarantine = Endpoint(f"{tmp_path}/quarantine")
    for first_id in (0, 10):
        frames_df = frame_source.after(
            make_websocket_frames([message(), "pong", {"id": 1}], first_id)
        )
        await_streams(query := start_bronze(frames_df, sink, quarantine, run))
        remove_last_commit(run.checkpoint)

    assert collect_sorted_rows(sink.read(spark), "log_offset") == [(0,), (10,)]
    assert collect_sorted_rows(quarantine.read(spark), "frame_id") == [(1,), (11,)]
    assert query.lastProgress.numInputRows == 3


def test_bronze_publishes_staged_batch_after_restart(spark, landing, run, sink):
    frames_df = landing(FRAMES).after(make_websocket_frames([message()]))
    quarantine = sink.table("_aside")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr("barflow.sources.files.move_into")
        await_streams(start_bronze(frames_df, sink, quarantine, run))

    await_streams(start_bronze(frames_df, sink, quarantine, run))

    assert collect_sorted_rows(sink.read(spark), "log_offset") == [(0,)]


def test_silver_stores_one_intact_record_per_key(spark, data_dir):
    sql = "SELECT unnest(silver) FROM typed_records WHERE origin = 'topic'"
    source_records = {
        tuple(row.values()) for row in sql_rows(data_dir, "typed_records", sql)
    }

    stored_rows = collect_sorted_rows(silver.silver_stream_load(spark, data_dir))

    assert set(stored_rows) <= source_records
    assert [row[:2] for row in stored_rows] == sorted(
        {record[:2] for record in source_records}
    )


def test_silver_accepts_late_keys_without_duplicates(landing, run, table, sink):
    topic_source = landing(TOPIC)
    for payloads in (
        [message(c="1"), message(DAY)],
        [message(900, c="2"), message(SECOND)],
    ):
        await_streams(
            silver.start_silver(
                topic_source.after(make_topic_records(payloads)), table, sink, run
            )
        )
        remove_last_commit(run.checkpoint)

    assert collect_sorted_rows(table.read(), "event_time", "close_price") == [
        (utc_timestamp(0), 1.0),
        (utc_timestamp(SECOND), 3.0),
        (utc_timestamp(DAY), 3.0),
    ]


def test_file_stream_limits_batch_size_and_ignores_missing_files(spark, run, tmp_path):
    for i in range(3):
        write_stream_file(
            tmp_path / "topic", make_topic_records([message(i * SECOND)] * 4), TOPIC
        )
    for mtime, path in enumerate(files := sorted(list_data_files(tmp_path / "topic"))):
        os.utime(path, (mtime, mtime))
    source = with_batch_limit(spark, Endpoint(f"{tmp_path}/topic"), records=5)
    batch_sizes = []

    def count_rows_and_delete_file(batch_df, _):
        batch_sizes.append(batch_df.count())
        files[1].unlink(missing_ok=True)

    await_streams(
        run.each_batch(
            read_topic(spark, source, streaming=True), count_rows_and_delete_file
        )
    )

    assert batch_sizes == [4, 0, 4]


def test_watermark_drops_and_counts_late_messages(landing, run, table, caplog):
    topic_source = landing(TOPIC)
    late_offsets = [SECOND, SECOND, SECOND + 1, 9 * MINUTE]
    for offsets in (
        [0, 10 * MINUTE],
        [*late_offsets, 9 * MINUTE + SECOND, 10 * MINUTE, 10 * MINUTE],
    ):
        records_df = topic_source.after(make_topic_records(map(message, offsets)))
        with caplog.at_level(logging.WARNING):
            await_streams(
                query := silver.start_silver_dropping_late(records_df, table, run)
            )

    expected_offsets = [0, 9 * MINUTE + SECOND, 10 * MINUTE]
    assert collect_sorted_rows(table.read(), "event_time") == [
        (utc_timestamp(offset),) for offset in expected_offsets
    ]
    assert "dropped 4 as late" in caplog.text
    # Two keys are newer than the watermark, and one of them appears in both batches.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_closing_update_in_later_batch_takes_precedence(
    spark, landing, run, table, sink
):
    topic_source = landing(TOPIC)
    for payloads in (
        [message(900), "?"],
        [message(100, closed=True), message(10 * MINUTE)],
    ):
        records_df = topic_source.after(make_topic_records(payloads))
        await_streams(
            query := silver.start_silver_closed_wins(records_df, table, sink, run)
        )
        remove_last_commit(run.checkpoint)

    assert collect_sorted_rows(table.read(), "event_time", "is_kline_closed") == [
        (utc_timestamp(0), True)
    ]
    assert collect_sorted_rows(sink.read(spark), "payload") == [(b"?",)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_deduplication_and_quarantine_share_one_scan(landing, run, table, sink, capsys):
    records_df = landing(TOPIC).after(make_topic_records([message(), "?"]))
    query = silver.start_silver_closed_wins(
        records_df, table, sink, replace(run, interval="1 hour")
    )
    while query.isActive and not query.lastProgress:
        query.awaitTermination(0.2)
    query.explain()
    query.stop()

    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


def test_pre_epoch_events_are_not_dropped_as_late(landing):
    offset = -START_MS - 90 * SECOND
    trades_df = landing(TRADES).after(
        [make_trade(1, offset, 2.0), make_trade(2, 0, 3.0)]
    )
    records_df = landing(TOPIC).after(make_topic_records([message(offset), message()]))
    expected_starts = [
        (utc_timestamp(-START_MS - minutes_back * MINUTE),)
        for minutes_back in range(6, 1, -1)
    ]

    bars_df = materialize_stream(trades.build_final_minute_bars(trades_df), "bars")
    windows_df = materialize_stream(trades.sliding_turnover(trades_df), "windows")
    sessions_df = materialize_stream(boards.feed_sessions(records_df), "sessions")

    assert collect_sorted_rows(bars_df, "kline_start_time") == expected_starts[-1:]
    assert collect_sorted_rows(windows_df, "window_start") == expected_starts
    assert collect_sorted_rows(sessions_df, "session_start") == [
        (utc_timestamp(offset),)
    ]


def test_gold_recovers_from_failure_between_table_writes(
    spark, landing, run, sink, monkeypatch
):
    warehouse = lake_warehouse(spark, sink.path)
    silver_source = landing(SILVER)
    rows = [
        make_silver_row(),
        make_silver_row(SECOND, closed=False),
        make_silver_row(symbol="X" * 21),
    ]
    fail_once(monkeypatch, Table, "append", "trade_tracks")
    with pytest.raises(StreamingQueryException):
        await_streams(start_gold(silver_source.after(rows), warehouse, run))

    await_streams(
        start_gold(silver_source.after([make_silver_row(2 * SECOND)]), warehouse, run)
    )

    assert [warehouse.read(table).count() for table in GOLD_TABLES] == [2, 3, 2]
    assert warehouse.rejects.read().count() == 1


def test_late_superseding_frame_propagates_through_pipeline(spark, landing, run, sink):
    pipeline = Chain.under(spark, sink.path)
    frame_source = landing(FRAMES)
    first_batch = [
        message(900, c="1"),
        message(SECOND, closed=True, c="2"),
        message(DAY, closed=True),
    ]
    second_batch = [
        message(100, closed=True, c="4"),
        message(SECOND + 1, closed=True, c="5"),
        *first_batch,
    ]

    run_medallion_pipeline(
        frame_source.after(make_websocket_frames(first_batch)), pipeline, run
    )
    run_medallion_pipeline(
        frame_source.after(make_websocket_frames(second_batch, first_id=10)),
        pipeline,
        run,
    )

    assert collect_sorted_rows(
        pipeline.warehouse.read(DATA_TRACKS), "event_time", "close_price"
    ) == [
        (market_local_time(0), 4.0),
        (market_local_time(SECOND), 5.0),
        (market_local_time(DAY), 3.0),
    ]
    assert [pipeline.warehouse.read(table).count() for table in GOLD_TABLES] == [
        3,
        3,
        3,
    ]


def test_minute_bar_is_emitted_once_and_deduplicates_trades(spark, landing, run, sink):
    trade_source = landing(TRADES)
    second_batch = [
        make_trade(2, 30 * SECOND, 7.0),
        make_trade(1, SECOND, 5.0),
        make_trade(3, 2 * MINUTE, 1.0),
    ]
    for rows in ([make_trade(2, 30 * SECOND, 7.0)], second_batch, second_batch):
        await_streams(
            run.append_to(
                trades.build_final_minute_bars(trade_source.after(rows)), sink
            )
        )

    bars = collect_sorted_rows(
        sink.read(spark), "open_price", "close_price", "number_of_trades"
    )
    assert bars == [(5.0, 7.0, 2)]


def test_minute_bars_shuffle_timestamp_instead_of_window_struct(landing, run, sink):
    trades_df = landing(TRADES).after([make_trade(1, 0, 2.0)])

    await_streams(
        query := run.append_to(trades.build_final_minute_bars(trades_df), sink)
    )

    _, minute_shuffle = get_last_batch_shuffles(query)
    assert "struct<start:" not in minute_shuffle.schema


def make_edge_case_trade_batches() -> list[list[dict]]:
    """Build synthetic trade batches: one empty, then null keys and conflicting duplicate IDs."""
    return [
        [],
        [
            make_trade(1, 30 * SECOND, 4.0, taker_buys=None),
            make_trade(1, SECOND, 1.0),
            make_trade(2, 0, None),
            make_trade(3, 0, 5.0, traded_at=None),
            *[make_trade(None, 0, price, symbol=None) for price in (7.0, 8.0, 6.0)],
        ],
        [
            make_trade(1, 0, 9.0),
            make_trade(2, 0, 2.0),
            make_trade(1, MINUTE, 6.0),
            make_trade(4, 3 * MINUTE, 1.0),
        ],
    ]


def test_minute_bars_keep_null_keys_and_first_record_per_trade_id(
    spark, landing, run, sink
):
    trade_source = landing(TRADES)
    for rows in make_edge_case_trade_batches():
        await_streams(
            run.append_to(
                trades.build_final_minute_bars(trade_source.after(rows)), sink
            )
        )

    columns = (
        "first_trade_id",
        "close_price",
        "number_of_trades",
        "taker_buy_quote_asset_volume",
    )
    assert collect_sorted_rows(
        sink.read(spark), "symbol", "kline_start_time", *columns
    ) == [
        ("AAAUSDT", utc_timestamp(0), 2, 4.0, 2, 2.0),
        ("AAAUSDT", utc_timestamp(MINUTE), 1, 6.0, 1, 6.0),
        (None, utc_timestamp(0), None, 7.0, 1, 7.0),
    ]


def test_minute_bar_is_emitted_when_watermark_reaches_window_end(
    spark, landing, run, sink
):
    trade_source, counts = landing(TRADES), []
    for i, latest_offset in enumerate([2 * MINUTE - 1, 2 * MINUTE, 2 * MINUTE + 1]):
        rows = [make_trade(i, MINUTE - 1, 2.0), make_trade(10 + i, latest_offset, 3.0)]
        await_streams(
            query := run.append_to(
                trades.build_final_minute_bars(trade_source.after(rows)), sink
            )
        )
        counts.append(collect_sorted_rows(sink.read(spark), "number_of_trades"))

    assert counts == [[], [(2,)], [(2,)]]
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 3
    )


def test_sliding_window_state_persists_across_restart(spark, landing, run, sink):
    trade_source = landing(TRADES)
    second_batch = [
        make_trade(1, 0, 2.0),
        make_trade(2, MINUTE, 4.0),
        make_trade(3, 4 * MINUTE, 9.0),
    ]
    for rows in ([make_trade(1, 0, 2.0)], second_batch):
        await_streams(
            run.append_to(trades.sliding_turnover(trade_source.after(rows)), sink)
        )

    assert collect_sorted_rows(sink.read(spark), "window_start", "turnover") == [
        (utc_timestamp(-4 * MINUTE), 2.0),
        (utc_timestamp(-3 * MINUTE), 6.0),
        (utc_timestamp(-2 * MINUTE), 6.0),
    ]


def test_sliding_windows_shuffle_timestamp_instead_of_window_struct(landing, run, sink):
    trades_df = landing(TRADES).after([make_trade(1, 0, 2.0)])

    await_streams(query := run.append_to(trades.sliding_turnover(trades_df), sink))

    _, window_shuffle = get_last_batch_shuffles(query)
    assert "struct<start:" not in window_shuffle.schema


def test_sliding_windows_keep_null_keys_and_first_record_per_trade_id(
    spark, landing, run, sink
):
    trade_source = landing(TRADES)
    for rows in make_edge_case_trade_batches():
        await_streams(
            run.append_to(trades.sliding_turnover(trade_source.after(rows)), sink)
        )

    assert collect_sorted_rows(sink.read(spark)) == [
        ("AAAUSDT", utc_timestamp(-4 * MINUTE), 2, 6.0, 3.0, 2 / 6),
        ("AAAUSDT", utc_timestamp(-3 * MINUTE), 3, 12.0, 4.0, 8 / 12),
        (None, utc_timestamp(-4 * MINUTE), 1, 7.0, 7.0, 1.0),
        (None, utc_timestamp(-3 * MINUTE), 1, 7.0, 7.0, 1.0),
    ]


@pytest.mark.parametrize(("span", "minutes_back"), [("90 seconds", 0), ("1 hour", 59)])
def test_sliding_window_with_custom_duration_starts_on_minute_boundary(
    landing, span, minutes_back
):
    trades_df = landing(TRADES).after(
        [make_trade(1, 0, 2.0), make_trade(2, 150 * SECOND, 3.0)]
    )

    windows_df = materialize_stream(trades.sliding_turnover(trades_df, span), "windows")

    assert collect_sorted_rows(windows_df, "window_start") == [
        (utc_timestamp(-minutes_back * MINUTE),)
    ]


def test_trades_and_bars_join_regardless_of_arrival_order(spark, landing, run, sink):
    trade_source = landing(TRADES)
    topic_source = landing(TOPIC)
    findings = trade_check.findings_table(spark, sink.path)
    early_trade = make_trade(1, 0, 40.0)
    early_bar = message(MINUTE, closed=True)
    late_trades = [early_trade, make_trade(2, MINUTE, 0.5), make_trade(3, MINUTE, 4.0)]
    batches = ([early_trade], [early_bar]), (
        late_trades,
        [message(closed=True), early_bar],
    )
    for new_trades, new_bars in batches:
        input_dfs = trade_source.after(new_trades), topic_source.after(
            make_topic_records(new_bars)
        )
        await_streams(trade_check.start_trade_check(*input_dfs, findings, run))
        remove_last_commit(run.checkpoint)

    assert collect_sorted_rows(findings.read(), "trade_id") == [(1,), (2,)]
    join_state_dfs = [
        spark.read.parquet(run.part(side).checkpoint) for side in ("trades", "ranges")
    ]
    assert [df.count() for df in join_state_dfs] == [3, 2]


def test_session_continues_across_restart_at_gap_boundary(spark, landing, run, sink):
    topic_source = landing(TOPIC)
    for offsets in ([0], [MINUTE, 2 * MINUTE + 1, 4 * MINUTE]):
        records_df = topic_source.after(make_topic_records(map(message, offsets)))
        await_streams(run.append_to(boards.feed_sessions(records_df), sink))

    sessions = collect_sorted_rows(
        sink.read(spark), "session_start", "session_last", "message_count"
    )
    assert sessions == [(utc_timestamp(0), utc_timestamp(MINUTE), 2)]


def test_late_message_does_not_overwrite_newer_quote(spark, landing, run, sink):
    latest_quotes = boards.latest_quotes_table(spark, sink.path)
    topic_source = landing(TOPIC)
    first_batch = [message(HOUR, "A", c="1"), message(0, "B", c="2")]
    second_batch = [
        message(0, "A", c="3"),
        message(1, "B", c="4"),
        message(0, "C", c="5"),
    ]
    for payloads in (first_batch, second_batch):
        await_streams(
            boards.start_latest_quotes(
                topic_source.after(make_topic_records(payloads)), latest_quotes, run
            )
        )
        remove_last_commit(run.checkpoint)

    assert collect_sorted_rows(latest_quotes.read(), "symbol", "close_price") == [
        ("A", 1.0),
        ("B", 4.0),
        ("C", 5.0),
    ]


def test_revised_minute_bar_can_lower_hourly_high(spark, landing, run, sink):
    hourly_table = boards.hourly_bar_table(spark, sink.path)
    silver_source = landing(SILVER)
    first_batch = [make_silver_row(SECOND, high_price=9.0), make_silver_row(DAY)]
    second_batch = [
        make_silver_row(2 * SECOND, high_price=5.0),
        make_silver_row(0),
        make_silver_row(MINUTE),
        *first_batch,
    ]
    for rows in (first_batch, second_batch):
        await_streams(
            boards.start_hourly_bars(silver_source.after(rows), hourly_table, run)
        )
        remove_last_commit(run.checkpoint)

    bars = collect_sorted_rows(
        hourly_table.read(), "hour_start", "high_price", "number_of_trades", "bar_count"
    )
    assert bars == [(utc_timestamp(0), 5.0, 6, 2), (utc_timestamp(DAY), 4.0, 3, 1)]
    assert spark.read.parquet(run.part("minutes").checkpoint).count() == 5


def test_anchor_prices_and_alert_numbers_persist_across_restarts(
    spark, landing, run, sink
):
    trade_source = landing(TRADES)
    first_batch = [
        make_trade(1, 10, 100.0),
        make_trade(2, 20, 102.0),
        make_trade(3, 30, 102.5),
    ]
    for rows in (
        first_batch,
        [make_trade(0, 0, 1.0), make_trade(4, 40, 101.5), make_trade(5, 50, 100.9)],
    ):
        await_streams(
            alerts.start_price_alerts(trade_source.after(rows), sink.path, run)
        )
        remove_last_commit(run.checkpoint)

    alerts_df = alerts.alert_table(spark, sink.path).read()
    assert collect_sorted_rows(
        alerts_df, "trade_id", "anchor_price", "direction", "alert_number"
    ) == [
        (2, 100.0, "up", 1),
        (5, 102.0, "down", 2),
    ]
    assert collect_sorted_rows(
        alerts.late_trades_table(spark, sink.path).read(), "trade_id"
    ) == [(0,)]


def test_saved_models_score_each_closed_bar_once(spark, landing, run, sink, tmp_path):
    training_df = spark.range(30).selectExpr(
        "'AAAUSDT' AS symbol", "0.1D AS move", "0.2D AS next_move"
    )
    SlopeModels.fit(training_df, f"{tmp_path}/models")
    silver_source = landing(SILVER)
    table = forecast_table(spark, sink.path)
    for extra_row in (
        make_silver_row(SECOND, closed=False),
        make_silver_row(symbol="NEW"),
    ):
        models = SlopeModels.load(spark, f"{tmp_path}/models")
        await_streams(
            start_forecasts(
                silver_source.after([make_silver_row(), extra_row]), models, table, run
            )
        )

    assert collect_sorted_rows(
        table.read(), "symbol", "own_model", "predicted_close"
    ) == [
        ("AAAUSDT", True, pytest.approx(6.75)),
        ("NEW", False, pytest.approx(6.75)),
    ]
