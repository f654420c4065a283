"""Tests for the CLI and its settings. All addresses and credentials are dummy values."""

import json
import os
import signal
import time
from pathlib import Path
from threading import Event, Thread

import pytest

from barflow import catalog
from barflow.cli import main
from barflow.deployment import LIVE_VIEWS, Deployment, Stopped
from barflow.schemas import GOLD_TABLES, SILVER, TICKER_SNAPSHOTS, TOPIC, TRADES
from barflow.settings import Settings, SettingsError
from barflow.sources.endpoints import Endpoint
from barflow.sources.tables import silver_table
from tests.support.comparing import list_data_files, collect_sorted_rows
from tests.support.rows import (
    HOUR,
    MINUTE,
    SECOND,
    write_stream_file,
    create_dataframe,
    utc_timestamp,
    message,
    make_silver_row,
    make_topic_records,
    make_trade,
)

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"
KLINE_UPDATES = [
    message(100),
    message(900, closed=True),
    message(HOUR, closed=True) | {"ct": "PERP"},
]


@pytest.fixture
def lake(tmp_path) -> Path:
    return tmp_path / "lake"


@pytest.fixture
def barflow(spark, lake, tmp_path):
    """Return a CLI runner that uses text endpoints for feed frames and subscription requests."""
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        lake = "{lake}"
        interval = "1 second"
        retry_delay_seconds = 0
        extra_fields.ct = "contract_type"
        endpoints.feed_frames = {{ path = "{tmp_path}/frames", format = "text" }}
        endpoints.subscription_requests = {{ path = "{tmp_path}/requests", format = "text" }}
        """)
    return lambda *args: main(["--settings", str(settings_path), *map(str, args)])


@pytest.fixture
def read(spark, lake):
    return lambda name: spark.read.parquet(str(lake / name), mergeSchema=True)


def write_landing_frames(tmp_path: Path, file_name: str, *frames: dict) -> None:
    (tmp_path / "frames").mkdir(exist_ok=True)
    (tmp_path / "frames" / file_name).write_text(
        "\n".join(["pong", *map(json.dumps, frames)])
    )


def test_pipeline_stages_and_repair_commands_end_to_end(barflow, lake, read, tmp_path):
    for index, frames in enumerate(
        [KLINE_UPDATES[:1], [*KLINE_UPDATES[1:], message(MINUTE)]]
    ):
        write_landing_frames(tmp_path, f"{index}.jsonl", *frames)
        assert barflow("bronze", "--once") == barflow("silver", "--once") == 0
    assert barflow("gold-hour", "--run-time", "2025-03-04T12:00:05", "--hours", 2) == 0
    assert [read(table.name).count() for table in GOLD_TABLES] == [1, 3, 1]
    assert read("silver_klines").filter("contract_type = 'PERP'").count() == 1
    assert read("unreadable_frames").count() == 2

    for command in (
        "compact",
        "replay",
        "repair",
        "backfill",
        "merge-gold",
        "republish",
    ):
        assert barflow(command) == 0
    assert len(list_data_files(lake / "silver_klines")) == 2
    assert [read(table.name).count() for table in GOLD_TABLES] == [2, 3, 2]
    assert read("republished_bars").count() == 2

    assert (
        barflow("recluster", lake / "clustered")
        == barflow("screen", lake / "screened")
        == 0
    )
    assert (read("clustered/trade_tracks").count(), read("screened").count()) == (3, 4)
    for name in ("silver_gold_reconciliation", "stream_hourly_bars"):
        assert barflow("query", name, "--output", lake / name) == 0
    assert (
        collect_sorted_rows(read("silver_gold_reconciliation"), "in_sync")
        == [(True,)] * 6
    )
    assert read("stream_hourly_bars").count() == 2


def test_chain_waits_for_frames_and_runs_until_sigterm(spark, barflow, lake, tmp_path):
    def write_frames_then_terminate():
        time.sleep(1)
        write_landing_frames(tmp_path, "0.jsonl", *KLINE_UPDATES)
        deadline = time.monotonic() + 120
        while not (lake / "data_tracks/event_date=2025-03-04").exists():
            if time.monotonic() > deadline:
                break
            time.sleep(0.2)
        os.kill(os.getpid(), signal.SIGTERM)

    (producer_thread := Thread(target=write_frames_then_terminate)).start()
    assert barflow("chain") == 0
    producer_thread.join()

    assert spark.streams.active == [] and list_data_files(lake / "data_tracks")
    assert barflow("chain", "--once") == 0
    assert spark.read.parquet(str(lake / "trade_tracks")).count() == 2
    silver_df = spark.read.parquet(str(lake / "silver_klines"))
    assert collect_sorted_rows(silver_df, "contract_type") == [("PERP",), (None,)]


@pytest.mark.parametrize(
    "unsuited",
    [{"table_format": "delta"}, {"endpoints": {"warehouse": Endpoint(format="jdbc")}}],
)
def test_chain_rejects_unsupported_settings(spark, lake, unsuited):
    with pytest.raises(SettingsError):
        Deployment(spark, Settings(str(lake), **unsuited)).chain(once=True)


@pytest.mark.parametrize(
    ("job", "choice", "output", "rows"),
    [
        ("silver", {"keep": "closed"}, "silver_klines", 8),
        ("silver", {"keep": "first_on_time"}, "silver_klines", 12),
        ("live", {"view": "feed_sessions"}, "feed_sessions", 8),
        ("live", {"view": "minute_bars"}, "minute_bars", 8),
        ("live", {"view": "sliding_turnover"}, "sliding_turnover", 40),
        ("live", {"view": "price_alerts"}, "price_alerts/alerts", 11),
    ],
)
def test_batch_size_limit_does_not_drop_records_as_late(
    spark, lake, read, job, choice, output, rows
):
    for file_index in range(4):
        offsets_ms = [
            5 * file_index * MINUTE,
            HOUR + 5 * file_index * MINUTE,
            2 * HOUR + file_index * SECOND,
        ]
        ticks = [
            make_trade(offset_ms, offset_ms, 2.0 ** (4 * step + file_index))
            for step, offset_ms in enumerate(offsets_ms)
        ]
        write_stream_file(
            lake / "kline_topic",
            make_topic_records(map(message, offsets_ms), 3 * file_index),
            TOPIC,
        )
        write_stream_file(lake / "trade_ticks", ticks, TRADES)

    getattr(Deployment(spark, Settings(str(lake), records_per_batch=3)), job)(
        once=True, **choice
    )

    assert read(output).count() == rows


@pytest.mark.parametrize("view", LIVE_VIEWS)
def test_each_live_view_writes_its_table(spark, barflow, lake, view):
    write_stream_file(lake / "kline_topic", make_topic_records(KLINE_UPDATES), TOPIC)
    write_stream_file(
        lake / "trade_ticks", [make_trade(1, 0, 40.0), make_trade(2, HOUR, 2.0)], TRADES
    )
    silver_table(spark, f"{lake}/silver_klines").append(
        create_dataframe(spark, [make_silver_row()], SILVER)
    )

    assert barflow("live", view, "--once") == 0

    assert spark.read.parquet(*map(str, list_data_files(lake / view))).count() > 0


def test_streams_populate_silver_gold_and_forecasts(barflow, lake, read):
    write_stream_file(lake / "kline_topic", make_topic_records(KLINE_UPDATES), TOPIC)

    assert (
        barflow("silver", "--once", "--keep", "closed")
        == barflow("gold-stream", "--once")
        == 0
    )
    assert barflow("fit-forecasts", lake / "models") == 0
    assert barflow("forecast", lake / "models", "--once") == 0

    assert collect_sorted_rows(read("forecasts"), "event_time", "predicted_close") == [
        (utc_timestamp(0), 3.0)
    ]


def test_subscribe_writes_requests_and_reports_invalid_snapshots(
    barflow, lake, read, tmp_path
):
    tickers = [
        (0, "AUSDT", "1"),
        (0, "USDTB", "2e0"),
        (0, "CEUR", "?"),
        (1, "AUSDT", "?"),
    ]
    rows = [
        {
            "fetched_at": utc_timestamp(offset_ms),
            "list_position": position,
            "symbol": symbol,
            "price": price,
        }
        for position, (offset_ms, symbol, price) in enumerate(tickers)
    ]
    write_stream_file(lake / "ticker_snapshots", rows, TICKER_SNAPSHOTS)

    assert barflow("subscribe") == 0

    request = json.loads(
        "".join(path.read_text() for path in tmp_path.glob("requests/*.txt"))
    )
    assert request == {
        "method": "SUBSCRIBE",
        "params": ["usdtb@kline_1m", "ausdt@kline_1m"],
        "id": 1,
    }
    assert collect_sorted_rows(read("skipped_snapshots"), "reason") == [
        ("unreadable_price",)
    ]


def test_load_exits_with_error_after_failed_retry(spark, barflow, lake):
    silver_table(spark, f"{lake}/silver_klines").append(
        create_dataframe(spark, [make_silver_row()], SILVER)
    )
    (lake / "trade_tracks").write_text("a file where the table's folder should be")

    assert barflow("gold-hour", "--run-time", "2025-03-04T04:00:00Z") == 1


def test_load_fails_when_silver_table_is_missing(barflow, capsys):
    with pytest.raises(SystemExit):
        barflow("gold-hour")
    assert "no silver table" in capsys.readouterr().err


def test_query_rejects_non_parquet_table_format(spark, lake):
    with pytest.raises(SettingsError, match="Parquet"):
        Deployment(spark, Settings(str(lake), table_format="delta")).query("bar_gaps")


def test_rebuild_silver_includes_extra_fields(barflow, lake, read):
    write_stream_file(
        lake / "kline_topic", make_topic_records([*KLINE_UPDATES, None, None]), TOPIC
    )

    assert barflow("rebuild-silver") == barflow("rebuild-silver") == 0

    silver_rows = collect_sorted_rows(
        read("silver_klines"), "message_count", "contract_type"
    )
    assert silver_rows == [(1, "PERP"), (2, None)]
    assert collect_sorted_rows(read("non_messages_at_rebuild"), "log_offset") == [
        (3,),
        (4,),
    ]


def test_maintenance_commands_write_their_tables(barflow, lake, read):
    payloads = [message(), message(SECOND, closed=True), {"data": message(HOUR)}]
    write_stream_file(lake / "kline_topic", make_topic_records(payloads), TOPIC)
    write_stream_file(
        lake / "trade_ticks", [make_trade(1, 0, 4.0), make_trade(2, 1, None)], TRADES
    )

    assert (
        barflow("archive", "--once")
        == barflow("rebuild-silver")
        == barflow("mend")
        == 0
    )
    assert (
        barflow("retain", "--run-time", "2025-03-04T23:00")
        == barflow("clean-trades")
        == 0
    )

    tables = "topic_archive silver_klines silver_archive clean_trades quarantined_trades".split()
    assert [read(name).count() for name in tables] == [3, 2, 1, 1, 1]


def test_stop_event_interrupts_wait_for_source(spark, lake):
    (stop_event := Event()).set()
    with pytest.raises(Stopped, match="kline_topic"):
        Deployment(spark, Settings(str(lake)), stop_event).silver()


def test_example_settings_read_secrets_from_environment(spark, monkeypatch):
    for name in ("KAFKA_SERVERS", "WAREHOUSE_URL", "WAREHOUSE_USER"):
        monkeypatch.setenv(name, "made-up")
    with pytest.raises(SettingsError, match="WAREHOUSE_SECRET"):
        Settings.load(EXAMPLE_SETTINGS_PATH)

    monkeypatch.setenv("WAREHOUSE_SECRET", "made-up-secret")
    settings = Settings.load(EXAMPLE_SETTINGS_PATH)

    options = settings.endpoint("warehouse").table("state_tracks").options
    assert (options["password"], options["dbtable"]) == (
        "made-up-secret",
        "state_tracks",
    )
    assert "made-up-secret" not in repr(settings)
    with pytest.raises(SettingsError, match="connector"):
        Deployment(spark, settings).merge_gold()


def test_missing_lake_path_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["compact"])
    assert "lake" in capsys.readouterr().err.splitlines()[-1]


def test_every_query_is_listed_with_description(capsys):
    assert main(["queries"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog.queries())


def test_every_query_is_documented():
    query_docs = EXAMPLE_SETTINGS_PATH.with_name("QUERIES.md").read_text()
    assert [name for name in catalog.queries() if f"`{name}`" not in query_docs] == []
