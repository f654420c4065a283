"""Generate a small synthetic dataset that covers every table and as many edge cases as possible.

The data spans several days with long gaps, and includes ties, duplicates, nulls, NaN, infinities,
default values in key columns, and deliberately malformed messages.
"""

import json
import math
import random
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql.types import LongType

from barflow import schemas
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    encode_payload,
    utc_timestamp,
    message,
    make_silver_row,
    make_websocket_frames,
    make_trade,
    market_local_time,
    write_parquet,
)

SAMPLE_SYMBOLS = [
    "AAAUSDT",
    "aaausdt",
    " AAAUSDT ",
    "USDTBBB",
    "CCCEUR",
    "ĐỒNG" * 4 + "USDT",
    "ﬁUSDT",
    "𝔸USDT",
    "TWENTYONELETTERS_USDT",
    "unknown",
    "",
    "17",
]
EDGE_CASE_NUMBERS = [None, 0.0, -1.0, math.nan, math.inf, -math.inf]

_VALID_MESSAGE_JSON = json.dumps(message(5 * SECOND))
MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "pong",
        "null",
        "17",
        '"k"',
        "[]",
        f"[{_VALID_MESSAGE_JSON}]",
        "{}",
        '{"result": null}',
    ],
    *[
        _VALID_MESSAGE_JSON[:-1],
        _VALID_MESSAGE_JSON[:40],
        _VALID_MESSAGE_JSON + "}",
        _VALID_MESSAGE_JSON + " x",
        _VALID_MESSAGE_JSON + _VALID_MESSAGE_JSON,
        f"{_VALID_MESSAGE_JSON},{_VALID_MESSAGE_JSON}",
    ],
    *[
        _VALID_MESSAGE_JSON + "]",
        _VALID_MESSAGE_JSON + ",",
        _VALID_MESSAGE_JSON.replace('"', "'"),
        _VALID_MESSAGE_JSON[:-2] + ",}}",
    ],
    *[
        _VALID_MESSAGE_JSON.replace('"2.0"', "NaN"),
        _VALID_MESSAGE_JSON.replace(": 10", ": 010"),
        f" \n{_VALID_MESSAGE_JSON}\t",
    ],
    *[
        _VALID_MESSAGE_JSON.replace("kline", "kl\nine"),
        _VALID_MESSAGE_JSON.replace("kline", "kl\\qine"),
    ],
    *['{"k": null}', '{"K": {}}', '{"data": {"k": {}}}'],
    *['{"note": "\\"k\\": 1"}', '{"\\u006b": 1}', '{"k": {}, "note": "}"}'],
]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "17",
    17,
    1.5,
    True,
    "true",
    [1],
    {"a": 1},
    " 1e2 ",
    "1,5",
    "NaN",
    "1d",
]

_TABLE_SCHEMAS = {
    "kline_topic": schemas.TOPIC,
    "feed_frames": schemas.FRAMES,
    "silver_klines": schemas.SILVER,
    "state_tracks": schemas.STATE_TRACKS.schema,
    "trade_tracks": schemas.struct_of(
        **{field.name: field.dataType for field in schemas.TRADE_TRACKS.schema}
        | dict.fromkeys(schemas.TRADE_COUNTERS, LongType())
    ),
    "data_tracks": schemas.DATA_TRACKS.schema,
    "trade_ticks": schemas.TRADES,
    "ticker_snapshots": schemas.TICKER_SNAPSHOTS,
    "load_runs": schemas.LOAD_RUNS,
}
# Minute offsets with feed activity: around an hour boundary, local midnight and on the next day.
_LIVE_MINUTES = [*range(-2, 4), 9, *range(838, 843), *range(1320, 1325)]


def write_dirty_market_data(output_dir: Path, seed: int = 1) -> str:
    """Generate all tables, write them to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    silver_rows = _silver(rng)
    tables = {
        "kline_topic": _topic(rng),
        "feed_frames": make_websocket_frames(
            [*_generate_messages(rng), *MALFORMED_PAYLOADS]
        ),
        "silver_klines": silver_rows,
        "trade_ticks": _generate_trades(rng),
        "ticker_snapshots": _generate_snapshots(rng),
        "load_runs": _generate_load_runs(),
        **_warehouse(rng, silver_rows),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_market_tables(output_dir, tables)


def write_market_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write ``tables`` to ``output_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def _generate_messages(rng: random.Random) -> list[dict]:
    def make_valid_message() -> dict:
        offset_ms = rng.choice(_LIVE_MINUTES) * MINUTE + rng.choice(
            [0, 0, 1, 999, 1000, 59_999]
        )
        prices = {key: str(rng.randint(1, 9)) for key in "ochl"}
        return message(
            offset_ms, rng.choice(SAMPLE_SYMBOLS), rng.random() < 0.4, **prices
        )

    messages = [make_valid_message() for _ in range(900)]
    for value in EDGE_CASE_JSON_VALUES:
        messages += [
            make_valid_message() | {key: value}
            for key in ("e", "E", "s", "k", "ct", 'é/~ "')
        ]
        for key in "tsifoclnxQBz":
            messages.append(mutated_message := make_valid_message())
            mutated_message["k"][key] = value
    for key in "eEsk":
        messages.append(
            {name: value for name, value in make_valid_message().items() if name != key}
        )
    messages += [
        make_valid_message() | {"E": value}
        for value in (0, 999, -999, -1500, 2**63, 10**30)
    ]
    return [*messages, make_valid_message() | {"k": {}}, *rng.sample(messages, 60)]


def _topic(rng: random.Random) -> list[dict]:
    invalid_utf8_payloads = [
        b"\xff\xfe",
        _VALID_MESSAGE_JSON.encode().replace(b"kline", b"kl\xe9ne"),
    ]
    records = []
    next_offsets = [0, 2**18 - 100, 2**40]
    for payload in [
        *_generate_messages(rng),
        *MALFORMED_PAYLOADS,
        *invalid_utf8_payloads,
    ]:
        event_ms = payload.get("E") if isinstance(payload, dict) else None
        offset_ms = (
            event_ms - START_MS
            if isinstance(event_ms, int) and abs(event_ms - START_MS) < DAY
            else 0
        )
        partition = rng.randrange(3)
        next_offsets[partition] += rng.choices([1, 2, 2**20], [100, 3, 1])[0]
        records.append(
            {
                "log_offset": next_offsets[partition],
                "topic_partition": partition,
                "logged_at": utc_timestamp(
                    offset_ms + rng.choice([-5, 0, 0, 1, 700, 10 * MINUTE, DAY])
                ),
                "record_key": rng.choice([None, "AAAUSDT"]),
                "payload": encode_payload(payload),
            }
        )
    return records


def _silver(rng: random.Random) -> list[dict]:
    numeric_columns = [*schemas.PRICES, *schemas.VOLUMES, "ignore_field"]
    dirty_overrides = [
        *[{name: value} for name in numeric_columns for value in EDGE_CASE_NUMBERS],
        *[
            {"kline_interval": "5m"},
            {"kline_symbol": "unknown"},
            {"number_of_trades": -4},
        ]
        * 4,
        *[
            {"kline_start_time": utc_timestamp(-START_MS)},
            {"kline_start_time": utc_timestamp(MINUTE)},
        ]
        * 6,
        *[{"first_trade_id": -1, "last_trade_id": -1}] * 4,
    ]
    rows = [make_silver_row(-START_MS, "unknown", False), make_silver_row(-START_MS)]
    rows += [
        make_silver_row(3 * HOUR, closed=False),
        make_silver_row(4 * HOUR, "TWENTYONELETTERS_USDT"),
    ]
    for symbol in SAMPLE_SYMBOLS:
        for minute in rng.sample(_LIVE_MINUTES, 13):
            for second in rng.sample([0, 1, 30, 59], rng.randint(1, 3)):
                first_trade_id = 3 * (minute + 2) + rng.choice([0, 0, 0, 1, -1])
                overrides = {
                    "first_trade_id": first_trade_id,
                    "last_trade_id": first_trade_id + 2,
                }
                overrides |= {
                    "close_price": rng.uniform(1, 4.2),
                    "base_asset_volume": second / 7,
                }
                overrides |= rng.choice(dirty_overrides) if rng.random() < 0.3 else {}
                offset_ms = minute * MINUTE + second * SECOND
                rows.append(
                    make_silver_row(offset_ms, symbol, rng.random() < 0.6, **overrides)
                )
    return rows


def _warehouse(rng: random.Random, silver_rows: list[dict]) -> dict[str, list[dict]]:
    timestamp_columns = ("event_time", "kline_start_time", "kline_close_time")
    loaded_rows = [
        row
        | {
            name: market_local_time(round(row[name].timestamp() * 1000) - START_MS)
            for name in timestamp_columns
        }
        | rng.choice([{}, {}, {}, {"close_price": None}, {"number_of_trades": 9}])
        for row in [
            *rng.sample(silver_rows, 150),
            make_silver_row(3 * HOUR + SECOND),
            make_silver_row(4 * HOUR),
        ]
    ]
    rows_by_key = {
        (row["event_time"], row["symbol"]): row
        for row in [*_generate_historical_bars(rng), *loaded_rows]
    }
    tables = {}
    for table in schemas.GOLD_TABLES:
        rows = [
            row | {"ignore_field": "0.0"}
            for row in rows_by_key.values()
            if rng.random()
            < (0.98 if row["is_kline_closed"] or not table.closed_only else 0.05)
        ]
        tables[table.name] = rows + rng.choices(rows, k=100)
    return tables


def _generate_historical_bars(rng: random.Random) -> list[dict]:
    """Generate correlated closed bars: runs across midnight and isolated bars on separate days."""
    midnight = -600 - 1440 * 9
    minutes = [midnight + step for step in (*range(-50, 40), *range(1400, 1480))]
    minutes += [midnight + 1440 * day + 7 for day in range(2, 6)]
    minutes += [midnight + 1440 * 8 + step for step in range(-10, 25)]
    factor_returns = [
        {minute: rng.gauss(0, 0.01) for minute in minutes} for _ in range(2)
    ]
    dirty_overrides = [
        {name: value}
        for name in (*schemas.PRICES, *schemas.VOLUMES)
        for value in EDGE_CASE_NUMBERS
    ]
    dirty_overrides += [
        {"kline_start_time": value}
        for value in (None, market_local_time(-START_MS), market_local_time(500))
    ]
    dirty_overrides += [
        {"number_of_trades": None},
        {"number_of_trades": -1},
        {"high_price": 0.01},
    ]
    rows = []
    for symbol_index, symbol in enumerate(
        [*SAMPLE_SYMBOLS, "FLATUSDT", "RISINGUSDT", "RAREUSDT"]
    ):
        weights = (
            (math.cos(symbol_index * 0.7), math.sin(symbol_index * 0.7))
            if symbol_index % 4
            else (0, 0)
        )
        close_price = 10.0
        for minute in rng.sample(minutes, 3) if symbol == "RAREUSDT" else minutes:
            log_return = sum(
                weight * returns[minute]
                for weight, returns in zip(weights, factor_returns)
            )
            log_return += rng.gauss(0, 0.008 if minute // 20 % 3 == 0 else 0.002)
            log_return = {"FLATUSDT": 0, "RISINGUSDT": abs(log_return)}.get(
                symbol, log_return
            )
            open_price = close_price
            close_price = round(close_price * math.exp(log_return), 2)
            row = make_silver_row(0, symbol) | {
                "event_time": market_local_time((minute + 1) * MINUTE),
                "kline_start_time": market_local_time(minute * MINUTE),
                "kline_close_time": market_local_time(minute * MINUTE + 59 * SECOND),
                "open_price": open_price,
                "close_price": close_price,
                "high_price": max(open_price, close_price)
                + rng.choice([0, 0.01, 0.03]),
                "low_price": min(open_price, close_price),
                "quote_asset_volume": round(
                    rng.lognormvariate(symbol_index / 3, 1.2), 2
                ),
                "number_of_trades": rng.randint(1, 5 + symbol_index % 5 * 20),
            }
            rows.append(
                row | (rng.choice(dirty_overrides) if rng.random() < 0.06 else {})
            )
            if rng.random() < 0.03:
                revised_at = market_local_time((minute + 1) * MINUTE + 2 * SECOND)
                rows.append(
                    row | {"event_time": revised_at, "high_price": close_price + 1}
                )
    return rows


def _generate_trades(rng: random.Random) -> list[dict]:
    rows = []
    for symbol in SAMPLE_SYMBOLS:
        for trade_id in range(400 if symbol == SAMPLE_SYMBOLS[0] else 40):
            offset_ms = rng.choice(_LIVE_MINUTES) * MINUTE + rng.choice(
                [0, 0, 1, 30_000, 59_999]
            )
            price = rng.choice(
                [4.0, 4.02, 4.04, 3.96, 3.98, 4.01] * 10 + [40.0, *EDGE_CASE_NUMBERS]
            )
            quantity = rng.choice([rng.uniform(0.1, 5)] * 60 + EDGE_CASE_NUMBERS)
            taker_buys = rng.choice([True, False, None])
            rows.append(
                make_trade(
                    trade_id,
                    offset_ms,
                    price,
                    symbol=symbol,
                    quantity=quantity,
                    taker_buys=taker_buys,
                )
            )
    return rows + rng.choices(rows, k=80)


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def make_tickers(extra_count: int) -> list[tuple]:
        symbols = [
            *SAMPLE_SYMBOLS,
            *[f"S{rng.randrange(150)}USDT" for _ in range(extra_count)],
        ]
        prices = ["1", "2.50", " 3e0 ", "0", "-1", "+.5", "7."]
        return [(symbol, rng.choice(prices)) for symbol in symbols]

    snapshots = {
        -HOUR: [*make_tickers(5), ("BADUSDT", "n/a")],
        30 * SECOND: [*make_tickers(130), ("OTHEREUR", None)],
        MINUTE: make_tickers(43),
        2 * MINUTE: [("OTHEREUR", "1")],
        3 * MINUTE: [*make_tickers(120), ("BADUSDT", None)],
        14 * MINUTE: make_tickers(110),
        14 * MINUTE + 1: [*make_tickers(3), ("BADUSDT", "Infinity")],
        14 * HOUR + 500: make_tickers(0),
    }
    return [
        {
            "fetched_at": utc_timestamp(offset_ms),
            "list_position": 2 * index,
            "symbol": symbol,
            "price": price,
        }
        for offset_ms, tickers in snapshots.items()
        for index, (symbol, price) in enumerate(tickers)
    ]


def _generate_load_runs() -> list[dict]:
    start_offsets = [
        0,
        HOUR,
        HOUR,
        HOUR + MINUTE,
        3 * HOUR,
        4 * HOUR,
        5 * HOUR,
        15 * HOUR - 1,
        15 * HOUR,
    ]
    return [
        {
            "run_id": 20 - index,
            "started_at": utc_timestamp(offset_ms),
            "attempt": 1,
            "run_kind": "manual",
        }
        for index, offset_ms in enumerate(start_offsets)
    ]
