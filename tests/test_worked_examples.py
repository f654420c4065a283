"""Test each report on small edge-case datasets against hand-calculated expected results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate
from operator import mul

import pytest

from barflow import catalog
from barflow.schemas import GOLD_TABLES, PRICES
from tests.support.comparing import collect_sorted_rows
from tests.support.rough_market import write_market_tables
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
    make_topic_records,
    make_trade,
    market_local_time,
)

LN2 = math.log(2)
# Minute 0 in the test data is 10:00 in the market time zone.
MIDNIGHT_OFFSET_MINUTES = 14 * 60
LONG_SYMBOL = "X" * 21


@dataclass(frozen=True)
class Example:
    """A test case: input tables, output columns to compare, and expected rows."""

    tables: Mapping[str, list[dict]]
    columns: str
    expected: list[tuple]


def at(minute: int):
    return market_local_time(minute * MINUTE)


def bar(
    minute: int, close: float = 1.0, symbol: str = "A", turnover=18.0, **overrides
) -> dict:
    """Build a warehouse row with all OHLC prices set to ``close``, then apply ``overrides``."""
    times = {
        "event_time": at(minute + 1),
        "kline_start_time": at(minute),
        "kline_close_time": None,
    }
    amounts = {"quote_asset_volume": turnover, "ignore_field": "0.0"}
    return (
        make_silver_row(0, symbol)
        | times
        | amounts
        | dict.fromkeys(PRICES, close)
        | overrides
    )


def bars(closes: Iterable[float], symbol: str = "A", every: int = 1) -> list[dict]:
    return [
        bar(every * index, float(close), symbol) for index, close in enumerate(closes)
    ]


def make_bars_from_returns(symbol: str, log2_returns: list[int]) -> list[dict]:
    """Build bars whose log returns are the given multiples of ln 2."""
    return bars(accumulate([2.0**x for x in log2_returns], mul, initial=1), symbol)


def gold(*rows: dict) -> dict[str, list[dict]]:
    return {table.name: list(rows) for table in GOLD_TABLES}


def silver(*rows: dict) -> dict[str, list[dict]]:
    return {"silver_klines": list(rows)}


def topic(*payloads) -> dict[str, list[dict]]:
    return {"kline_topic": make_topic_records(payloads)}


def make_topic_table(*records: tuple) -> dict[str, list[dict]]:
    """Build the topic table from (partition, offset, log timestamp, payload) tuples."""
    columns = ("topic_partition", "log_offset", "logged_at", "payload")
    rows = [
        (partition, offset, utc_timestamp(time), encode_payload(payload))
        for partition, offset, time, payload in records
    ]
    return {"kline_topic": [dict(zip(columns, row)) for row in rows]}


def make_snapshot_table(*entries: tuple) -> dict[str, list[dict]]:
    """Build the ticker snapshot table from (time, symbol, price) tuples."""
    rows = [
        {
            "fetched_at": utc_timestamp(time),
            "list_position": position,
            "symbol": symbol,
            "price": price,
        }
        for position, (time, symbol, price) in enumerate(entries)
    ]
    return {"ticker_snapshots": rows}


def ids(minute: int, first_id: int, last_id: int) -> dict:
    return make_silver_row(
        minute * MINUTE, first_trade_id=first_id, last_trade_id=last_id
    )


# B's returns are the sum of the uncorrelated A and C, so its correlation with each is sqrt(0.5).
CHAINED_CORRELATION_BARS = [
    *make_bars_from_returns("A", [1, -1, 1, -1] * 8),
    *make_bars_from_returns("B", [2, 0, 0, -2] * 8),
    *make_bars_from_returns("C", [1, 1, -1, -1] * 8),
    *make_bars_from_returns("D", [-1, 1, -1, 1] * 8),
    *make_bars_from_returns("SHORT", [1, -1] * 14 + [1]),
]
INVALID_STAR_SCHEMA_TABLES = {
    "state_tracks": [bar(0), bar(0), bar(3, symbol=LONG_SYMBOL)],
    "trade_tracks": [bar(0), bar(1), bar(1), bar(1), bar(0, symbol="a")],
    "data_tracks": [bar(1)],
}

ANALYTICS_EXAMPLES = {
    "minute_bars_from_trades": Example(
        {
            "trade_ticks": [
                *[
                    make_trade(2, 0, 5.0),
                    make_trade(1, 0, 3.0),
                    make_trade(1, 0, 3.0),
                    make_trade(9, 5, 0.0),
                ],
                *[
                    make_trade(3, MINUTE - 1, 4.0, taker_buys=None),
                    make_trade(4, MINUTE, 7.0),
                ],
            ]
        },
        "open_price close_price high_price number_of_trades taker_buy_quote_asset_volume",
        [(3, 4, 5, 3, 8), (7, 7, 7, 1, 7)],
    ),
    "bar_gaps": Example(
        gold(bar(0), bar(1), bar(2, 0.0), bar(3), bar(2000), bar(9, symbol="B")),
        "symbol gap_start gap_end missing_minutes",
        [("A", at(2), at(2), 1), ("A", at(4), at(1999), 1996)],
    ),
    "gap_filled_bars": Example(
        gold(
            bar(MIDNIGHT_OFFSET_MINUTES - 1, 2.0, open_price=5.0),
            bar(MIDNIGHT_OFFSET_MINUTES + 2, 7.0),
        ),
        "kline_start_time open_price number_of_trades stale_minutes",
        [
            (at(839), 5, 3, 0),
            (at(840), 2, 0, 1),
            (at(841), 2, 0, 2),
            (at(842), 7, 3, 0),
        ],
    ),
    "resample_bars": Example(
        gold(*bars([1, 2, 9, 4, 5, 6]), bar(4, 3.0, event_time=at(30))),
        "width_minutes open_price close_price high_price number_of_trades complete",
        [(5, 1, 3, 9, 15, True), (5, 6, 6, 6, 3, False)]
        + [(width, 1, 6, 9, 18, False) for width in (15, 60, 1440)],
    ),
    "star_bar_view": Example(
        INVALID_STAR_SCHEMA_TABLES,
        "symbol has_data has_trade close_price number_of_trades",
        [("A", False, True, None, 3), (LONG_SYMBOL, False, False, None, None)],
    ),
    "update_increments": Example(
        silver(
            make_silver_row(0, base_asset_volume=1.0),
            make_silver_row(SECOND, base_asset_volume=None),
            make_silver_row(2 * SECOND, base_asset_volume=4.0, number_of_trades=2),
        ),
        "event_time previous_event_time added_trades added_base_volume went_back",
        [
            (utc_timestamp(0), None, 3, 1, False),
            (utc_timestamp(2 * SECOND), utc_timestamp(0), -1, 3, True),
        ],
    ),
    "top_symbols_by_turnover": Example(
        gold(
            *[bar(0, 1.0, f"{n:03}USDT", float(n == 100)) for n in range(101)],
            bar(0, 1.0, "usdt"),
        ),
        "place symbol",
        [(1, "100USDT"), *[(n + 2, f"{n:03}USDT") for n in range(99)]],
    ),
    "turnover_rollup": Example(
        gold(
            bar(MIDNIGHT_OFFSET_MINUTES - 1, turnover=12.0),
            bar(MIDNIGHT_OFFSET_MINUTES, turnover=-1.0),
        ),
        "grain quote_asset_volume taker_buy_share mean_trade_value",
        [
            *[("day", 0, None, 0), ("day", 12, 1.25, 4), ("symbol", 12, 2.5, 2)],
            *[
                ("symbol_day", 0, None, 0),
                ("symbol_day", 12, 1.25, 4),
                ("total", 12, 2.5, 2),
            ],
        ],
    ),
    "running_vwap": Example(
        gold(
            bar(0, turnover=0.0),
            bar(1, 6.0),
            bar(2, 6.0, turnover=30.0),
            bar(MIDNIGHT_OFFSET_MINUTES, 9.0),
        ),
        "kline_start_time day_base_volume vwap close_to_vwap",
        [
            (at(0), 0, None, None),
            (at(1), 6, 3, 2),
            (at(2), 12, 4, 1.5),
            (at(MIDNIGHT_OFFSET_MINUTES), 6, 3, 3),
        ],
    ),
    "volume_spikes": Example(
        gold(
            *[
                bar(n, 1.0, symbol, 1.0 + n % 2 * 2)
                for n in range(20)
                for symbol in "ABC"
            ],
            *[
                bar(60, 1.0, "A", 11.0),
                bar(60, 1.0, "B", 10.0),
                bar(61, 1.0, "C", 99.0),
            ],
        ),
        "symbol history_bars median_volume volume_ratio",
        [("A", 20, 2, 5.5)],
    ),
    "intraday_profile": Example(
        gold(
            bar(59, turnover=1.0),
            bar(1440, turnover=5.0, high_price=2.0),
            bar(60, turnover=0.0),
        ),
        "hour_of_day bar_count day_count relative_volume median_range",
        [(10, 2, 2, 1.5, 1.5), (11, 1, 1, 0, 1)],
    ),
    "rolling_ticker": Example(
        gold(bar(0, 8.0), bar(59, 2.0), bar(60, 4.0), bar(1440, 1.0)),
        "span_hours kline_start_time bar_count span_high price_ratio",
        [
            *[(1, at(0), 1, 8, 1), (1, at(59), 2, 8, 0.25), (1, at(60), 2, 4, 2)],
            *[(1, at(1440), 1, 1, 1), (24, at(0), 1, 8, 1), (24, at(59), 2, 8, 0.25)],
            *[(24, at(60), 3, 8, 0.5), (24, at(1440), 3, 4, 0.5)],
        ],
    ),
    "hourly_top_movers": Example(
        gold(
            *[
                row
                for symbol in "ABCDEFGHIJK"
                for row in bars([1, 2], symbol, every=59)
            ],
            *[*bars([4, 1], "FALLS"), *bars([1, 9, 1], "FLAT")],
        ),
        "direction place symbol price_ratio",
        [("gainer", *ranked_symbol, 2) for ranked_symbol in enumerate("ABCDEFGHIJ", 1)]
        + [("loser", 1, "FALLS", 0.25)],
    ),
    "market_index": Example(
        gold(*bars([1, 4, 1]), *bars([3, 3], "B"), bar(9, 50.0, "B")),
        "kline_start_time symbol_count rising falling index_level",
        [(at(1), 2, 1, 0, 200), (at(2), 1, 0, 1, 50)],
    ),
    "realized_volatility": Example(
        gold(bar(59, 1.0), bar(60, 2.0, high_price=8.0)),
        "hour_start return_count realized_volatility range_volatility",
        [(at(0), 0, None, 0), (at(60), 1, LN2, LN2**0.5)],
    ),
    "return_statistics": Example(
        gold(
            *make_bars_from_returns("A", [1, -1] * 15),
            *make_bars_from_returns("FLAT", [0] * 30),
            *make_bars_from_returns("B", [1] + [0] * 28),
        ),
        "symbol deviation skew excess_kurtosis autocorrelation",
        [("A", LN2, 0, -2, -29 / 30)],
    ),
    "market_beta": Example(
        gold(
            *make_bars_from_returns("A", [1, -1] * 15),
            *make_bars_from_returns("B", [-2, 2] * 15),
            *make_bars_from_returns("C", [0] * 40),
        ),
        "symbol minute_count beta correlation",
        [("A", 30, -1, -1), ("B", 30, -4, -1), ("C", 30, 0, None)],
    ),
    "return_correlations": Example(
        gold(*CHAINED_CORRELATION_BARS),
        "symbol_a symbol_b correlation",
        [
            ("A", "B", 0.5**0.5),
            ("A", "D", -1),
            ("B", "C", 0.5**0.5),
            ("B", "D", -(0.5**0.5)),
        ],
    ),
    "correlation_groups": Example(
        gold(*CHAINED_CORRELATION_BARS),
        "symbol group_symbol link_count",
        [
            ("A", "A", 1),
            ("B", "A", 2),
            ("C", "A", 1),
            ("D", "D", 0),
            ("SHORT", "SHORT", 0),
        ],
    ),
    "moving_average_bands": Example(
        gold(
            *bars([4, 6] * 10, every=500), *bars([0.1] * 20, "B"), *bars([1] * 19, "C")
        ),
        "symbol middle_band upper_band lower_band",
        [("A", 5, 7, 3), ("B", 0.1, 0.1, 0.1)],
    ),
    "moving_average_crossovers": Example(
        gold(*bars([10] * 20 + [15, 5, 5, 20], every=700)),
        "close_price direction fast_mean slow_mean price_ratio",
        [(5, "down", 9, 9.75, 4), (20, "up", 11, 10.25, None)],
    ),
    "max_drawdown": Example(
        gold(*bars([4, 4, 2, 3, 4, 8, 4], every=1000), *bars([1, 1, 2], "B")),
        "symbol max_drawdown peak_time trough_time recovery_time",
        [("A", 0.5, at(0), at(2000), at(4000)), ("B", 0, None, None, None)],
    ),
    "ema_macd": Example(
        gold(*bars([1, 352], every=5000)),
        "ema_12 ema_26 macd macd_signal",
        [(1, 1, 0, 0), (55, 27, 28, 5.6)],
    ),
    "rsi_and_true_range": Example(
        gold(*bars([*range(1, 16), 2], every=300), *bars([5] * 15, "B")),
        "symbol rsi average_true_range",
        [("A", 50, 26 / 14), ("A", 100, 1), ("B", 50, 0)],
    ),
    "portfolio_backtest": Example(
        gold(
            *bars([1, 2]), *bars([1, 2], "B"), bar(15, 3.0), bar(30, 1.0, "B"), bar(60)
        ),
        "period_start holding_count traded_weight equity",
        [(at(0), 0, 0, 1), (at(15), 1, 1, 1.4985), (at(30), 1, 0, 1.4985)]
        + [(at(60), 0, 1, 1.4970015)],
    ),
}

QUALITY_EXAMPLES = {
    "gold_preload_check": Example(
        silver(
            make_silver_row(-START_MS, "unknown", False),
            make_silver_row(0, "Đ" * 20),
            make_silver_row(0, LONG_SYMBOL),
        ),
        "rule_name target_tables",
        [("long_symbol", 3), ("missing_symbol", 1), ("missing_time", 1)],
    ),
    "gold_primary_key_violations": Example(
        INVALID_STAR_SCHEMA_TABLES,
        "table_name copies",
        [("state_tracks", 2), ("trade_tracks", 3)],
    ),
    "gold_foreign_key_orphans": Example(
        INVALID_STAR_SCHEMA_TABLES,
        "table_name orphan_rows in_other_child",
        [
            ("data_tracks", 1, True),
            ("trade_tracks", 1, False),
            ("trade_tracks", 3, True),
        ],
    ),
    "gold_constraint_summary": Example(
        INVALID_STAR_SCHEMA_TABLES | {"data_tracks": []},
        "row_count rule_name breaking_rows",
        [
            *[(3, "not_null", 0), (3, "primary_key", 1), (3, "symbol_length", 1)],
            *[(5, "foreign_key", 4), (5, "not_null", 0), (5, "primary_key", 2)],
            (5, "symbol_length", 0),
        ],
    ),
    "silver_gold_reconciliation": Example(
        INVALID_STAR_SCHEMA_TABLES
        | silver(make_silver_row(MINUTE, "A"), make_silver_row(2 * MINUTE, "A")),
        "table_name expected_keys missing_keys extra_keys different_keys surplus_rows",
        [
            ("data_tracks", 2, 1, 0, 1, 0),
            ("state_tracks", 2, 1, 1, 0, 1),
            ("trade_tracks", 2, 0, 1, 0, 2),
        ],
    ),
    "silver_column_profile": Example(
        silver(
            *[
                make_silver_row(n, close_price=x)
                for n, x in enumerate([None, 0.0, math.inf, -7.0])
            ]
        ),
        "null_count default_count min_value",
        [
            *[(0, 0, min_value) for min_value in (1, 2, 4, 5, 6, 15, 18, *[None] * 11)],
            (0, 4, None),
            (1, 1, -7),
        ],
    ),
    "bar_rule_violations": Example(
        silver(
            make_silver_row(
                0, "EDGE", open_price=1.0, close_price=4.0, base_asset_volume=5.0
            ),
            make_silver_row(
                0, "A", low_price=0.0, close_price=9.0, base_asset_volume=-1.0
            ),
            make_silver_row(
                0, "B", close_price=4.5, base_asset_volume=4.0, number_of_trades=2
            ),
            make_silver_row(
                0, "C", kline_start_time=utc_timestamp(SECOND), kline_symbol="c"
            ),
        ),
        "symbol rule_name",
        [
            *[("A", "bad_price"), ("A", "bad_volume")],
            *[("B", "price_order"), ("B", "taker_excess"), ("B", "trade_count")],
            *[("C", "bar_span"), ("C", "early_event"), ("C", "symbol_mismatch")],
        ],
    ),
    "trade_id_breaks": Example(
        silver(
            ids(0, 0, 4), ids(1, -1, -1), ids(2, 5, 6), ids(3, 9, 10), ids(3000, 10, 12)
        ),
        "id_difference break_kind adjacent",
        [(-1, "overlap", False), (2, "skipped", True)],
    ),
    "unclosed_bars": Example(
        silver(
            *[
                make_silver_row(0, "A", False),
                make_silver_row(SECOND, "A", False, close_price=None),
            ],
            *[make_silver_row(0, "B"), make_silver_row(SECOND, "B", False)],
            *[make_silver_row(MINUTE, "A", False), make_silver_row(2 * MINUTE, "C")],
        ),
        "symbol last_event_time update_count close_price",
        [("A", utc_timestamp(SECOND), 2, None)],
    ),
    "ticker_price_check": Example(
        make_snapshot_table(
            *[
                (time, "AAAUSDT", " 6e0 ")
                for time in (-1, 0, 5 * MINUTE, 5 * MINUTE + 1)
            ]
        )
        | silver(make_silver_row(0), make_silver_row(SECOND, close_price=0.0)),
        "list_position price_ratio",
        [(0, None), (1, 2), (2, 2), (3, None)],
    ),
    "subscription_coverage": Example(
        make_snapshot_table(
            (0, "AUSDT", "1"),
            (1, "BUSDT", "?"),
            (3 * MINUTE, "BUSDT", "1"),
            (DAY, "AUSDT", "1"),
        )
        | silver(
            *[make_silver_row(n * MINUTE, "aUSDT", n != 2) for n in (-1, 0, 2, 3)]
        ),
        "stream_symbol expected_minutes seen_minutes closed_minutes",
        [("ausdt", 0, 0, 0), ("ausdt", 3, 2, 1), ("busdt", 1437, 0, 0)],
    ),
    "feed_schema_drift": Example(
        {
            "feed_frames": make_websocket_frames(
                [{"k": {"x": True, "z": {"a": 1}}}, {"k": None}, {"E": 1}]
            )
        },
        "scope field_name json_type expected",
        [
            *[("k", "x", "boolean", True), ("k", "z", "object", False)],
            *[("top", "k", "null", False), ("top", "k", "object", True)],
        ],
    ),
    "topic_offset_gaps": Example(
        make_topic_table(
            (0, 5, 0, None), (0, 6, 0, None), (0, 10**6, 0, None), (1, 7, 0, None)
        ),
        "topic_partition first_missing last_missing missing_records",
        [(0, 7, 999_999, 999_993)],
    ),
    "topic_throughput": Example(
        make_topic_table(
            (2, 0, 0, "é"),
            (1, 0, 999, None),
            (3, 0, SECOND, "a"),
            (2, 1, 10 * MINUTE, None),
        ),
        "span_start record_count payload_bytes busiest_partition peak_per_second",
        [(utc_timestamp(0), 3, 3, 1, 2), (utc_timestamp(10 * MINUTE), 1, 0, 2, 1)],
    ),
    "topic_lateness_profile": Example(
        topic(
            *[message(-delay) for delay in (0, 0, SECOND, SECOND + 1, HOUR, HOUR + 1)]
        ),
        "max_delay_ms band message_count",
        [
            *[(0, "in_order", 2), (SECOND, "second", 1), (SECOND + 1, "minute", 1)],
            *[(HOUR, "hour", 1), (HOUR + 1, "longer", 1)],
        ],
    ),
    "topic_duplicate_report": Example(
        topic(message(0), message(999), message(SECOND), message(0), "?"),
        "message_count key_count redelivered displaced longest_repeat_ms",
        [(4, 2, 1, 1, 3000)],
    ),
    "lost_closed_bars": Example(
        topic(
            *[
                message(900, c="1"),
                message(5, closed=True, c="2"),
                message(7, closed=True),
            ],
            *[message(SECOND, closed=True), message(SECOND)],
        ),
        "event_time kept_close_price lost_close_price closed_messages",
        [(utc_timestamp(0), 1, 2, 2)],
    ),
    "missed_hour_tail": Example(
        make_topic_table(
            (0, 0, 50 * MINUTE - 1, message(0)),
            (0, 1, 50 * MINUTE, message(SECOND)),
            (0, 2, DAY, message(SECOND, closed=True)),
        ),
        "hour_start key_count missed_keys missed_closed_keys complete_at",
        [(utc_timestamp(0), 2, 1, 1, utc_timestamp(HOUR))],
    ),
    "approx_busiest_symbols": Example(
        topic(*[message(0, symbol) for symbol in "A" * 197 + "BBC"]),
        "symbol estimated_messages total_messages",
        [("A", 197, 200), ("B", 2, 200)],
    ),
}
EXAMPLES = ANALYTICS_EXAMPLES | QUALITY_EXAMPLES


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a result future per example. Small queries mostly wait, so run them concurrently."""
    queries = catalog.queries()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        data_dir = write_market_tables(base_dir / name, EXAMPLES[name].tables)
        return collect_sorted_rows(
            queries[name](spark, data_dir), *EXAMPLES[name].columns.split()
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_example, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(outcomes, name):
    def count_rounded_rows(rows: list[tuple]) -> Counter:
        rounded_rows = (
            [round(x, 9) if isinstance(x, float) else x for x in row] for row in rows
        )
        return Counter(map(tuple, rounded_rows))

    assert count_rounded_rows(outcomes[name].result()) == count_rounded_rows(
        EXAMPLES[name].expected
    )
