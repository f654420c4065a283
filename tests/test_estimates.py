"""Test that approximate quantiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from barflow.analytics.returns import approx_return_quantiles
from barflow.analytics.turnover import approx_large_trades
from barflow.quality.capacity import approx_distinct_keys, approx_ingest_lag
from tests.support.comparing import collect_sorted_rows, sql_rows


def assert_approx_quantile(estimate: float, values: list, probability: float) -> None:
    """Assert that ``estimate`` is in ``values`` with a rank error of at most 0.1% plus one."""
    values = sorted(values)
    min_rank = bisect_left(values, estimate - 1e-12) + 1
    max_rank = bisect_right(values, estimate + 1e-12)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def test_ingest_lag(spark, data_dir):
    hourly_lags = sql_rows(
        data_dir,
        "messages",
        """SELECT date_trunc('hour', logged_at) AS start,
            list(epoch_ms(logged_at) - event_ms) AS lags
        FROM messages GROUP BY start ORDER BY start""",
    )
    for row, expected in zip(
        collect_sorted_rows(approx_ingest_lag(spark, data_dir)),
        hourly_lags,
        strict=True,
    ):
        assert row[:3] == (
            expected["start"],
            len(expected["lags"]),
            max(expected["lags"]),
        )
        for estimate, probability in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_approx_quantile(estimate, expected["lags"], probability)


def test_return_quantiles(spark, data_dir):
    sql = "SELECT symbol, list(log_return) AS all FROM returns GROUP BY 1 ORDER BY 1"
    symbol_returns = sql_rows(data_dir, "returns", sql)
    for row, expected in zip(
        collect_sorted_rows(approx_return_quantiles(spark, data_dir)),
        symbol_returns,
        strict=True,
    ):
        assert row[:3] == (
            expected["symbol"],
            len(expected["all"]),
            pytest.approx(min(expected["all"])),
        )
        for estimate, probability in zip(
            row[3:], (0.01, 0.05, 0.5, 0.95, 0.99), strict=True
        ):
            assert_approx_quantile(estimate, expected["all"], probability)


def test_large_trade_metrics_are_exact_given_approx_threshold(spark, data_dir):
    trades = sql_rows(data_dir, "trades", "SELECT * FROM trades")
    result = approx_large_trades(spark, data_dir).collect()

    assert sorted(row.symbol for row in result) == sorted(
        {trade["symbol"] for trade in trades}
    )
    for row in result:
        symbol_trades = [trade for trade in trades if trade["symbol"] == row.symbol]
        values = [trade["value"] for trade in symbol_trades]
        large_trades = [
            trade for trade in symbol_trades if trade["value"] >= row.threshold_value
        ]
        assert_approx_quantile(row.threshold_value, values, 0.99)
        assert (row.trade_count, row.turnover) == (
            len(symbol_trades),
            pytest.approx(sum(values)),
        )
        assert row.large_count == len(large_trades)
        assert row.large_buy_count == sum(
            bool(trade["taker_buys"]) for trade in large_trades
        )
        assert row.large_share == pytest.approx(
            sum(trade["value"] for trade in large_trades) / sum(values)
        )


def test_distinct_keys(spark, data_dir):
    exact_counts = sql_rows(
        data_dir,
        "messages",
        """SELECT start, count(*) AS messages, count(DISTINCT symbol) AS symbols,
            count(DISTINCT (symbol, event_time)) AS update_keys
        FROM (SELECT *, date_trunc('hour', logged_at) AS start FROM messages)
        GROUP BY ROLLUP (start) ORDER BY start NULLS LAST""",
    )
    for row, expected in zip(
        collect_sorted_rows(approx_distinct_keys(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert row[:3] == (
            "hour" if expected["start"] else "total",
            expected["start"],
            expected["messages"],
        )
        assert row[3:] == pytest.approx(
            (expected["symbols"], expected["update_keys"]), rel=0.05, abs=3
        )
