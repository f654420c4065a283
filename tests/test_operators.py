"""Tests that operators that split skewed keys match their naive equivalents."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.analytics.correlations import return_correlations, find_correlated_pairs
from barflow.analytics.indicators import macd
from barflow.operators.bars import read_bars
from barflow.operators.components import find_connected_components
from barflow.operators.lookups import join_on_symbol
from barflow.operators.series import Series
from barflow.statements import get_query_sql
from barflow.streaming.alerts import stream_price_alerts
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.shuffles import get_shuffles

SMALL_BLOCK_SERIES = Series(keys=("key",), position="at", block_size=5)


@pytest.fixture(scope="module")
def points(spark):
    """Create three synthetic series: dense, sparse (most blocks are empty) and single-row."""
    rng = random.Random(5)
    sizes = {"dense": 110, "sparse": 12, "single": 1}
    rows = [
        (key, position, rng.uniform(-5, 5))
        for key, size in sizes.items()
        for position in rng.sample(range(-60, 60), size)
    ]
    return spark.createDataFrame(
        rows, "key string, at bigint, value double"
    ).checkpoint()


def full_series_window():
    return Window.partitionBy("key").orderBy("at")


def assert_matches_plain_window(actual_df, input_df, col_name, expected_expr):
    expected_df = input_df.withColumn(col_name, expected_expr)
    assert_same_rows(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("reach", [1, 5, 12])
def test_trailing_range_window(points, reach):
    def rolling_sum(window):
        return F.sum("value").over(window.rangeBetween(-reach, 0))

    actual_df = SMALL_BLOCK_SERIES.over_distance(
        points, reach, total=rolling_sum(SMALL_BLOCK_SERIES.window)
    )
    assert_matches_plain_window(
        actual_df, points, "total", rolling_sum(full_series_window())
    )


@pytest.mark.parametrize("count", [1, 7])
def test_trailing_row_window(points, count):
    def rolling_sum(window):
        return F.sum("value").over(window.rowsBetween(-count, 0))

    actual_df = SMALL_BLOCK_SERIES.over_rows(
        points, count, total=rolling_sum(SMALL_BLOCK_SERIES.window)
    )
    assert_matches_plain_window(
        actual_df, points, "total", rolling_sum(full_series_window())
    )


def test_centred_row_window(points):
    def rolling_sum(window):
        return F.sum("value").over(window.rowsBetween(-7, 7))

    actual_df = SMALL_BLOCK_SERIES.around_rows(
        points, 7, total=rolling_sum(SMALL_BLOCK_SERIES.window)
    )
    assert_matches_plain_window(
        actual_df, points, "total", rolling_sum(full_series_window())
    )


def test_centred_row_window_shuffles_unreferenced_columns_only_once(points):
    def rolling_sum(window):
        return F.sum("value").over(window.rowsBetween(-7, 7))

    input_df = points.withColumn("note", F.concat("key", "at")).checkpoint()
    actual_df = SMALL_BLOCK_SERIES.around_rows(
        input_df, 7, reads=["value"], total=rolling_sum(SMALL_BLOCK_SERIES.window)
    )

    assert_matches_plain_window(
        actual_df, input_df, "total", rolling_sum(full_series_window())
    )
    assert sum("note" in shuffle.schema for shuffle in get_shuffles(actual_df)) == 1


def test_lag_and_lead_span_empty_blocks(points):
    lag_expr = F.lag("value").over(full_series_window())
    lead_expr = F.lead("value").over(full_series_window())
    actual_df = SMALL_BLOCK_SERIES.with_next(
        SMALL_BLOCK_SERIES.with_previous(points, "value"), "value"
    )

    assert_matches_plain_window(actual_df, points, "previous_value", lag_expr)
    assert_matches_plain_window(actual_df, points, "next_value", lead_expr)


@pytest.mark.parametrize(("combine", "inclusive"), [(F.max, True), (F.sum, False)])
def test_running_aggregates(points, combine, inclusive):
    window = full_series_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    actual_df = SMALL_BLOCK_SERIES.with_running(
        points, combine, {"so_far": "value"}, inclusive
    )

    assert_matches_plain_window(
        actual_df, points, "so_far", combine("value").over(window)
    )


def test_decayed_sums_match_recurrence(points):
    expected, sum_by_key = [], {}
    for key, _, value in collect_sorted_rows(points):
        sum_by_key[key] = 0.9 * sum_by_key.get(key, 0.0) + value
        expected.append(sum_by_key[key])

    actual_rows = collect_sorted_rows(
        SMALL_BLOCK_SERIES.with_decayed_sums(points, {"value": 0.9}), *points.columns
    )

    np.testing.assert_allclose(
        [value for _, _, value in actual_rows], expected, atol=1e-12
    )


@pytest.mark.parametrize("decay", [0.0, 1e-40, 0.5])
def test_fast_decay_limits_block_size_to_avoid_overflow(spark, decay):
    ones_df = spark.range(3000).selectExpr("'a' AS key", "id AS at", "1D AS value")

    decayed_df = Series(("key",), "at", block_size=10_000).with_decayed_sums(
        ones_df, {"value": decay}
    )

    values = [value for _, value in collect_sorted_rows(decayed_df, "at", "value")]
    np.testing.assert_allclose(values, (1 - decay ** np.arange(1, 3001)) / (1 - decay))


def test_macd_supports_short_periods(spark):
    closes = pd.Series(np.random.default_rng(0).uniform(1, 2, 2000))
    bars_df = spark.createDataFrame(
        closes.rename("close_price").rename_axis("minute").reset_index()
    )

    actual_rows = collect_sorted_rows(
        macd(bars_df.withColumn("symbol", F.lit("A")), 8, 21, 5)
    )

    macd_line = (
        closes.ewm(span=8, adjust=False).mean()
        - closes.ewm(span=21, adjust=False).mean()
    )
    signal_line = macd_line.ewm(span=5, adjust=False).mean()
    np.testing.assert_allclose(
        [row[-1] for row in actual_rows], signal_line, atol=1e-10
    )


def test_salted_and_broadcast_lookups_match_plain_join(spark):
    symbol = F.least(F.col("id"), F.lit(3)).cast("string").alias("symbol")
    skewed_df = spark.range(300).select("id", symbol)
    lookup_df = spark.range(1, 4).select(symbol, (F.col("id") * 10).alias("found"))

    broadcast_df = join_on_symbol(skewed_df, lookup_df, "id", "left")
    salted_df = join_on_symbol(skewed_df, lookup_df, "id", "left", broadcast_bytes=10)

    assert (
        collect_sorted_rows(salted_df)
        == collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(skewed_df.join(lookup_df, "symbol", "left"))
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 130)],
        (200, 200),
    ]

    components_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )

    expected_star = [(node, 100) for node in [*range(101, 130), 150]]
    assert (
        collect_sorted_rows(components_df)
        == [(node, 0) for node in range(1, 40)] + expected_star
    )


def test_correlations_are_independent_of_tile_and_batch_size(
    spark, set_conf, rough_dir
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    correlations_df = find_correlated_pairs(read_bars(spark, rough_dir), tile_symbols=2)

    assert_same_rows(
        correlations_df.toArrow(),
        run_sql(rough_dir, get_query_sql(return_correlations)),
    )


def test_price_alerts_are_independent_of_arrow_batch_size(spark, set_conf, rough_dir):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    alerts_df = stream_price_alerts(spark, rough_dir)

    assert_same_rows(
        alerts_df.toArrow(), run_sql(rough_dir, get_query_sql(stream_price_alerts))
    )
