"""Silver quality checks: defaults that mask missing data, invalid bars and gaps between bars."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.conditions import all_matching_rules, is_true
from barflow.functions.numbers import (
    all_non_negative,
    all_positive,
    is_finite,
    parse_number,
)
from barflow.functions.times import is_valid_instant
from barflow.operators.series import Series
from barflow.schemas import (
    HOUR_PARTITION,
    MAX_SYMBOL_LENGTH,
    MESSAGE_FIELDS,
    ONE_MINUTE,
    PRICES,
    UNKNOWN,
    UPDATE_KEY,
    VOLUMES,
    FieldKind,
    MessageField,
)
from barflow.sources.datasets import read_table

_CLOSED_BAR_SERIES = Series(
    keys=("symbol",), position="start_us", block_size=86_400_000_000
)
_QUOTE_SERIES = Series(keys=("symbol",), position="at_us", block_size=3_600_000_000)


def find_invalid_keys(silver: DataFrame) -> DataFrame:
    """Find keys that hold a default or are too long for gold, returning one row per violation."""
    rules = {
        "missing_time": F.unix_micros("event_time") == 0,
        "missing_symbol": F.col("symbol") == UNKNOWN,
        "long_symbol": F.length("symbol") > MAX_SYMBOL_LENGTH,
    }
    return silver.select(
        *UPDATE_KEY,
        F.explode(all_matching_rules(rules)).alias("rule_name"),
        *HOUR_PARTITION,
        F.when(F.col("is_kline_closed"), 3).otherwise(1).alias("target_tables"),
    )


def profile_columns(silver: DataFrame) -> DataFrame:
    """Compute null counts, default counts and numeric ranges per partition and column.

    The ranges exclude default and non-finite values.
    """
    profiles = F.array(*[_profile_column(field) for field in MESSAGE_FIELDS])
    partition_profiles = silver.groupBy(*HOUR_PARTITION).agg(profiles.alias("profiles"))
    return partition_profiles.select(*HOUR_PARTITION, F.inline("profiles"))


def find_rule_violations(silver: DataFrame) -> DataFrame:
    """Return one row per update and violated price, volume, trade count, time or symbol rule."""
    has_valid_prices = is_true(all_positive(*PRICES))
    has_valid_volumes = is_true(all_non_negative(*VOLUMES))
    outside_range = (F.least("open_price", "close_price") < F.col("low_price")) | (
        F.greatest("open_price", "close_price") > F.col("high_price")
    )
    taker_above_total = (
        F.col("taker_buy_base_asset_volume") > F.col("base_asset_volume")
    ) | (F.col("taker_buy_quote_asset_volume") > F.col("quote_asset_volume"))
    expected_trade_count = (
        F.col("last_trade_id").cast("decimal(20,0)") - F.col("first_trade_id") + 1
    )
    duration_us = F.unix_micros("kline_close_time") - F.unix_micros("kline_start_time")
    rules = {
        "bad_price": ~has_valid_prices,
        "price_order": has_valid_prices & outside_range,
        "bad_volume": ~has_valid_volumes,
        "taker_excess": has_valid_volumes & taker_above_total,
        "trade_count": _has_trades()
        & (expected_trade_count != F.col("number_of_trades")),
        "bar_span": (F.col("kline_interval") == ONE_MINUTE)
        & (duration_us != 59_000_000),
        "early_event": F.col("event_time") < F.col("kline_start_time"),
        "symbol_mismatch": F.col("kline_symbol") != F.col("symbol"),
    }
    return silver.select(
        *UPDATE_KEY, F.explode(all_matching_rules(rules)).alias("rule_name")
    )


def find_trade_id_discontinuities(silver: DataFrame) -> DataFrame:
    """Find trade ID gaps and overlaps between consecutive closed bars of each symbol."""
    trade_id_cols = ("first_trade_id", "last_trade_id")
    bars = (
        _filter_minute_updates(silver)
        .filter(F.col("is_kline_closed") & _has_trades())
        .groupBy("symbol", F.unix_micros("kline_start_time").alias("start_us"))
        .agg(*[F.max_by(name, "event_time").alias(name) for name in trade_id_cols])
    )
    id_gap = F.col("first_trade_id") - F.col("previous_last_trade_id") - 1
    return (
        _CLOSED_BAR_SERIES.with_previous(bars, "start_us", "last_trade_id")
        .filter(id_gap != 0)
        .select(
            "symbol",
            F.timestamp_micros("start_us").alias("kline_start_time"),
            F.timestamp_micros("previous_start_us").alias("previous_start_time"),
            id_gap.alias("id_difference"),
            F.when(id_gap > 0, "skipped").otherwise("overlap").alias("break_kind"),
            (F.col("start_us") - F.col("previous_start_us") == 60_000_000).alias(
                "adjacent"
            ),
        )
    )


def find_unclosed_bars(silver: DataFrame, grace_seconds: int = 120) -> DataFrame:
    """Return the latest state of each bar that is still unclosed after the grace period."""
    updates = _filter_minute_updates(silver)
    max_event_us = updates.agg(F.unix_micros(F.max("event_time"))).scalar()
    value_cols = (*PRICES, "base_asset_volume", "number_of_trades")
    return (
        updates.filter(
            F.unix_micros("kline_start_time") + grace_seconds * 1_000_000
            <= max_event_us
        )
        .groupBy("symbol", "kline_start_time")
        .agg(
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("update_count"),
            *[F.max_by(name, "event_time").alias(name) for name in value_cols],
            F.bool_or("is_kline_closed").alias("closed"),
        )
        .filter(~F.col("closed"))
        .drop("closed")
    )


def compare_ticker_and_feed_prices(
    snapshots: DataFrame,
    silver: DataFrame,
    quote_asset: str = "USDT",
    max_age_seconds: int = 300,
) -> DataFrame:
    """As-of join each ticker price to the latest feed price within ``max_age_seconds``.

    The inputs are unioned and sorted per symbol and hour, and the last update is forward-filled
    onto each ticker row. A range join would instead match every update in the lookback window.
    """
    lookback_us = max_age_seconds * 1_000_000
    has_quote_asset = F.col("symbol").contains(quote_asset)
    tickers = snapshots.filter(has_quote_asset).select(
        "fetched_at",
        "list_position",
        "symbol",
        parse_number(F.col("price")).alias("price"),
        F.unix_micros("fetched_at").alias("at_us"),
    )
    updates = silver.filter(has_quote_asset & all_positive("close_price")).select(
        *UPDATE_KEY, "close_price", F.unix_micros("event_time").alias("at_us")
    )
    running_window = _QUOTE_SERIES.window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = _QUOTE_SERIES.over_distance(
        tickers.unionByName(updates, allowMissingColumns=True),
        lookback_us,
        latest_time=F.last("event_time", ignorenulls=True).over(running_window),
        latest_price=F.last("close_price", ignorenulls=True).over(running_window),
    )
    is_recent = F.col("at_us") - F.unix_micros("latest_time") <= lookback_us
    return (
        timeline.filter(F.isnotnull("fetched_at"))
        .select(
            "fetched_at",
            "list_position",
            "symbol",
            F.when(all_positive("price"), F.col("price")).alias("ticker_price"),
            F.when(is_recent, F.col("latest_time")).alias("feed_time"),
            F.when(is_recent, F.col("latest_price")).alias("feed_price"),
        )
        .withColumn("price_ratio", F.col("ticker_price") / F.col("feed_price"))
    )


def gold_preload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver rows with invalid keys, for review before a gold load."""
    return find_invalid_keys(read_table(spark, data_dir, "silver_klines"))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver to show where defaults and failed numeric casts mask missing data."""
    return profile_columns(read_table(spark, data_dir, "silver_klines"))


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver updates that violate a bar validation rule."""
    return find_rule_violations(read_table(spark, data_dir, "silver_klines"))


def trade_id_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or double-counted trades between closed bars."""
    return find_trade_id_discontinuities(read_table(spark, data_dir, "silver_klines"))


def unclosed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bars that the warehouse load skips because their closing update never arrived."""
    return find_unclosed_bars(read_table(spark, data_dir, "silver_klines"))


def ticker_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare USDT ticker and feed prices to find stale, mispriced or unsubscribed symbols."""
    return compare_ticker_and_feed_prices(
        read_table(spark, data_dir, "ticker_snapshots"),
        read_table(spark, data_dir, "silver_klines"),
    )


def _filter_minute_updates(silver: DataFrame) -> DataFrame:
    has_valid_times = is_valid_instant("event_time") & is_valid_instant(
        "kline_start_time"
    )
    return silver.filter(has_valid_times & (F.col("kline_interval") == ONE_MINUTE))


def _has_trades() -> Column:
    return (F.col("first_trade_id") >= 0) & (F.col("last_trade_id") >= 0)


def _profile_column(field: MessageField) -> Column:
    value = F.col(field.column)
    is_default = (
        F.unix_micros(value) if field.kind is FieldKind.TIME else value
    ) == field.default
    min_value = max_value = F.lit(None).cast("double")
    if field.kind is FieldKind.NUMBER:
        valid_value = F.when(is_finite(field.column) & ~is_default, value)
        min_value = F.min(valid_value)
        max_value = F.max(valid_value)
    return F.struct(
        F.lit(field.column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(is_default).alias("default_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )
