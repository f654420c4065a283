"""Transformations between silver rows and the warehouse star schema."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from barflow.functions.conditions import first_matching_rule
from barflow.functions.times import MARKET_ZONE, to_local_time
from barflow.schemas import (
    GOLD_TABLES,
    HOUR_PARTITION,
    MAX_SYMBOL_LENGTH,
    PRICES,
    TRADE_COUNTERS,
    UPDATE_KEY,
    VOLUMES,
    GoldTable,
)

BAR_COLUMNS = (
    "kline_start_time",
    "kline_close_time",
    *PRICES,
    *TRADE_COUNTERS,
    *VOLUMES,
)
STAR_COLUMNS = (*UPDATE_KEY, "is_kline_closed", *BAR_COLUMNS)

# Returns the DataFrame for a gold table, regardless of its source.
GoldTableReader = Callable[[GoldTable], DataFrame]


def reject_reason() -> Column:
    """Return the first warehouse constraint that a silver row violates, or null."""
    return first_matching_rule(
        {
            "null_key": F.isnull("event_time") | F.isnull("symbol"),
            "null_state": F.isnull("is_kline_closed"),
            "long_symbol": F.length("symbol") > MAX_SYMBOL_LENGTH,
        }
    )


def routing_filter(table: GoldTable) -> Column:
    """Return the predicate that routes silver rows to ``table``, without checking constraints."""
    return F.col("is_kline_closed") if table.closed_only else F.lit(True)


def rejected_rows(silver_df: DataFrame) -> DataFrame:
    """Return the silver rows that violate a warehouse constraint, with a ``reason`` column."""
    return silver_df.withColumn("reason", reject_reason()).filter(F.isnotnull("reason"))


def build_gold_rows(
    silver_df: DataFrame, table: GoldTable, zone: str = MARKET_ZONE
) -> DataFrame:
    """Cast the valid silver rows for ``table`` to its schema, keeping the hour partition columns."""
    columns = [
        (
            to_local_time(field.name, zone).alias(field.name)
            if isinstance(field.dataType, TimestampNTZType)
            else F.col(field.name).cast(field.dataType)
        )
        for field in table.schema
    ]
    valid_df = silver_df.filter(routing_filter(table) & reject_reason().isNull())
    return valid_df.select(*columns, *HOUR_PARTITION)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, adding ``table_name`` and null-filling missing columns."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def union_gold_tables(read_table: GoldTableReader) -> DataFrame:
    """Combine the three gold tables with ``union_tables``."""
    return union_tables({table.name: read_table(table) for table in GOLD_TABLES})


def summarise_by_symbol(union_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last event time per table and symbol."""
    return union_df.groupBy("table_name", "symbol").agg(
        F.count("*").alias("row_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def join_star(
    state_df: DataFrame, trade_df: DataFrame, data_df: DataFrame
) -> DataFrame:
    """Denormalise the star schema into one row per closed update in the state table.

    ``has_data`` and ``has_trade`` flag which joins matched. Inputs are deduplicated first to
    prevent fan-out, reusing the shuffle that the joins already require.
    """
    join_keys = list(UPDATE_KEY)
    return (
        state_df.filter("is_kline_closed")
        .select(*join_keys, "is_kline_closed")
        .dropDuplicates(join_keys)
        .join(
            data_df.dropDuplicates(join_keys).withColumn("has_data", F.lit(True)),
            join_keys,
            "left",
        )
        .join(
            trade_df.dropDuplicates(join_keys).withColumn("has_trade", F.lit(True)),
            join_keys,
            "left",
        )
        .select(*join_keys, "is_kline_closed", "has_data", "has_trade", *BAR_COLUMNS)
        .fillna(False, ["has_data", "has_trade"])
    )
