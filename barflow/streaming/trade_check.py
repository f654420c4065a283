"""Join the trade and bar streams to find trades priced outside their bar's low-high range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.functions.numbers import all_positive
from barflow.functions.times import hour_partition_columns, span_start, to_local_time
from barflow.operators.messages import parse_messages
from barflow.operators.trades import TRADE_KEY, filter_valid_trades
from barflow.schemas import HOUR_PARTITION, ONE_MINUTE
from barflow.sources.datasets import stream_table
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import cached, new_scratch_path
from barflow.sources.tables import Table
from barflow.streaming.runs import StreamRun, await_streams

_PRICE_RANGE_COLUMNS = ("low_price", "high_price")
_FINDING_KEY = [*TRADE_KEY, *_PRICE_RANGE_COLUMNS]
_FINDING_DDL = (
    "symbol string, trade_id bigint, traded_at timestamp_ltz, price double, "
    "low_price double, high_price double, event_date date"
)


def findings_table(spark: SparkSession, path: str) -> Table:
    """Return the table of out-of-range trades at ``path``, partitioned by UTC date."""
    return Table(
        spark, path, StructType.fromDDL(_FINDING_DDL), ["event_date"], gathers=False
    )


def start_trade_check(
    ticks: DataFrame, records: DataFrame, findings: Table, run: StreamRun
) -> StreamingQuery:
    """Start appending trades priced outside their closed minute bar, once per trade and range.

    Either side can arrive first, and a bar can be revised hours later, so each side is deduplicated
    and buffered in a table next to the checkpoint. Unlike a stream-stream join, this needs no
    lateness limit and lets AQE split a skewed minute. Each batch joins only pairs with at least one
    new row. The tables are partitioned by hour, so partitions too old for revisions can be expired.
    """
    partition_columns = hour_partition_columns(to_local_time("kline_start_time", "UTC"))
    minute_start = span_start("traded_at", 60).alias("kline_start_time")
    trades = filter_valid_trades(ticks).select(
        *TRADE_KEY, "traded_at", "price", minute_start
    )
    trades = trades.withColumns(partition_columns)
    ranges = _extract_closed_bar_ranges(records).withColumns(partition_columns)
    seen_trades = Table(
        ticks.sparkSession, run.part("trades").checkpoint, trades.schema
    )
    seen_ranges = Table(
        ticks.sparkSession, run.part("ranges").checkpoint, ranges.schema
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        with (
            cached(batch.distinct()) as deduped,
            cached(
                _filter_new_rows(seen_trades, deduped.filter(F.isnotnull("price")))
            ) as new_trades,
            cached(
                _filter_new_rows(seen_ranges, deduped.filter(F.isnull("price")))
            ) as new_ranges,
        ):
            trade_partitions = count_by_partition(new_trades)
            range_partitions = count_by_partition(new_ranges)
            all_ranges = seen_ranges.read_partitions(trade_partitions).unionByName(
                new_ranges
            )
            existing_trades = seen_trades.read_partitions(range_partitions)
            out_of_range = _find_out_of_range_trades(
                new_trades, all_ranges
            ).unionByName(_find_out_of_range_trades(existing_trades, new_ranges))
            existing_findings = findings.read_partitions(
                {(day,) for day, _ in [*trade_partitions, *range_partitions]}
            )
            # Write findings first: a replayed batch skips rows already recorded as seen.
            findings.append(
                out_of_range.to(findings.schema).join(
                    existing_findings, _FINDING_KEY, "left_anti"
                )
            )
            seen_trades.append(new_trades, trade_partitions)
            seen_ranges.append(new_ranges, range_partitions)

    trades_and_ranges = trades.unionByName(ranges, allowMissingColumns=True)
    return run.part("stream").each_batch(trades_and_ranges, write_batch)


def stream_trade_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the trade stream against the bar stream and return the out-of-range trades."""
    scratch_dir = new_scratch_path(spark, "trade-check")
    findings = findings_table(spark, f"{scratch_dir}/findings")
    ticks = stream_table(spark, data_dir, "trade_ticks")
    records = stream_table(spark, data_dir, "kline_topic")
    await_streams(
        start_trade_check(
            ticks, records, findings, StreamRun(f"{scratch_dir}/checkpoint")
        )
    )
    return findings.read().drop("event_date")


def _extract_closed_bar_ranges(records: DataFrame) -> DataFrame:
    # A closed bar must contain the JSON literal true, so most open updates can skip parsing.
    candidates = records.filter(F.col("payload").cast("string").contains("true"))
    required_columns = (
        "is_kline_closed",
        "kline_interval",
        "kline_start_time",
        *_PRICE_RANGE_COLUMNS,
    )
    return (
        parse_messages(candidates, *required_columns)
        .filter(F.col("is_kline_closed") & (F.col("kline_interval") == ONE_MINUTE))
        .filter(
            all_positive(*_PRICE_RANGE_COLUMNS)
            & (F.col("low_price") <= F.col("high_price"))
        )
        .select("symbol", "kline_start_time", *_PRICE_RANGE_COLUMNS)
    )


def _filter_new_rows(table: Table, df: DataFrame) -> DataFrame:
    columns = table.schema.names
    existing = table.read_partitions(count_by_partition(df))
    return df.select(*columns).join(existing, columns, "left_anti")


def _find_out_of_range_trades(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    joined = trades.join(ranges, ["symbol", "kline_start_time", *HOUR_PARTITION])
    return joined.filter(~F.col("price").between(*map(F.col, _PRICE_RANGE_COLUMNS)))
