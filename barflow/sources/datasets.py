"""Readers for a data directory of Parquet tables, each stored as ``<name>.parquet`` or ``<name>``.

Both the lake written by the jobs and exports of its tables use this layout.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas
from barflow.operators.spreading import is_scan_skewed, repartition_across_cores
from barflow.sources import files
from barflow.sources.endpoints import Endpoint, with_batch_limit

# Explicit schemas avoid a schema inference job. The trade_tracks schema is still inferred,
# because exports store its counters as either integers or decimals.
_SCHEMAS = {
    "feed_frames": schemas.FRAMES,
    "kline_topic": schemas.TOPIC,
    "silver_klines": schemas.SILVER,
    "state_tracks": schemas.STATE_TRACKS.schema,
    "trade_tracks": None,
    "data_tracks": schemas.DATA_TRACKS.schema,
    "trade_ticks": schemas.TRADES,
    "ticker_snapshots": schemas.TICKER_SNAPSHOTS,
    "load_runs": schemas.LOAD_RUNS,
}
# Raw JSON tables and their key columns. Parsing is far more expensive than a shuffle, so
# these are repartitioned first if their file layout would leave cores idle.
_RAW_TABLES = {
    "feed_frames": ("frame_id",),
    "kline_topic": ("topic_partition", "log_offset"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return Endpoint(f"{data_dir}/{_resolve_table_entry(spark, data_dir, name)}").read(
        spark, _SCHEMAS[name]
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw JSON table, repartitioning if needed so that parsing uses all cores."""
    df = read_table(spark, data_dir, name)
    return (
        repartition_across_cores(df, *_RAW_TABLES[name]) if is_scan_skewed(df) else df
    )


def gold_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[schemas.GoldTable], DataFrame]:
    """Return a lookup function for the three gold tables in the data directory."""
    gold_dfs = {
        table.name: read_table(spark, data_dir, table.name)
        for table in schemas.GOLD_TABLES
    }
    return lambda table: gold_dfs[table.name]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, records_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream. By default, all available data arrives in one micro-batch."""
    entry = _resolve_table_entry(spark, data_dir, name)
    # The file stream source rejects a single file path but accepts a glob that matches it.
    source = Endpoint(
        f"{data_dir}/{name}" if entry == name else f"{data_dir}/{{{entry}}}"
    )
    if records_per_batch:
        source = with_batch_limit(spark, source, records_per_batch)
    stream_df = source.read_stream(spark, _SCHEMAS[name])
    if name in _RAW_TABLES and is_scan_skewed(read_table(spark, data_dir, name)):
        return repartition_across_cores(stream_df, *_RAW_TABLES[name])
    return stream_df


def _resolve_table_entry(spark: SparkSession, data_dir: str, name: str) -> str:
    return (
        f"{name}.parquet" if files.exists(spark, f"{data_dir}/{name}.parquet") else name
    )
