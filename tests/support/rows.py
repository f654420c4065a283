"""Row builders for tests. All symbols, prices and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.functions.times import MARKET_ZONE

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# 2025-03-04 03:00:00 UTC, which is 10:00 in the market time zone.
START_MS = 1_741_057_200_000
SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

Payload = dict | str | bytes | None


def utc_timestamp(offset_ms: int = 0) -> datetime:
    """Return the UTC timestamp ``offset_ms`` after ``START_MS``."""
    return EPOCH + timedelta(milliseconds=START_MS + offset_ms)


def market_local_time(offset_ms: int = 0) -> datetime:
    """Return the naive datetime in the market time zone ``offset_ms`` after ``START_MS``."""
    return (
        utc_timestamp(offset_ms).astimezone(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None)
    )


def message(
    offset_ms: int = 0, symbol: str = "AAAUSDT", closed: bool = False, **bar
) -> dict:
    """Build a valid feed message; ``bar`` overrides the nested kline fields."""
    start_ms = START_MS + offset_ms - offset_ms % MINUTE
    fields = {
        "t": start_ms,
        "T": start_ms + MINUTE - 1,
        "s": symbol,
        "i": "1m",
        "f": 10,
        "L": 12,
    }
    fields |= {
        "o": "2.0",
        "c": "3.0",
        "h": "4.0",
        "l": "1.0",
        "v": "6.0",
        "n": 3,
        "x": closed,
    }
    fields |= {"q": "18.0", "V": "5.0", "Q": "15.0", "B": "0"}
    return {"e": "kline", "E": START_MS + offset_ms, "s": symbol, "k": fields | bar}


def make_topic_records(
    payloads: Iterable[Payload], first_offset: int = 0
) -> list[dict]:
    """Build records for a single topic partition, logged one second apart."""
    return [
        {
            "log_offset": offset,
            "topic_partition": 0,
            "logged_at": utc_timestamp(offset * SECOND),
            "payload": encode_payload(payload),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_websocket_frames(
    payloads: Iterable[dict | str | None], first_id: int = 0
) -> list[dict]:
    """Build WebSocket frame rows, received one second apart."""
    return [
        {
            "frame_id": frame_id,
            "received_at": utc_timestamp(frame_id * SECOND),
            "frame_text": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for frame_id, payload in enumerate(payloads, first_id)
    ]


def make_silver_row(
    offset_ms: int = 0, symbol: str = "AAAUSDT", closed: bool = True, **columns
) -> dict:
    """Build a valid silver row; ``columns`` overrides the default values."""
    start_offset_ms = offset_ms - offset_ms % MINUTE
    return {
        "event_time": utc_timestamp(offset_ms),
        "symbol": symbol,
        "event_type": "kline",
        "kline_start_time": utc_timestamp(start_offset_ms),
        "kline_close_time": utc_timestamp(start_offset_ms + 59 * SECOND),
        "kline_symbol": symbol,
        "kline_interval": "1m",
        "first_trade_id": 10,
        "last_trade_id": 12,
        "open_price": 2.0,
        "close_price": 3.0,
        "high_price": 4.0,
        "low_price": 1.0,
        "base_asset_volume": 6.0,
        "number_of_trades": 3,
        "is_kline_closed": closed,
        "quote_asset_volume": 18.0,
        "taker_buy_base_asset_volume": 5.0,
        "taker_buy_quote_asset_volume": 15.0,
        "ignore_field": 0.0,
        "event_date": market_local_time(offset_ms).date(),
        "event_hour": market_local_time(offset_ms).hour,
    } | columns


def make_trade(trade_id: int, offset_ms: int, price: float | None, **columns) -> dict:
    """Build a trade tick row; ``columns`` overrides the default values."""
    row = {
        "trade_id": trade_id,
        "symbol": "AAAUSDT",
        "traded_at": utc_timestamp(offset_ms),
    }
    return row | {"price": price, "quantity": 1.0, "taker_buys": True} | columns


def encode_payload(payload: Payload) -> bytes | None:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return text.encode() if isinstance(text, str) else text


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_stream_file(source_dir: Path, rows: list[dict], schema: StructType) -> None:
    """Atomically add a file to a stream's source directory so it is never read half-written."""
    file_name = f"{uuid4().hex}.parquet"
    write_parquet(source_dir / f".{file_name}", rows, schema)
    (source_dir / f".{file_name}").rename(source_dir / file_name)


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
