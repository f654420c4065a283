"""The feed's message format and all table schemas."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def struct_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


class FieldKind(Enum):
    """The wire type and silver storage type of a message field."""

    TEXT = (StringType(), StringType())
    TIME = (LongType(), TimestampType())
    INTEGER = (LongType(), LongType())
    NUMBER = (StringType(), DoubleType())
    FLAG = (BooleanType(), BooleanType())

    def __init__(self, sent_as: DataType, stored_as: DataType):
        self.sent_as = sent_as
        self.stored_as = stored_as


@dataclass(frozen=True)
class MessageField:
    """A mapping from a JSON key to a silver column, with a default for when the key is missing."""

    key: str
    column: str
    kind: FieldKind
    default: str | int | float | bool


UNKNOWN = "unknown"

# The feed's wire format: the top-level keys of a message, then those of its nested bar object.
# Keys are case-sensitive, and several differ only by case.
BAR_KEY = "k"
ENVELOPE_FIELDS = (
    MessageField("E", "event_time", FieldKind.TIME, 0),
    MessageField("s", "symbol", FieldKind.TEXT, UNKNOWN),
    MessageField("e", "event_type", FieldKind.TEXT, UNKNOWN),
)
BAR_FIELDS = (
    MessageField("t", "kline_start_time", FieldKind.TIME, 0),
    MessageField("T", "kline_close_time", FieldKind.TIME, 0),
    MessageField("s", "kline_symbol", FieldKind.TEXT, UNKNOWN),
    MessageField("i", "kline_interval", FieldKind.TEXT, UNKNOWN),
    MessageField("f", "first_trade_id", FieldKind.INTEGER, -1),
    MessageField("L", "last_trade_id", FieldKind.INTEGER, -1),
    MessageField("o", "open_price", FieldKind.NUMBER, 0.0),
    MessageField("c", "close_price", FieldKind.NUMBER, 0.0),
    MessageField("h", "high_price", FieldKind.NUMBER, 0.0),
    MessageField("l", "low_price", FieldKind.NUMBER, 0.0),
    MessageField("v", "base_asset_volume", FieldKind.NUMBER, 0.0),
    MessageField("n", "number_of_trades", FieldKind.INTEGER, 0),
    MessageField("x", "is_kline_closed", FieldKind.FLAG, False),
    MessageField("q", "quote_asset_volume", FieldKind.NUMBER, 0.0),
    MessageField("V", "taker_buy_base_asset_volume", FieldKind.NUMBER, 0.0),
    MessageField("Q", "taker_buy_quote_asset_volume", FieldKind.NUMBER, 0.0),
    MessageField("B", "ignore_field", FieldKind.NUMBER, 0.0),
)
MESSAGE_FIELDS = ENVELOPE_FIELDS + BAR_FIELDS

ONE_MINUTE = "1m"
UPDATE_KEY = ("event_time", "symbol")
HOUR_PARTITION = ("event_date", "event_hour")
ARRIVAL_ORDER = ("logged_at", "topic_partition", "log_offset")
PRICES = ("open_price", "close_price", "high_price", "low_price")
TRADE_COUNTERS = ("first_trade_id", "last_trade_id", "number_of_trades")
VOLUMES = (
    "base_asset_volume",
    "quote_asset_volume",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
)


def with_hour_partition(schema: StructType) -> StructType:
    """Return ``schema`` with the date and hour partition columns appended."""
    return StructType(
        [*schema, *struct_of(event_date=DateType(), event_hour=IntegerType())]
    )


SILVER = with_hour_partition(
    struct_of(**{field.column: field.kind.stored_as for field in MESSAGE_FIELDS})
)


@dataclass(frozen=True)
class GoldTable:
    """A table in the warehouse's star schema. Its primary key is ``UPDATE_KEY``."""

    name: str
    schema: StructType
    closed_only: bool
    clustered: bool

    @property
    def compared_columns(self) -> list[str]:
        """The columns used to detect changes between rows with the same key."""
        return [
            name
            for name in self.schema.names
            if name not in (*UPDATE_KEY, "ignore_field")
        ]


# Warehouse schemas and constraints. Timestamps are wall-clock times in the market's time zone.
MAX_SYMBOL_LENGTH = 20
REQUIRED_COLUMNS = (*UPDATE_KEY, "is_kline_closed")
CLUSTER_ORDER = ("symbol", "event_time")
STATE_TRACKS = GoldTable(
    "state_tracks",
    struct_of(
        event_time=TimestampNTZType(),
        symbol=StringType(),
        is_kline_closed=BooleanType(),
    ),
    closed_only=True,
    clustered=False,
)
TRADE_TRACKS = GoldTable(
    "trade_tracks",
    struct_of(
        event_time=TimestampNTZType(),
        symbol=StringType(),
        first_trade_id=DecimalType(38, 0),
        last_trade_id=DecimalType(38, 0),
        base_asset_volume=DoubleType(),
        number_of_trades=DecimalType(38, 0),
        quote_asset_volume=DoubleType(),
        taker_buy_base_asset_volume=DoubleType(),
        taker_buy_quote_asset_volume=DoubleType(),
    ),
    closed_only=False,
    clustered=True,
)
DATA_TRACKS = GoldTable(
    "data_tracks",
    struct_of(
        event_time=TimestampNTZType(),
        symbol=StringType(),
        kline_start_time=TimestampNTZType(),
        kline_close_time=TimestampNTZType(),
        open_price=DoubleType(),
        close_price=DoubleType(),
        high_price=DoubleType(),
        low_price=DoubleType(),
        ignore_field=StringType(),
    ),
    closed_only=True,
    clustered=True,
)
# Listed in load order: the state table comes first because the other two reference it.
GOLD_TABLES = (STATE_TRACKS, TRADE_TRACKS, DATA_TRACKS)

FRAMES = struct_of(
    frame_id=LongType(), received_at=TimestampType(), frame_text=StringType()
)
TOPIC = struct_of(
    log_offset=LongType(),
    topic_partition=LongType(),
    logged_at=TimestampType(),
    record_key=StringType(),
    payload=BinaryType(),
)
BRONZE = StructType([*TOPIC, StructField("event_ms", LongType())])
QUARANTINE = StructType([*TOPIC, StructField("reason", StringType())])
TRADES = struct_of(
    trade_id=LongType(),
    symbol=StringType(),
    traded_at=TimestampType(),
    price=DoubleType(),
    quantity=DoubleType(),
    taker_buys=BooleanType(),
)
TICKER_SNAPSHOTS = struct_of(
    fetched_at=TimestampType(),
    list_position=LongType(),
    symbol=StringType(),
    price=StringType(),
)
LOAD_RUNS = struct_of(
    run_id=LongType(),
    started_at=TimestampType(),
    attempt=IntegerType(),
    run_kind=StringType(),
)
