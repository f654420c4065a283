"""Decoding, validation and encoding of feed messages, for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from barflow.functions.conditions import first_matching_rule
from barflow.functions.json_text import (
    SENTINEL_FIELD,
    json_string_or_null,
    parse_object,
)
from barflow.functions.numbers import (
    DECIMAL_PATTERN,
    is_finite,
    parse_number,
    truncating_div,
)
from barflow.functions.once import pushdown_barrier
from barflow.functions.times import (
    MARKET_ZONE,
    truncate_to_second,
    from_epoch_ms,
    hour_partition_columns,
    to_local_time,
)
from barflow.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    ENVELOPE_FIELDS,
    UPDATE_KEY,
    FieldKind,
    MessageField,
    struct_of,
)

# Maps top-level JSON keys outside the fixed schema to the string columns they populate.
ExtraFields = Mapping[str, str]
NO_EXTRA_FIELDS: ExtraFields = MappingProxyType({})
UNSTORABLE_TIME = "unstorable_time"


def decode(
    records: DataFrame,
    bar_fields: Sequence[MessageField] = BAR_FIELDS,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> DataFrame:
    """Parse ``payload`` into a ``sent`` struct keyed by column name, without applying defaults.

    ``sent`` is null unless ``payload`` is a single well-formed UTF-8 JSON object. Within the bar,
    only ``bar_fields`` are converted; the rest is only syntax-checked, which is much cheaper.
    """

    def build_schema(
        name_attr: str, bar_name: str, text_fields: Sequence[str]
    ) -> StructType:
        def get_field_types(fields: Sequence[MessageField]) -> dict:
            return {getattr(field, name_attr): field.kind.sent_as for field in fields}

        nested_types = {bar_name: struct_of(**get_field_types(bar_fields))}
        text_types = dict.fromkeys(text_fields, StringType())
        return struct_of(
            **get_field_types(ENVELOPE_FIELDS), **nested_types, **text_types
        )

    json_schema = build_schema("key", BAR_KEY, list(extra_fields))
    column_schema = build_schema(
        "column", "bar", [*extra_fields.values(), SENTINEL_FIELD]
    )
    # The cast renames by position, so keys like t and T do not require a case-sensitive session.
    parsed = parse_object(F.try_validate_utf8(_payload_text()), json_schema).cast(
        column_schema
    )
    return records.select("*", pushdown_barrier(parsed).alias("sent"))


def raw_symbol() -> Column:
    """Return the symbol of a decoded record, or null if it was not sent as a JSON string."""
    return json_string_or_null(F.col("sent.symbol"), _payload_text(), "s")


def typed_records(
    records: DataFrame,
    zone: str = MARKET_ZONE,
    keep_milliseconds: bool = False,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> DataFrame:
    """Add the silver columns to every record, using defaults for unparseable records.

    An out-of-range ``event_time`` becomes null, because a default would merge distinct keys.
    """
    decoded_df = decode(records, extra_fields=extra_fields)
    typed_df = _flatten_message(decoded_df, BAR_FIELDS, extra_fields, keep_milliseconds)
    return typed_df.withColumns(
        hour_partition_columns(to_local_time("event_time", zone))
    )


def validate_records(
    records: DataFrame,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> DataFrame:
    """Add the silver columns, ``event_ms`` and a reject ``reason`` (null for valid records).

    A message must have an integer event time, a string symbol and a bar object. Silver also
    requires the time to fit in a timestamp. ``event_ms`` is the time before truncation to seconds.
    """
    reason = F.coalesce("reason", F.when(F.isnull("event_time"), UNSTORABLE_TIME))
    new_columns = {
        "reason": reason,
        **hour_partition_columns(to_local_time("event_time", zone)),
    }
    return _decode_and_validate(records, BAR_FIELDS, extra_fields).withColumns(
        new_columns
    )


def rejected_record(records: DataFrame) -> Column:
    """Return a struct of the ``records`` columns and ``reason`` for rejected rows, else null."""
    return F.when(F.isnotnull("reason"), F.struct(*records.columns, "reason"))


def event_second() -> Column:
    """Return the event time in epoch seconds, which keeps even out-of-range times distinct."""
    return truncating_div(F.col("event_ms"), 1000).alias("event_second")


def parse_valid_messages(
    records: DataFrame,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> DataFrame:
    """Parse ``records`` and keep only those that pass ``validate_records``."""
    return (
        validate_records(records, zone, extra_fields)
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def parse_messages(records: DataFrame, *bar_columns: str) -> DataFrame:
    """Parse messages with only the given bar columns, keeping those with a null ``event_time``."""
    bar_fields = [field for field in BAR_FIELDS if field.column in bar_columns]
    return (
        _decode_and_validate(records, bar_fields, NO_EXTRA_FIELDS)
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def envelope_reject_reason() -> Column:
    """Return the reject reason for a decoded record's envelope, or null if it is valid."""
    parse_error = F.when(F.length("payload") > 0, "not_object").otherwise("no_payload")
    field_error = first_matching_rule(
        {
            "bad_event_time": F.isnull("sent.event_time"),
            "bad_symbol": raw_symbol().isNull(),
            "bad_bar": F.isnull("sent.bar"),
        }
    )
    return F.when(F.isnull("sent"), parse_error).otherwise(field_error)


def number_reject_reason() -> Column:
    """Return ``bad_number`` if a decoded record has a non-numeric price or volume, else null."""
    numeric_columns = [
        f"sent.bar.{field.column}"
        for field in BAR_FIELDS
        if field.kind is FieldKind.NUMBER
    ]
    all_numeric = F.least(
        *[F.col(name).rlike(DECIMAL_PATTERN) for name in numeric_columns]
    )
    return F.when(~all_numeric, "bad_number")


def encode_message() -> Column:
    """Serialise a silver row as a JSON feed message."""
    bar = F.struct(*[_extract_raw_value(field) for field in BAR_FIELDS]).alias(BAR_KEY)
    message = F.struct(*[_extract_raw_value(field) for field in ENVELOPE_FIELDS], bar)
    return F.to_json(message, {"ignoreNullFields": "false"})


def _payload_text() -> Column:
    return F.col("payload").cast("string")


def _decode_and_validate(
    records: DataFrame, bar_fields: Sequence[MessageField], extra_fields: ExtraFields
) -> DataFrame:
    new_columns = {
        "reason": envelope_reject_reason(),
        "event_ms": F.col("sent.event_time"),
    }
    decoded_df = decode(records, bar_fields, extra_fields).withColumns(new_columns)
    return _flatten_message(decoded_df, bar_fields, extra_fields)


def _flatten_message(
    decoded_df: DataFrame,
    bar_fields: Sequence[MessageField],
    extra_fields: ExtraFields,
    keep_milliseconds: bool = False,
) -> DataFrame:
    columns = {
        field.column: _to_silver_value(
            field, F.col(f"{parent}.{field.column}"), keep_milliseconds
        )
        for parent, fields in (("sent", ENVELOPE_FIELDS), ("sent.bar", bar_fields))
        for field in fields
    }
    for key, column in extra_fields.items():
        columns[column] = json_string_or_null(
            F.col(f"sent.{column}"), _payload_text(), key
        )
    return decoded_df.withColumns(columns).drop("sent")


def _to_silver_value(
    field: MessageField, raw_value: Column, keep_milliseconds: bool
) -> Column:
    if field.kind is FieldKind.TIME:
        epoch_ms = F.coalesce(raw_value, F.lit(field.default))
        timestamp = from_epoch_ms(
            epoch_ms if keep_milliseconds else truncate_to_second(epoch_ms)
        )
        default = F.timestamp_millis(F.lit(field.default))
        return (
            timestamp if field.column in UPDATE_KEY else F.coalesce(timestamp, default)
        )
    if field.kind is FieldKind.NUMBER:
        # Only missing numbers get the default; unparseable ones must stay null to be detectable.
        return F.when(raw_value.isNull(), field.default).otherwise(
            parse_number(raw_value)
        )
    return F.coalesce(raw_value, F.lit(field.default))


def _extract_raw_value(field: MessageField) -> Column:
    value = F.col(field.column)
    if field.kind is FieldKind.TIME:
        value = F.unix_millis(value)
    elif field.kind is FieldKind.NUMBER:
        value = F.when(is_finite(field.column), value.cast("string")).otherwise("")
    return value.alias(field.key)
