"""Repair of payloads with a wrapped message, a wrongly cased key or an incorrect field type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from barflow.functions.conditions import is_true
from barflow.functions.json_text import is_object, parse_object
from barflow.functions.once import bind
from barflow.schemas import BAR_KEY, struct_of

_ARRAY_CONTENTS_PATTERN = r"(?s)\A[ \t\n\r]*\[(.*)\][ \t\n\r]*\z"
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"


def repair_payload(payload: Column) -> Column:
    """Repair a payload by trying each of the following steps once, in order.

    1. Unwrap an array that contains exactly one object.
    2. If ``k`` is missing and ``data`` is an object, unwrap ``data``.
    3. If ``k`` is missing and ``K`` is an object, copy ``K`` to ``k``.
    4. If ``E`` is a number or a string of digits, cast it to an integer, truncating toward zero.
    """
    text = F.try_validate_utf8(payload.cast("string"))
    for step in (
        _unwrap_array,
        _unwrap_data_field,
        _normalize_bar_key,
        _normalize_event_time,
    ):
        text = bind(text, step)
    return text.cast("binary")


def _unwrap_array(text: Column) -> Column:
    contents = F.regexp_extract(text, _ARRAY_CONTENTS_PATTERN, 1)
    return F.when(is_object(contents), contents).otherwise(text)


def _unwrap_data_field(text: Column) -> Column:
    return F.coalesce(_extract_fallback_object(text, "data"), text)


def _normalize_bar_key(text: Column) -> Column:
    return _append_json_field(
        text, BAR_KEY, _extract_fallback_object(text, BAR_KEY.upper())
    )


def _normalize_event_time(text: Column) -> Column:
    def cast_to_long(value: Column) -> Column:
        variant_type = F.schema_of_variant(value)
        string_value = F.try_variant_get(value, "$", "string")
        is_digits = (variant_type == "STRING") & string_value.rlike(r"\A[0-9]+\z")
        return F.when(
            is_digits | variant_type.rlike(_NUMERIC_TYPE_PATTERN),
            F.try_variant_get(value, "$", "long"),
        )

    event_ms = bind(F.from_json(text, "E variant")["E"], cast_to_long)
    return _append_json_field(
        text, "E", F.when(is_object(text), event_ms.cast("string"))
    )


def _extract_fallback_object(text: Column, key: str) -> Column:
    """Return the JSON text at ``key`` if it is an object and ``text`` has no bar key, else null."""
    has_object = parse_object(text, struct_of(**{key: StructType()}))[key].isNotNull()
    has_bar = is_true(F.array_contains(F.json_object_keys(text), BAR_KEY))
    return F.when(
        has_object & ~has_bar, parse_object(text, struct_of(**{key: StringType()}))[key]
    )


def _append_json_field(text: Column, key: str, value: Column) -> Column:
    """Append a field to a JSON object unless ``value`` is null.

    If this creates a duplicate key, the last occurrence takes precedence when parsed.
    """
    unclosed_json = F.regexp_replace(text, r"\}\s*\z", "")
    return F.coalesce(
        F.concat(unclosed_json, F.lit(f',"{key}":'), value, F.lit("}")), text
    )
