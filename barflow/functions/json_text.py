"""Strict JSON parsing with built-in expressions.

``from_json`` alone is too permissive for a feed: it ignores anything after the first value, and
returns partial results for both malformed JSON and type mismatches. This module wraps the text in
an array and appends a sentinel, which is parsed as the second element only if the text is exactly
one value. Valid messages are parsed once; only text that fails is parsed again, to distinguish a
type mismatch from a syntax error.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barflow.functions.conditions import is_true
from barflow.functions.once import bind
from barflow.schemas import struct_of

# Randomized so that crafted input cannot close the array and forge the sentinel.
SENTINEL_FIELD = f"end_{secrets.token_hex(8)}"
_ITEMS_FIELD = f"items_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Matches text that could be a serialized non-string JSON value.
_AMBIGUOUS_TYPE_PATTERN = r'^(?:[\[{"]|true$|false$|-?\d[\d.eE+-]*$)'


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object; never null."""
    return bind(_parse_wrapped(text, StructType()), _is_valid_parse)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into ``schema`` plus ``SENTINEL_FIELD``; null unless it is one JSON object.

    A field with a type mismatch becomes null without affecting the others. String fields accept
    values of any type and hold their JSON text.
    """
    return bind(
        _parse_wrapped(text, schema),
        lambda parsed: F.when(
            _is_valid_parse(parsed) | is_object(text), F.get(parsed[_ITEMS_FIELD], 0)
        ),
    )


def json_string_or_null(value: Column, text: Column, key: str) -> Column:
    """Return ``value``, parsed from top-level ``key`` of ``text``, if a JSON string; else null."""
    as_variant = F.from_json(text, f"`{key}` variant")[key]
    is_string = ~value.rlike(_AMBIGUOUS_TYPE_PATTERN) | (
        F.schema_of_variant(as_variant) == "STRING"
    )
    return F.when(value.isNotNull() & is_string, value)


def _parse_wrapped(text: Column, schema: StructType) -> Column:
    item_schema = StructType([*schema, StructField(SENTINEL_FIELD, StringType())])
    wrapped_json = F.concat(
        F.lit(f'{{"{_ITEMS_FIELD}":['), text, F.lit(f',{{"{SENTINEL_FIELD}":""}}]}}')
    )
    wrapper_schema = struct_of(
        **{_ITEMS_FIELD: ArrayType(item_schema)}, error=StringType()
    )
    return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_valid_parse(parsed: Column) -> Column:
    items = parsed[_ITEMS_FIELD]
    return is_true(
        parsed["error"].isNull()
        & (F.array_size(items) == 2)
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)[SENTINEL_FIELD].isNotNull()
    )
