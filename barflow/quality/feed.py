"""Schema drift detection: compare the raw feed with the expected message format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.json_text import is_object
from barflow.functions.once import pushdown_barrier
from barflow.schemas import BAR_FIELDS, BAR_KEY, ENVELOPE_FIELDS, FieldKind
from barflow.sources.datasets import read_raw_table

_JSON_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.NUMBER: "string",
    FieldKind.TIME: "number",
    FieldKind.INTEGER: "number",
    FieldKind.FLAG: "boolean",
}
_EXPECTED_FIELDS = [
    f"top object {BAR_KEY}",
    *[f"top {_JSON_TYPES[field.kind]} {field.key}" for field in ENVELOPE_FIELDS],
    *[f"{BAR_KEY} {_JSON_TYPES[field.kind]} {field.key}" for field in BAR_FIELDS],
]

# Matches a key, a string value or a number. The capture groups hold the parts retained in a
# frame's shape: the whole key, a string's two quotes, and a number's first digit.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TOKEN_PATTERN = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")|-?(\d)[\d.eE+-]*+'


def profile_json_fields(frames: DataFrame) -> DataFrame:
    """Count bar messages by field and JSON type, for both top-level and nested bar fields.

    Frames are first stripped of their values and grouped by the resulting shape, so only the few
    distinct shapes need to be parsed and exploded into fields.
    """
    top_level_fields = F.from_json("shape", "map<string,string>")
    shapes = (
        frames.select(
            "*", pushdown_barrier(is_object(F.col("frame_text"))).alias("is_object")
        )
        .filter("is_object")
        .groupBy(
            F.regexp_replace("frame_text", _TOKEN_PATTERN, "$1$2$3$4").alias("shape")
        )
        .agg(
            F.count("*").alias("frame_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    bar_fields = F.from_json(F.col("top")[BAR_KEY], "map<string,string>")
    fields_by_scope = F.create_map(F.lit("top"), "top", F.lit(BAR_KEY), bar_fields)
    is_expected = F.concat_ws(" ", "scope", "json_type", "field_name").isin(
        _EXPECTED_FIELDS
    )
    return (
        shapes.select("*", pushdown_barrier(top_level_fields).alias("top"))
        .filter(F.map_contains_key("top", BAR_KEY))
        .select("*", F.explode(fields_by_scope).alias("scope", "fields"))
        .withColumn("field_name", F.explode(F.array_distinct(F.map_keys("fields"))))
        .groupBy(
            "scope", "field_name", _json_type(F.col("fields")[F.col("field_name")])
        )
        .agg(
            F.sum("frame_count").alias("frame_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the socket frames, flagging any that are unexpected."""
    return profile_json_fields(read_raw_table(spark, data_dir, "feed_frames"))


def _json_type(normalized_value: Column) -> Column:
    return (
        F.when(normalized_value.isNull(), "null")
        .when(normalized_value == "", "string")
        .when(normalized_value.isin("true", "false"), "boolean")
        .when(normalized_value.startswith("{"), "object")
        .when(normalized_value.startswith("["), "array")
        .otherwise("number")
        .alias("json_type")
    )
