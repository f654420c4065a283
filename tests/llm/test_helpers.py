"""Tests for the ordering, salting and regex helpers shared by the operators."""

import re
from itertools import accumulate

from pyspark.sql import functions as F

from barflow.llm.ordering import (
    with_position,
    with_running_max,
    with_running_sum,
    with_previous,
)
from barflow.llm.rows import stored, with_struct_fields
from barflow.llm.skew import NUM_SALT_BUCKETS, salted_join, per_key, with_salt
from barflow.llm.text import find_matches
from tests.llm.corpus import collect_dicts, frame


def test_running_aggregates_and_lag_carry_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 7)
    df = spark.range(200).selectExpr(
        "id", "id * 37 % 101 AS value", "nullif(id < 30, true) AS g"
    )
    df = stored(with_position(df, "id"), "test")
    df = with_running_sum(df, "total", F.col("value"), group=["g"])
    df = with_previous(
        with_running_max(df, "largest", F.col("value")), "before", F.col("value")
    )

    result = sorted(collect_dicts(df), key=lambda row: row["position"])

    values = [i * 37 % 101 for i in range(200)]
    assert len({row["position"] >> 33 for row in result}) == 7
    assert [row["total"] for row in result] == [
        *accumulate(values[:30]),
        *accumulate(values[30:]),
    ]
    assert [row["largest"] for row in result] == list(accumulate(values, max))
    assert [row["before"] for row in result] == [None, *values[:-1]]


def test_salted_join_spreads_hot_key_without_duplicating_rows(spark):
    df = with_salt(spark.range(3000).selectExpr("id", "least(id, 10) AS k"), "id")

    result = collect_dicts(
        salted_join(df, per_key(df, ["k"], F.count("*").alias("rows")), ["k"])
    )

    assert sorted(row["id"] for row in result) == list(range(3000))
    assert all(row["rows"] == (2990 if row["k"] == 10 else 1) for row in result)
    assert len({row["salt"] for row in result if row["k"] == 10}) == NUM_SALT_BUCKETS


def test_struct_fields_replace_same_name_columns_and_preserve_others(spark):
    docs = spark.range(1).selectExpr(
        "'old' AS Score", "map(1, 2) AS result", "3 AS doc"
    )

    result = with_struct_fields(
        docs, F.struct(F.lit(0.5).alias("score"), F.col("doc").alias("kept"))
    )

    assert result.first().asDict() == {
        "score": 0.5,
        "result": {1: 2},
        "doc": 3,
        "kept": 3,
    }


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "12", "a1😀22 é333", "x" + "7 😀" * 5000, "none"]
    df = frame(spark, enumerate(texts)).withColumn(
        "found", find_matches(F.col("text"), "[0-9]+")
    )

    for row in collect_dicts(df):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", row["text"])
        ]
        assert [tuple(match.values()) for match in row["found"]] == expected
