"""Tests for parsing and serializing feed messages. The malformed payloads here are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from barflow.functions.json_text import is_object
from barflow.functions.times import MARKET_ZONE, get_previous_hours
from barflow.operators.dedup import deduplicate_updates
from barflow.operators.frames import (
    select_bar_records,
    classify_frames,
    unreadable_frames,
)
from barflow.operators.messages import (
    decode,
    validate_records,
    typed_records,
    parse_valid_messages,
)
from barflow.plans.bronze import closed_bar_republish, validate_and_split_records
from barflow.schemas import BAR_FIELDS, FRAMES, SILVER, TOPIC
from barflow.sources.datasets import read_table
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import (
    EPOCH,
    START_MS,
    create_dataframe,
    message,
    make_silver_row,
    make_websocket_frames,
    make_topic_records,
)


def create_topic_df(spark, payloads):
    return create_dataframe(spark, make_topic_records(payloads), TOPIC)


def parse_to_silver_rows(spark, payloads, **options) -> list[dict]:
    parsed_df = typed_records(create_topic_df(spark, payloads), **options).orderBy(
        "log_offset"
    )
    return parsed_df.select(*SILVER.names).toArrow().to_pylist()


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("spark.sql.session.timeZone", "UTC"),
        ("spark.sql.session.timeZone", MARKET_ZONE),
        ("spark.sql.caseSensitive", True),
        ("spark.sql.ansi.enabled", False),
    ],
)
def test_parsing_is_independent_of_session_config(spark, set_conf, setting, value):
    set_conf(setting, value)
    assert parse_to_silver_rows(spark, [message(7_999, closed=True)]) == [
        make_silver_row(7_000)
    ]


def test_malformed_payload_falls_back_to_defaults(spark):
    rows = parse_to_silver_rows(
        spark, [None, b"", b"\xff", "not json", "[1]", "null", "{}"]
    )

    assert all(row == rows[0] for row in rows)
    assert rows[0]["event_time"] == rows[0]["kline_start_time"] == EPOCH
    assert rows[0]["symbol"] == rows[0]["kline_interval"] == "unknown"
    assert (rows[0]["first_trade_id"], rows[0]["number_of_trades"]) == (-1, 0)
    assert (rows[0]["open_price"], rows[0]["is_kline_closed"]) == (0.0, False)
    assert (rows[0]["event_date"], rows[0]["event_hour"]) == (date(1970, 1, 1), 8)


def test_type_mismatch_does_not_affect_other_fields(spark):
    (row,) = parse_to_silver_rows(spark, [message(f="17", n=1.5, x="true", i=[1, 2])])

    overrides = {"first_trade_id": -1, "number_of_trades": 0, "kline_interval": "[1,2]"}
    assert row == make_silver_row(closed=False, **overrides)


def test_missing_number_parses_as_zero_and_invalid_number_as_null(spark):
    valid_cases = {
        None: 0.0,
        "12.5": 12.5,
        " -1e2 ": -100.0,
        ".5": 0.5,
        7: 7.0,
        2.5: 2.5,
    }
    invalid_values = [
        "",
        "abc",
        "1,204.5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        True,
        {"q": 1},
    ]

    rows = parse_to_silver_rows(
        spark, [message(o=value) for value in [*valid_cases, *invalid_values]]
    )

    assert [row["open_price"] for row in rows] == [
        *valid_cases.values(),
        *[None] * len(invalid_values),
    ]


def test_timestamps_truncate_toward_zero_unless_milliseconds_are_kept(spark):
    payloads = [message() | {"E": value} for value in (1_999, -1_500)]

    def parse_epoch_seconds(**options) -> list[float]:
        return [
            row["event_time"].timestamp()
            for row in parse_to_silver_rows(spark, payloads, **options)
        ]

    assert parse_epoch_seconds() == [1, -1]
    assert parse_epoch_seconds(keep_milliseconds=True) == [1.999, -1.5]


def test_out_of_range_timestamp_is_rejected_instead_of_defaulted(spark):
    records_df = create_topic_df(
        spark, [message() | {"E": value} for value in (2**63 - 1, -(2**63))]
    )

    assert (
        collect_sorted_rows(typed_records(records_df), "event_time", "event_date")
        == [(None, None)] * 2
    )
    assert (
        collect_sorted_rows(validate_records(records_df), "reason")
        == [("unstorable_time",)] * 2
    )


def test_rejects_json_injection_into_wrapper_array(spark):
    valid_json = json.dumps(message())
    payloads = [
        valid_json + ',{"__end_of_text":""}]} junk',
        '{}],"items":[' + valid_json,
        valid_json + ",{}]}",
    ]

    assert (
        collect_sorted_rows(
            validate_records(create_topic_df(spark, payloads)), "reason"
        )
        == [("not_object",)] * 3
    )


def test_json_validation_matches_strict_parser_on_fuzzed_messages(spark):
    rng = random.Random(3)

    def make_fuzzed_payload() -> str:
        chars = list(
            json.dumps(rng.choice([message(), {"k": {}}, {"E": 1, "k": {"t": 2}}]))
        )
        for _ in range(rng.randint(0, 3)):
            index = rng.choice([0, len(chars), rng.randrange(len(chars))])
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'{}[]",:\\ 0-.ex', "", "{}"]
            )
        return "".join(chars)

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = [make_fuzzed_payload() for _ in range(4000)]
    actual_df = decode(create_topic_df(spark, payloads)).select(
        "log_offset",
        F.isnotnull("sent"),
        is_object(F.col("payload").cast("string")).alias("whole"),
    )

    expected = map(is_json_object, payloads)
    assert collect_sorted_rows(actual_df) == [
        (offset, is_valid, is_valid) for offset, is_valid in enumerate(expected)
    ]


def test_each_record_is_parsed_or_has_rejection_reason(spark):
    invalid_messages = [
        message() | {"E": "1"},
        message() | {"s": 17},
        message() | {"k": "x"},
    ]
    records_df = create_topic_df(
        spark, [message(symbol="17"), None, " ", *invalid_messages]
    )

    assert collect_sorted_rows(
        parse_valid_messages(records_df), "log_offset", "symbol"
    ) == [(0, "17")]
    assert collect_sorted_rows(
        validate_records(records_df), "log_offset", "reason"
    ) == list(
        enumerate(
            [
                None,
                "no_payload",
                "not_object",
                "bad_event_time",
                "bad_symbol",
                "bad_bar",
            ]
        )
    )


def test_deduplication_prefers_closing_update_regardless_of_row_order(spark):
    updates = [(100, False), (400, True), (500, True), (500, True), (900, False)]
    rows = make_topic_records(
        message(offset_ms, closed=closed, c=str(index))
        for index, (offset_ms, closed) in enumerate(updates)
    )
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = deduplicate_updates(
            parse_valid_messages(create_dataframe(spark, ordered_rows, TOPIC))
        )
        assert collect_sorted_rows(deduplicated_df, "close_price") == [(2.0,)]


def test_forwards_only_frames_with_top_level_bar_key(spark):
    payloads = [
        message(),
        '{"k": null, "s": 1}',
        '{"K": 1}',
        '{"a": {"k": 1}}',
        '{"k": 1',
        None,
    ]
    frames_df = classify_frames(
        create_dataframe(spark, make_websocket_frames(payloads), FRAMES)
    )

    assert collect_sorted_rows(
        select_bar_records(frames_df), "log_offset", "record_key", "event_ms"
    ) == [
        (0, "AAAUSDT", START_MS),
        (1, None, None),
    ]
    assert collect_sorted_rows(unreadable_frames(frames_df), "frame_id") == [(4,), (5,)]


def test_validation_routes_each_record_to_exactly_one_output(
    spark, rough_dir, tmp_path
):
    records_df = read_table(spark, rough_dir, "kline_topic")
    quarantined_df = validate_and_split_records(records_df, f"{tmp_path}/screened")
    valid_df = spark.read.parquet(f"{tmp_path}/screened/verdict=passed")

    assert collect_sorted_rows(
        valid_df.union(quarantined_df), *TOPIC.names
    ) == collect_sorted_rows(records_df)


def test_republished_bars_round_trip_to_silver_rows(spark, data_dir):
    published_df = closed_bar_republish(spark, data_dir)
    parsed_df = typed_records(
        published_df.withColumn("payload", F.col("message").cast("binary"))
    )
    closed_df = read_table(spark, data_dir, "silver_klines").filter("is_kline_closed")

    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    assert collect_sorted_rows(parsed_df, *SILVER.names) == [
        tuple(map(nullify_non_finite, row)) for row in collect_sorted_rows(closed_df)
    ]
    for key, event_ms, payload in collect_sorted_rows(published_df):
        fields = json.loads(payload)
        assert (fields["s"], fields["E"], set(fields)) == (key, event_ms, set("eEsk"))
        assert set(fields["k"]) == {field.key for field in BAR_FIELDS}


def test_previous_hours_cross_local_midnight():
    run_time = datetime(2025, 3, 4, 18, 0, 5, tzinfo=UTC)

    assert get_previous_hours(run_time, MARKET_ZONE) == [(date(2025, 3, 5), 0)]
    assert get_previous_hours(run_time, MARKET_ZONE, 2)[0] == (date(2025, 3, 4), 23)
    assert get_previous_hours(run_time.replace(tzinfo=None), MARKET_ZONE) == [
        (date(2025, 3, 4), 17)
    ]
