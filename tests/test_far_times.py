"""Test that no updates are lost when the feed sends timestamps in the wrong unit."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barflow import catalog
from barflow.plans.gold_loads import load_hours
from barflow.plans.silver import merge_replay, rebuild
from barflow.schemas import TOPIC, TRADE_TRACKS
from barflow.sources.endpoints import Endpoint
from barflow.sources.partitions import count_by_partition
from barflow.sources.tables import quarantine_table, silver_table
from barflow.sources.warehouse import lake_warehouse
from barflow.streaming.runs import StreamRun, await_streams
from barflow.streaming.silver import start_silver
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import START_MS, write_stream_file, message, make_topic_records

MICROSECOND_TIMESTAMPS = [START_MS * 1000 + step * 1_000_000 for step in range(5)]
STORABLE_TIMESTAMPS = [-START_MS * 100, *MICROSECOND_TIMESTAMPS]
NANOSECOND_TIMESTAMPS = [START_MS * 10**6, START_MS * 10**6 + 10**9]


def create_topic_source(base_dir: Path) -> Endpoint:
    payloads = [
        message() | {"E": timestamp}
        for timestamp in [*STORABLE_TIMESTAMPS, *NANOSECOND_TIMESTAMPS]
    ]
    write_stream_file(base_dir / "kline_topic", make_topic_records(payloads), TOPIC)
    return Endpoint(f"{base_dir}/kline_topic")


def collect_event_times(df) -> list[int]:
    return [
        event_ms
        for (event_ms,) in collect_sorted_rows(df.select(F.unix_millis("event_time")))
    ]


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("topic_duplicate_report", "sum(key_count)"),
        ("approx_distinct_keys", "max(key_estimate)"),
        ("missed_hour_tail", "sum(key_count)"),
    ],
)
def test_reports_count_each_event_second_as_distinct_key(spark, tmp_path, name, total):
    create_topic_source(tmp_path)

    assert (
        catalog.queries()[name](spark, str(tmp_path)).selectExpr(total).first()[0] == 8
    )


def test_rebuild_writes_storable_timestamps_and_downstream_jobs_load_them(
    spark, tmp_path
):
    topic_df = create_topic_source(tmp_path).read(spark)
    table = silver_table(spark, f"{tmp_path}/silver")
    quarantine = quarantine_table(spark, f"{tmp_path}/quarantine")
    warehouse = lake_warehouse(spark, f"{tmp_path}/gold")

    rebuild(topic_df, table, quarantine)
    merge_replay(topic_df, table)
    load_hours(
        table.read(), warehouse, count_by_partition(table.read()), by_event_time=True
    )

    assert collect_event_times(table.read()) == STORABLE_TIMESTAMPS
    assert (
        collect_sorted_rows(quarantine.read(), "reason") == [("unstorable_time",)] * 2
    )
    assert warehouse.read(TRADE_TRACKS).count() == len(STORABLE_TIMESTAMPS)


def test_streams_deduplicate_keys_and_quarantine_out_of_range_timestamps(
    spark, tmp_path
):
    table = silver_table(spark, f"{tmp_path}/silver")
    quarantine = Endpoint(f"{tmp_path}/aside")
    for _ in range(2):
        topic_df = create_topic_source(tmp_path).read_stream(spark, TOPIC)
        await_streams(
            start_silver(topic_df, table, quarantine, StreamRun(f"{tmp_path}/run"))
        )

    assert collect_event_times(table.read()) == STORABLE_TIMESTAMPS
    assert collect_sorted_rows(quarantine.read(spark), "log_offset") == [
        (6,),
        (6,),
        (7,),
        (7,),
    ]
    finalized_df = catalog.queries()["stream_closed_wins"](spark, str(tmp_path))
    assert collect_event_times(finalized_df) == STORABLE_TIMESTAMPS[:-1]
