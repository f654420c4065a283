"""Tests that physical query plans scale to large tables."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from barflow import catalog
from barflow.operators.spreading import is_scan_skewed
from barflow.operators.star import build_gold_rows
from barflow.schemas import STATE_TRACKS
from barflow.session import ROCKSDB_SETTINGS, state_store_defaults
from barflow.sources.datasets import read_table
from barflow.sources.partitions import hour_partition_filter
from barflow.sources.scratch import CHECKPOINT_SETTING, new_scratch_path, shared_root
from barflow.sources.tables import Table, silver_table

QUERIES = catalog.queries()
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("quality", "analytics")
    and "correlation" not in name
]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_has_no_cross_joins_or_python_udfs(spark, rough_dir, name):
    plan = get_query_plan(QUERIES[name](spark, rough_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_load_prunes_partitions_and_columns(spark, rough_dir, tmp_path):
    table = silver_table(spark, str(tmp_path))
    table.append(read_table(spark, rough_dir, "silver_klines"))
    hour_df = table.read().where(hour_partition_filter([(date(2025, 3, 4), 10)]))

    plan = get_query_plan(build_gold_rows(hour_df, STATE_TRACKS))

    assert re.search(r"PartitionFilters: .*2025-03-04.*event_hour", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(is_kline_closed,true\)", plan)
    assert (
        "ReadSchema: struct<event_time:timestamp,symbol:string,is_kline_closed:boolean>"
        in plan
    )


def test_repair_pushes_down_event_time_filter(spark, rough_dir, monkeypatch):
    loaded_dfs = []
    monkeypatch.setattr(
        Table, "load_partitions", lambda _, df, __: loaded_dfs.append(df) or 0
    )

    QUERIES["gold_repair_load"](spark, rough_dir)

    assert len(loaded_dfs) == 4
    for df in loaded_dfs:
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(event_time", get_query_plan(df)
        )


def test_reconciliation_uses_sort_aggregate_instead_of_hash_aggregate_on_keys(
    spark, rough_dir
):
    plan = get_query_plan(QUERIES["silver_gold_reconciliation"](spark, rough_dir))

    aggregate_types = re.findall(
        r"(\w+)Aggregate\nInput.*\nKeys \[2\]: \[event_time#\d+, symbol", plan
    )
    assert set(aggregate_types) == {"Sort"}


def test_topic_report_parses_only_required_fields(spark, rough_dir):
    plan = get_query_plan(QUERIES["missed_hour_tail"](spark, rough_dir))

    assert plan.count("StructField(x,BooleanType") == 1
    assert "StructField(o," not in plan


@pytest.mark.parametrize("name", ["subscription_changes", "hourly_top_movers"])
def test_ranking_applies_window_group_limit_before_shuffle(spark, rough_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(QUERIES[name](spark, rough_dir))
    )


def test_scan_is_skewed_only_with_too_few_input_splits(spark, tmp_path):
    for name, num_files in (
        ("one", 1),
        ("many", spark.sparkContext.defaultParallelism),
    ):
        spark.range(100, numPartitions=num_files).write.parquet(f"{tmp_path}/{name}")

    assert is_scan_skewed(spark.read.parquet(f"{tmp_path}/one"))
    assert not is_scan_skewed(spark.read.parquet(f"{tmp_path}/many"))


def test_cluster_defaults_to_rocksdb_state_store_unless_overridden(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )

    assert state_store_defaults(spark) == {}
    assert state_store_defaults(cluster_session) == ROCKSDB_SETTINGS
    cluster_session.conf[provider_key] = "chosen"
    assert provider_key not in state_store_defaults(cluster_session)


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
