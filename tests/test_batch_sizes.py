"""Test that streaming results are the same for one micro-batch as for several."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barflow import catalog
from barflow.sources.endpoints import FILE_STREAM_DEFAULTS
from barflow.statements import get_query_sql
from tests.support.comparing import assert_same_rows, run_sql

NUM_BATCHES = 3
STREAMS_ACCEPTING_LATE_DATA = (
    "bronze_feed_ingest",
    "feed_to_gold",
    "stream_gold_fanout",
    "stream_hourly_bars",
    "stream_latest_quotes",
    "stream_trade_bar_check",
    "stream_forecast_scoring",
)


@pytest.fixture(scope="module")
def split_dir(rough_dir, tmp_path_factory) -> str:
    """Split each dirty test table, whose rows are in random order, into several files."""
    output_dir = tmp_path_factory.mktemp("split")
    for path in Path(rough_dir).glob("*.parquet"):
        table = pq.read_table(path)
        (output_dir / path.name).mkdir()
        for part in range(NUM_BATCHES):
            pq.write_table(
                table[part::NUM_BATCHES], output_dir / path.name / f"{part}.parquet"
            )
    return str(output_dir)


@pytest.mark.parametrize("name", STREAMS_ACCEPTING_LATE_DATA)
def test_one_file_per_trigger_matches_reference_sql(
    spark, split_dir, monkeypatch, caplog, name
):
    monkeypatch.setitem(FILE_STREAM_DEFAULTS, "maxFilesPerTrigger", "1")
    query = catalog.queries()[name]

    with caplog.at_level("INFO", logger="barflow"):
        result = query(spark, split_dir).toArrow()

    assert f"Batch {NUM_BATCHES - 1} read" in caplog.text
    assert_same_rows(result, run_sql(split_dir, get_query_sql(query)))
