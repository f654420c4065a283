"""Tests for the Kafka endpoints, using a fake connector with the real connector's columns."""

import json
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from barflow.deployment import Deployment
from barflow.plans.bronze import republish_closed_bars
from barflow.schemas import SILVER, TOPIC
from barflow.settings import Settings
from barflow.sources.endpoints import Endpoint, is_ready, with_batch_limit, read_topic
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import (
    MINUTE,
    encode_payload,
    create_dataframe,
    utc_timestamp,
    message,
    make_silver_row,
)

LOGGED_AT = datetime(2025, 3, 4, tzinfo=UTC)


class FakeKafkaEndpoint(Endpoint):
    is_kafka = True


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    """Register a fake source: batch reads echo the options as one record; writes save options and records."""
    payloads = [
        encode_payload(message(minute * MINUTE, closed=True)) for minute in range(5)
    ]

    class EchoReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            if self.options["subscribe"] == "missing":
                raise LookupError("no such topic")
            yield b"AAAUSDT", json.dumps(self.options).encode(), 3, 42, LOGGED_AT

        def write(self, records):
            for key, value in records:
                sent_record = {
                    "options": self.options,
                    "key": key,
                    "value": json.loads(value),
                }
                Path(self.options["outbox"], uuid4().hex).write_text(
                    json.dumps(sent_record)
                )
            return WriterCommitMessage()

    class FakeKafkaStreamReader(DataSourceStreamReader):
        """Emit one closed bar for each of the first ``records`` minutes."""

        def __init__(self, options):
            self.records = int(options["records"])

        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": self.records}

        def partitions(self, start, end):
            return [InputPartition(range(start["offset"], end["offset"]))]

        def read(self, partition):
            return (
                (None, payloads[offset], 3, offset, LOGGED_AT)
                for offset in partition.value
            )

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "echo"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return EchoReaderWriter(self.options)

        def streamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            assert schema.names == ["key", "value"]
            return EchoReaderWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)


def test_read_topic_starts_at_earliest_limits_batches_and_tolerates_data_loss(spark):
    source = with_batch_limit(
        spark, FakeKafkaEndpoint(format="echo", options={"subscribe": "klines"}), 500
    )

    records_df = read_topic(spark, source)

    ((*metadata, payload),) = collect_sorted_rows(records_df)
    assert records_df.schema.simpleString() == TOPIC.simpleString()
    assert metadata == [42, 3, LOGGED_AT, "AAAUSDT"]
    assert json.loads(payload) == {
        "subscribe": "klines",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "maxoffsetspertrigger": "500",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_silver_stream_resumes_from_checkpointed_offset(spark, tmp_path, caplog):
    for record_count in ("2", "5"):
        topic = FakeKafkaEndpoint(
            format="echo", options={"subscribe": "klines", "records": record_count}
        )
        settings = Settings(str(tmp_path), endpoints={"kline_topic": topic})
        with caplog.at_level("INFO", logger="barflow"):
            Deployment(spark, settings).silver(once=True)

    silver_df = spark.read.parquet(f"{tmp_path}/silver_klines")
    assert collect_sorted_rows(silver_df, "event_time") == [
        (utc_timestamp(minute * MINUTE),) for minute in range(5)
    ]
    assert "Batch 1 read 3 rows" in caplog.text


def test_topic_is_ready_only_when_readable(spark):
    assert is_ready(
        spark, FakeKafkaEndpoint(format="echo", options={"subscribe": "klines"})
    )
    assert not is_ready(
        spark, FakeKafkaEndpoint(format="echo", options={"subscribe": "missing"})
    )


def test_publishes_keyed_messages_with_acks_all(spark, tmp_path):
    sink = FakeKafkaEndpoint(
        format="echo", options={"outbox": str(tmp_path), "kafka.retries": "9"}
    )

    republish_closed_bars(create_dataframe(spark, [make_silver_row()], SILVER), sink)

    (sent_record,) = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert (sent_record["key"], sent_record["value"]["k"]["x"]) == ("AAAUSDT", True)
    assert (
        sent_record["options"]["kafka.acks"],
        sent_record["options"]["kafka.retries"],
    ) == ("all", "9")
