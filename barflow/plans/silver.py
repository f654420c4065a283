"""Batch jobs that build and repair the silver table and evolve its schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import MARKET_ZONE
from barflow.operators.dedup import deduplicate_updates
from barflow.operators.messages import (
    NO_EXTRA_FIELDS,
    ExtraFields,
    validate_records,
    rejected_record,
    parse_valid_messages,
)
from barflow.plans.upserts import KEPT, UNCHANGED, UpsertResult, insert_missing, upsert
from barflow.schemas import ARRIVAL_ORDER, UPDATE_KEY
from barflow.sources.datasets import read_raw_table, read_table
from barflow.sources.jobs import run_concurrently
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import (
    checkpointed,
    new_scratch_path,
    materialize_to_parquet,
)
from barflow.sources.tables import Table, quarantine_table, silver_table

CONTRACT_TYPE = {"ct": "contract_type"}
# Deduplication sort columns, stored in silver so later records can be ranked against existing rows.
RANKING_COLUMNS = ("event_ms", *ARRIVAL_ORDER)


def rebuild(
    records: DataFrame,
    table: Table,
    quarantine: Table,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> None:
    """Overwrite silver with the deduplicated topic, plus ``RANKING_COLUMNS`` and ``message_count``.

    Each invalid record passes through the same aggregation as its own group, so the topic is read
    and parsed only once for both silver and the quarantine.
    """
    validated = validate_records(records, zone, extra_fields)
    deduplicated = deduplicate_updates(
        validated.withColumn("rejected", rejected_record(records)),
        extra_columns=[*extra_fields.values(), *RANKING_COLUMNS, "rejected"],
        keys=[*UPDATE_KEY, "rejected"],
        message_count=F.count("*"),
    )
    deduplicated = materialize_to_parquet(
        deduplicated, new_scratch_path(records.sparkSession, "winners")
    )
    outputs = [
        (table, deduplicated.filter(F.isnull("rejected.reason")).drop("rejected")),
        (
            quarantine,
            deduplicated.filter(F.isnotnull("rejected.reason")).select("rejected.*"),
        ),
    ]
    run_concurrently(
        records.sparkSession, lambda output: output[0].overwrite(output[1]), outputs
    )


def merge_replay(
    records: DataFrame,
    table: Table,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> UpsertResult:
    """Upsert into silver, inserting missing updates and replacing open rows with closed bars."""

    def closes_open_row(stored: Column) -> Column:
        return F.col("is_kline_closed") & ~stored["is_kline_closed"]

    deduplicated = _parse_and_deduplicate(records, zone, extra_fields)
    return upsert(
        table,
        deduplicated,
        UPDATE_KEY,
        count_by_partition(deduplicated),
        closes_open_row,
    )


def append_with_extra_fields(
    records: DataFrame, table: Table, extra_fields: ExtraFields, zone: str = MARKET_ZONE
) -> None:
    """Append missing updates to silver with extra columns, without rewriting existing files."""
    deduplicated = _parse_and_deduplicate(records, zone, extra_fields)
    insert_missing(table, deduplicated, UPDATE_KEY, count_by_partition(deduplicated))


def silver_closed_wins_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the whole topic, giving closed bars precedence; return the table."""
    scratch_dir = new_scratch_path(spark, "rebuild")
    table = silver_table(spark, f"{scratch_dir}/silver")
    records = read_raw_table(spark, data_dir, "kline_topic")
    rebuild(records, table, quarantine_table(spark, f"{scratch_dir}/quarantine"))
    return table.widened("message_count bigint").read().drop(*RANKING_COLUMNS)


def silver_replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of silver; return the table with each row's ``outcome``."""
    table = _create_scratch_silver(spark, data_dir)
    result = merge_replay(read_raw_table(spark, data_dir, "kline_topic"), table)
    return result.added_to(table.read()).replace(UNCHANGED, KEPT, "outcome")


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to a copy of silver with ``contract_type`` added; return the table."""
    table = _create_scratch_silver(spark, data_dir)
    append_with_extra_fields(
        read_raw_table(spark, data_dir, "kline_topic"), table, CONTRACT_TYPE
    )
    return table.widened("contract_type string").read()


def _parse_and_deduplicate(
    records: DataFrame, zone: str, extra_fields: ExtraFields
) -> DataFrame:
    messages = parse_valid_messages(records, zone, extra_fields)
    return checkpointed(deduplicate_updates(messages, extra_fields.values()))


def _create_scratch_silver(spark: SparkSession, data_dir: str) -> Table:
    table = silver_table(spark, new_scratch_path(spark, "silver"))
    table.append(read_table(spark, data_dir, "silver_klines"))
    return table
