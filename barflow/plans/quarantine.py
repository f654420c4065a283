"""Jobs that repair quarantined topic records where possible and replay them into silver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.times import MARKET_ZONE
from barflow.operators.dedup import deduplicate_updates
from barflow.operators.mending import repair_payload
from barflow.operators.messages import (
    NO_EXTRA_FIELDS,
    UNSTORABLE_TIME,
    ExtraFields,
    validate_records,
)
from barflow.plans.silver import RANKING_COLUMNS, rebuild
from barflow.plans.upserts import delete_keys, upsert
from barflow.schemas import ARRIVAL_ORDER, UPDATE_KEY
from barflow.sources.datasets import read_raw_table
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import checkpointed, new_scratch_path
from barflow.sources.tables import Table, quarantine_table, silver_table

_OFFSET_KEY = ["topic_partition", "log_offset"]
_RANKING_DDL = "event_ms bigint, logged_at timestamp_ltz, topic_partition bigint, log_offset bigint"


def replay_quarantine(
    quarantine: Table,
    silver: Table,
    zone: str = MARKET_ZONE,
    extra_fields: ExtraFields = NO_EXTRA_FIELDS,
) -> DataFrame:
    """Repair and replay records quarantined by ``rebuild``; ``unreadable`` ones stay quarantined.

    A repaired record is deduplicated against other updates for the same second, like any message,
    and is either ``restored`` or ``superseded``. Returns the ``outcome`` of each record. Silver is
    written first, so an interrupted run loses no data.
    """
    quarantine.finish_rewrites()
    silver = silver.widened(_RANKING_DDL)
    records = quarantine.read().filter(F.col("reason") != UNSTORABLE_TIME)
    records = records.withColumnRenamed("reason", "held_for")
    records = records.withColumn("payload", repair_payload(F.col("payload")))
    validated = checkpointed(
        validate_records(checkpointed(records), zone, extra_fields)
    )
    is_valid = F.isnull("reason")

    deduplicated = deduplicate_updates(
        validated.filter(is_valid), [*extra_fields.values(), *RANKING_COLUMNS]
    )
    hours = count_by_partition(deduplicated)
    upsert(silver, deduplicated, UPDATE_KEY, hours, _should_replace)
    repaired_keys = validated.filter(is_valid).select(
        *_OFFSET_KEY, F.col("held_for").alias("reason")
    )
    delete_keys(
        quarantine,
        repaired_keys,
        _OFFSET_KEY,
        count_by_partition(repaired_keys, quarantine.partition_by),
    )

    silver_offsets = silver.read_partitions(hours).select(
        *_OFFSET_KEY, F.lit("restored").alias("outcome")
    )
    outcome = F.when(is_valid, F.coalesce("outcome", F.lit("superseded"))).otherwise(
        "unreadable"
    )
    report_columns = (*UPDATE_KEY, "is_kline_closed", "close_price")
    return validated.join(silver_offsets, _OFFSET_KEY, "left").select(
        *_OFFSET_KEY,
        outcome.alias("outcome"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in report_columns],
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the topic, then replay the quarantine; return each record's outcome."""
    scratch_dir = new_scratch_path(spark, "replay")
    silver = silver_table(spark, f"{scratch_dir}/silver")
    quarantine = quarantine_table(spark, f"{scratch_dir}/quarantine")
    rebuild(read_raw_table(spark, data_dir, "kline_topic"), silver, quarantine)
    return replay_quarantine(quarantine, silver)


def _should_replace(stored: Column) -> Column:
    """Return whether the incoming row takes precedence over the stored row.

    A row stored without ``RANKING_COLUMNS`` has nulls in them, so it is replaced only if it is open.
    """

    def build_sort_key(row: Column) -> Column:
        closed_first = ~row["is_kline_closed"]
        event_ms_desc = F.bitwise_not(row["event_ms"])
        sort_columns = [
            closed_first,
            event_ms_desc,
            *[row[name] for name in ARRIVAL_ORDER],
        ]
        return F.struct(
            *[column.alias(f"by_{index}") for index, column in enumerate(sort_columns)]
        )

    return build_sort_key(
        F.struct("is_kline_closed", *RANKING_COLUMNS)
    ) < build_sort_key(stored)
