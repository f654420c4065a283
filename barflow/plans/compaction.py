"""Compaction of the small files created by frequent appends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.schemas import HOUR_PARTITION, UPDATE_KEY
from barflow.sources.partitions import count_by_partition
from barflow.sources.scratch import checkpointed
from barflow.sources.tables import Table

ROWS_PER_FILE = 1_000_000


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the silver partitions that have more files than their row count requires.

    Each partition is written with one task per output file, so a large hour does not bottleneck
    on a single task. An interrupted run loses no rows. Returns ``files_before`` per partition.
    """
    table.finish_rewrites()
    stats_before = checkpointed(
        _with_file_name(table.read())
        .groupBy(*HOUR_PARTITION)
        .agg(
            _file_count().alias("files_before"),
            F.ceil(F.count("*") / rows_per_file).alias("files_needed"),
        )
    )
    fragmented = stats_before.filter(F.col("files_before") > F.col("files_needed"))

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        file_number = F.pmod(F.xxhash64(*UPDATE_KEY), "files_needed")
        return (
            df.join(fragmented, list(HOUR_PARTITION))
            .repartition(*HOUR_PARTITION, file_number)
            .select(*df.columns)
        )

    if partitions := count_by_partition(fragmented):
        table.rewrite_partitions(
            table.read_partitions(partitions), repartition_by_output_file
        )
    return stats_before.drop("files_needed")


def compaction_report(table: Table, stats_before: DataFrame) -> DataFrame:
    """Return per-partition statistics after ``compact``, joined with the file counts it returned."""
    stats_after = (
        _with_file_name(table.read())
        .groupBy(*HOUR_PARTITION)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_kline_closed").alias("closed_rows"),
            F.countDistinct("symbol").alias("symbol_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            _file_count().alias("files_after"),
        )
    )
    summary_columns = stats_after.drop("files_after").columns
    return stats_after.join(stats_before, list(HOUR_PARTITION)).select(
        *summary_columns, "files_before", "files_after"
    )


def _file_count() -> Column:
    return F.size(F.collect_set("file")).cast("long")


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file", F.input_file_name())
