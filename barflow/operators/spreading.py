"""Partitioning helpers for workloads that are compute-heavy relative to their data size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` into one partition per core, which AQE will not coalesce."""
    return df.repartition(_default_parallelism(df), *keys)


def estimate_num_partitions(rows_per_task: int, *tables: DataFrame) -> int:
    """Estimate the partitions needed at ``rows_per_task``, as a multiple of the core count."""
    num_cores = _default_parallelism(tables[0])
    return num_cores * (
        sum(df.count() for df in tables) // (num_cores * rows_per_task) + 1
    )


def is_scan_skewed(df: DataFrame) -> bool:
    """Return whether any scan partition has at least twice the average number of rows per core.

    Only scans with fewer input files than cores are checked.
    """
    if len(df.inputFiles()) >= _default_parallelism(df):
        return False
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return bool(row_counts) and max(row_counts) * _default_parallelism(df) >= 2 * sum(
        row_counts
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
