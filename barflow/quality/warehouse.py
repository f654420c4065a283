"""Warehouse quality checks: unenforced constraints and silver-to-gold reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.times import (
    MARKET_ZONE,
    is_valid_instant,
    to_epoch_minute,
    period_start_time,
    to_local_time,
)
from barflow.operators.spreading import estimate_num_partitions
from barflow.operators.star import GoldTableReader, build_gold_rows, union_gold_tables
from barflow.schemas import (
    DATA_TRACKS,
    GOLD_TABLES,
    MAX_SYMBOL_LENGTH,
    REQUIRED_COLUMNS,
    STATE_TRACKS,
    TRADE_TRACKS,
    UPDATE_KEY,
    GoldTable,
)
from barflow.sources.datasets import gold_reader, read_table

MISMATCH_COLUMNS = ("missing_keys", "extra_keys", "different_keys", "surplus_rows")

_ROWS_PER_TASK = 250_000


def find_duplicate_keys(read_gold: GoldTableReader) -> DataFrame:
    """Return each table's duplicate primary keys, with their row count in ``copies``."""
    return (
        union_gold_tables(read_gold)
        .groupBy("table_name", *UPDATE_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def find_orphan_keys(read_gold: GoldTableReader) -> DataFrame:
    """Return the keys in the trade and price tables that are missing from the state table.

    Counting each key in all three tables at once takes one shuffle, whereas anti and semi joins
    would take four.
    """
    trade_table = TRADE_TRACKS.name
    data_table = DATA_TRACKS.name
    orphan_structs = [
        F.struct(
            F.lit(child).alias("table_name"),
            *UPDATE_KEY,
            F.col(child).alias("orphan_rows"),
            (F.col(other_child) > 0).alias("in_other_child"),
        )
        for child, other_child in ((trade_table, data_table), (data_table, trade_table))
    ]
    count_exprs = [
        F.count_if(F.col("table_name") == table.name).alias(table.name)
        for table in GOLD_TABLES
    ]
    return (
        union_gold_tables(read_gold)
        .groupBy(*UPDATE_KEY)
        .agg(*count_exprs)
        .filter(F.col(STATE_TRACKS.name) == 0)
        .select(F.inline(F.array(*orphan_structs)))
        .filter(F.col("orphan_rows") > 0)
    )


def reconcile(
    silver: DataFrame, read_gold: GoldTableReader, timezone: str = MARKET_ZONE
) -> DataFrame:
    """Count missing, extra and mismatched keys and duplicate rows per gold table and silver hour.

    Shuffle partitions are sized by row count. Sorted rows take many times their compressed shuffle
    size in memory, so sizing by bytes or using a fixed partition count would exhaust an executor.
    """
    silver = silver.filter(is_valid_instant("event_time"))
    hour_start = period_start_time(to_epoch_minute("event_time"), 60).alias(
        "hour_start"
    )

    def compare_table(table: GoldTable) -> DataFrame:
        values = F.struct(*table.compared_columns)
        expected = build_gold_rows(silver, table, timezone).select(
            *UPDATE_KEY, values.alias("expected")
        )
        actual = read_gold(table).select(*UPDATE_KEY, values.alias("held"))
        num_partitions = estimate_num_partitions(_ROWS_PER_TASK, expected, actual)
        expected, actual = (
            df.repartition(num_partitions, *UPDATE_KEY) for df in (expected, actual)
        )
        # A struct uses sort-based rather than hash aggregation, and the join needs the sort anyway.
        first_values = F.first("held").alias("held")
        deduplicated = actual.groupBy(*UPDATE_KEY).agg(
            F.count("*").alias("copies"), first_values
        )
        return expected.join(deduplicated, list(UPDATE_KEY), "full").select(
            hour_start,
            "copies",
            F.isnotnull("expected").alias("is_expected"),
            (F.col("expected") != F.col("held")).alias("differs"),
        )

    counts = (
        union_gold_tables(compare_table)
        .groupBy("table_name", "hour_start")
        .agg(
            F.count_if("is_expected").alias("expected_keys"),
            F.count_if(F.isnull("copies")).alias("missing_keys"),
            F.count_if(~F.col("is_expected")).alias("extra_keys"),
            F.count_if("differs").alias("different_keys"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
        )
    )
    return (
        silver.select(to_local_time("event_time", timezone).alias("event_time"))
        .select(hour_start)
        .distinct()
        .withColumn(
            "table_name", F.explode(F.lit([table.name for table in GOLD_TABLES]))
        )
        .join(counts, ["table_name", "hour_start"], "left")
        .fillna(0)
        .withColumn("in_sync", F.greatest(*MISMATCH_COLUMNS) == 0)
    )


def count_constraint_violations(read_gold: GoldTableReader) -> DataFrame:
    """Count the rows that violate each declared constraint, per non-empty table."""

    def read_with_null_flag(table: GoldTable) -> DataFrame:
        required_cols = [
            name for name in table.schema.names if name in REQUIRED_COLUMNS
        ]
        return read_gold(table).withColumn(
            "has_null", F.greatest(*map(F.isnull, required_cols))
        )

    rows_per_key = F.col("copies")
    # Duplicates are aggregated first, so the window has at most three rows per key.
    key_window = Window.partitionBy(*UPDATE_KEY)
    has_parent = F.bool_or(F.col("table_name") == STATE_TRACKS.name).over(key_window)
    violation_counts = {
        "not_null": F.col("null_rows"),
        "symbol_length": F.when(
            F.length("symbol") > MAX_SYMBOL_LENGTH, rows_per_key
        ).otherwise(0),
        "primary_key": rows_per_key - 1,
        "foreign_key": F.when(F.col("has_parent"), 0).otherwise(rows_per_key),
    }
    totals = [F.sum(count).alias(rule) for rule, count in violation_counts.items()]
    return (
        union_gold_tables(read_with_null_flag)
        .groupBy("table_name", *UPDATE_KEY)
        .agg(F.count("*").alias("copies"), F.count_if("has_null").alias("null_rows"))
        .withColumn("has_parent", has_parent)
        .groupBy("table_name")
        .agg(F.sum(rows_per_key).alias("row_count"), *totals)
        .unpivot(
            ["table_name", "row_count"],
            list(violation_counts),
            "rule_name",
            "breaking_rows",
        )
        .filter(
            (F.col("table_name") != STATE_TRACKS.name)
            | (F.col("rule_name") != "foreign_key")
        )
        .select("table_name", "rule_name", "row_count", "breaking_rows")
    )


def gold_constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one violation count per warehouse constraint, for alerting."""
    return count_constraint_violations(gold_reader(spark, data_dir))


def gold_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the primary keys duplicated by repeated loads."""
    return find_duplicate_keys(gold_reader(spark, data_dir))


def gold_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned trade and price rows. Open updates appear only in the trade table."""
    return find_orphan_keys(gold_reader(spark, data_dir))


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hours were missed, partially loaded, duplicated or changed after loading."""
    return reconcile(
        read_table(spark, data_dir, "silver_klines"), gold_reader(spark, data_dir)
    )
