"""Idempotent inserts, deletes and upserts by key on a partitioned table.

The input has one row per key, and a key always maps to the same partition. Only the partitions
that receive rows are read, and only those in which an existing row changes are rewritten.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.sources.partitions import RowCounts, count_by_partition
from barflow.sources.scratch import cached, checkpointed
from barflow.sources.tables import Table, empty_dataframe

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"

# Takes the target row as a struct and returns whether the matching source row should replace it.
UpdateCondition = Callable[[Column], Column]


@dataclass(frozen=True)
class UpsertResult:
    """The row-level outcomes of an upsert.

    Attributes:
        created: Predicate for the newly created partitions, in which every row was inserted.
        met: Predicate for the existing partitions that matched source rows.
        per_key: The key and ``outcome`` of each source row in the ``met`` partitions.
    """

    created: Column
    met: Column
    per_key: DataFrame

    def added_to(self, target_df: DataFrame) -> DataFrame:
        """Add an ``outcome`` column to the table's rows, using ``kept`` for unmatched rows."""
        other_partitions_df = target_df.filter(~self.met).withColumn(
            "outcome", F.when(self.created, INSERTED)
        )
        return (
            target_df.filter(self.met)
            .join(self.per_key, self.per_key.drop("outcome").columns, "left")
            .unionByName(other_partitions_df)
            .fillna({"outcome": KEPT})
        )


def update_if_changed(columns: Sequence[str]) -> UpdateCondition:
    """Build a null-safe update condition that is true when any of ``columns`` differs."""

    def has_changed(target_row: Column) -> Column:
        target_values = F.struct(*[target_row[name].alias(name) for name in columns])
        return ~target_values.eqNullSafe(F.struct(*columns))

    return has_changed


def insert_missing(
    table: Table, df: DataFrame, keys: Sequence[str], counts: RowCounts
) -> None:
    """Append the rows of ``df`` whose key is not already in the table.

    ``counts`` is the result of ``count_by_partition`` for ``df``.
    """
    if not counts:
        return
    table.finish_rewrites()
    target_df = table.as_declared().read_partitions(counts)
    table.append(df.join(target_df.select(*keys), list(keys), "left_anti"), counts)


def append_new_keys(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Run ``insert_missing`` with caching, for expensive inputs such as a streaming micro-batch."""
    if table.is_new():
        # The first batch can be a whole backlog, and there are no existing keys to check against.
        table.append(df)
        return
    with cached(df):
        insert_missing(table, df, keys, count_by_partition(df, table.partition_by))


def delete_keys(
    table: Table, df: DataFrame, keys: Sequence[str], counts: RowCounts
) -> None:
    """Delete the rows whose key appears in ``df``.

    ``df`` must be a materialized copy of table rows, and ``counts`` its row count per partition.
    """
    if not counts:
        return
    table.finish_rewrites()
    retained_df = table.read_partitions(counts).join(
        df.select(*keys), list(keys), "left_anti"
    )
    empty_partitions = (
        counts.keys() - count_by_partition(retained_df, table.partition_by).keys()
    )
    table.rewrite_partitions(retained_df)
    if empty_partitions:
        table.load_partitions(
            empty_dataframe(table.spark, table.schema),
            dict.fromkeys(empty_partitions, 0),
        )


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    counts: RowCounts,
    should_update: UpdateCondition,
) -> UpsertResult:
    """Merge ``df`` into the table, inserting new keys and updating rows per ``should_update``.

    ``df`` must not be derived from the table. ``counts`` is its ``count_by_partition`` result.
    """
    keys = list(keys)
    table.finish_rewrites()
    existing_partitions = table.existing(counts)
    in_existing = table.within(existing_partitions)
    in_new = table.within(counts.keys() - existing_partitions)
    if not existing_partitions:
        table.append(df, counts)
        return UpsertResult(
            in_new, in_existing, df.select(*keys, F.lit(INSERTED).alias("outcome"))
        )

    target_df = table.read_partitions(existing_partitions).select(
        *keys, F.struct("*").alias("stored")
    )
    outcome = F.when(F.isnull("stored"), INSERTED).when(
        should_update(F.col("stored")), UPDATED
    )
    # Checkpoint the outcomes first, because they depend on files that are about to be overwritten.
    outcomes_df = df.join(target_df, keys, "left").withColumn(
        "outcome", outcome.otherwise(UNCHANGED)
    )
    outcomes_df = checkpointed(outcomes_df.select(*df.columns, "outcome"))

    def filter_by_outcome(value: str) -> DataFrame:
        return outcomes_df.filter(F.col("outcome") == value).drop("outcome")

    if changed_partitions := count_by_partition(
        filter_by_outcome(UPDATED), table.partition_by
    ):
        updates_df = filter_by_outcome(UPDATED).dropDuplicates(keys)
        retained_df = table.read_partitions(changed_partitions).join(
            filter_by_outcome(UPDATED), keys, "left_anti"
        )
        table.rewrite_partitions(
            retained_df.unionByName(updates_df, allowMissingColumns=True)
        )
    table.append(filter_by_outcome(INSERTED), counts)
    return UpsertResult(
        in_new, in_existing, outcomes_df.filter(in_existing).select(*keys, "outcome")
    )
