"""Partitioned lake tables. Concurrent writes to the same table are not supported."""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.operators.spreading import repartition_across_cores
from barflow.schemas import CLUSTER_ORDER, HOUR_PARTITION, QUARANTINE, SILVER
from barflow.sources import files
from barflow.sources.jobs import run_concurrently
from barflow.sources.partitions import (
    Partition,
    RowCounts,
    hour_partition_filter,
    count_by_partition,
)

# Repartitions a DataFrame before a write, which determines the output file layout.
LayoutFn = Callable[[DataFrame], DataFrame]

_SMALL_PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class Table:
    """A file-based table with one directory per partition and each file sorted by ``sort_by``.

    ``evolving`` enables schema evolution: columns beyond ``schema`` are accepted and read as null
    for rows written without them. ``gathers`` shuffles by the partition columns before writing to
    avoid small files; the shuffle is not worthwhile for writes to only one or two partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = HOUR_PARTITION
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    evolving: bool = False
    gathers: bool = True

    def widened(self, columns_ddl: str) -> "Table":
        """Return a copy with extra schema columns, present even when the table is empty."""
        return replace(
            self, schema=StructType([*self.schema, *StructType.fromDDL(columns_ddl)])
        )

    def as_declared(self) -> "Table":
        """Return a copy limited to the declared columns, avoiding a schema merge over all files."""
        return replace(self, evolving=False)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        has_partitions = files.glob_exists(
            self.spark, f"{self.path}/{self.partition_by[0]}=*"
        )
        return self._load([self.path] if has_partitions else [])

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        return self._load(
            [self._folder(partition) for partition in self.existing(partitions)]
        )

    def read_stream(self) -> DataFrame:
        """Stream rows as they are written. Rows in rewritten partitions are emitted again."""
        files.make_folder(self.spark, self.path)
        # Partition discovery does not work on an empty directory, so read only the data columns
        # and parse the partition values from the file paths.
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        stream_df = self.spark.readStream.load(
            self.path,
            self.format,
            data_schema,
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
        )
        return stream_df.withColumns(
            {name: self._from_path(name) for name in self.partition_by}
        )

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a filter for ``partitions``. Supports hourly or single-column partitioning."""
        if self.partition_by == HOUR_PARTITION:
            return hour_partition_filter(partitions)
        return F.col(*self.partition_by).isin([value for (value,) in partitions])

    def is_new(self) -> bool:
        """Return True if no write to the table has started yet."""
        return not files.exists(self.spark, self.path)

    def existing(self, partitions: Collection[Partition]) -> list[Partition]:
        """Return the ``partitions`` that may contain rows, listing parent directories only once."""
        if not partitions:
            return []
        depth = len(self.partition_by)
        top_values = ",".join({str(partition[0]) for partition in partitions})
        paths = files.glob_paths(
            self.spark, self._folder((f"{{{top_values}}}", *"*" * (depth - 1)))
        )
        existing_dirs = {
            "/".join([self.path, *path.split("/")[-depth:]]) for path in paths
        }
        return [
            partition
            for partition in partitions
            if self._folder(partition) in existing_dirs
        ]

    def append(self, df: DataFrame, row_counts: RowCounts | None = None) -> None:
        """Append ``df`` as new files. ``row_counts`` gives optional per-partition upper bounds."""
        self.finish_rewrites()
        self._writer(df, self._arrangement(row_counts)).mode("append").save(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, keeping the old until the new are written. Evaluates ``df`` twice."""
        self.finish_rewrites()
        stale_partitions = dict.fromkeys(
            count_by_partition(self.read(), self.partition_by), 0
        )
        self.load_partitions(
            df, stale_partitions | count_by_partition(df, self.partition_by)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self.finish_rewrites()
        self._overwrite_touched(df)

    def load_partitions(self, df: DataFrame, row_counts: RowCounts) -> int:
        """Overwrite partitions in ``row_counts``, truncating those with 0; return the row total."""
        self.finish_rewrites()
        if any(row_counts.values()):
            self._overwrite_touched(df, self._arrangement(row_counts))
        self._empty([partition for partition, count in row_counts.items() if not count])
        return sum(row_counts.values())

    def rewrite_partitions(
        self, df: DataFrame, layout_fn: LayoutFn | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` when it is derived from this table.

        The directory swap is not atomic, and the old directories hold the only copy of the data.
        The rows are therefore staged first, so that ``finish_rewrites`` can recover from an
        interrupted swap.
        """
        staging = files.TempFolder(self.spark, f"{self.path}/_rewrites")
        df.write.parquet(f"{staging.path}/rows")
        files.touch(self.spark, f"{staging.path}/ready")
        staged_df = self.spark.read.schema(df.schema).parquet(f"{staging.path}/rows")
        self._overwrite_touched(staged_df, layout_fn)
        staging.remove("ready")
        staging.remove()

    def unfinished_rewrites(self) -> list[str]:
        """Return the staging directories of in-progress or interrupted rewrites."""
        markers = files.glob_paths(self.spark, f"{self.path}/_rewrites/*/ready")
        staging_dirs = [marker.removesuffix("/ready") for marker in markers]
        return [
            path
            for path in staging_dirs
            if not files.exists(self.spark, f"{path}/finished")
        ]

    def finish_rewrites(self) -> None:
        """Complete interrupted rewrites. Their staging directories are not deleted."""
        for staging_dir in self.unfinished_rewrites():
            self._overwrite_touched(self.spark.read.parquet(f"{staging_dir}/rows"))
            files.touch(self.spark, f"{staging_dir}/finished")

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.format).option("basePath", self.path)
        if not self.evolving:
            return reader.schema(self.schema).load(paths)
        df = reader.option("mergeSchema", True).load(paths)
        extra_fields = [
            field for field in df.schema if field.name not in self.schema.names
        ]
        return df.to(StructType([*self.schema, *extra_fields]))

    def _empty(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions individually, as dynamic overwrite skips those with no new rows."""

        def truncate_partition(partition: Partition) -> None:
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.save(self._folder(partition), self.format, "overwrite")

        if existing_partitions := self.existing(partitions):
            existing_df = self.as_declared().read_partitions(existing_partitions)
            run_concurrently(
                self.spark,
                truncate_partition,
                list(count_by_partition(existing_df, self.partition_by)),
            )

    def _arrangement(self, row_counts: RowCounts | None) -> LayoutFn | None:
        """Choose a layout that uses all cores for small partitions, avoiding a single-task write."""
        if row_counts and max(row_counts.values()) <= _SMALL_PARTITION_ROWS:
            return lambda df: repartition_across_cores(df, *self.partition_by)
        return None

    def _writer(
        self, df: DataFrame, layout_fn: LayoutFn | None = None
    ) -> DataFrameWriter:
        if self.gathers:
            # Rebalancing writes a small partition as one file but splits a large one across tasks.
            df = (
                layout_fn(df) if layout_fn else df.hint("rebalance", *self.partition_by)
            )
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.format(self.format)
            .partitionBy(*self.partition_by)
            # With the default ID of 0, a commit would also publish files left by a killed write.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        )

    def _overwrite_touched(
        self, df: DataFrame, layout_fn: LayoutFn | None = None
    ) -> None:
        writer = self._writer(df, layout_fn)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")

    def _folder(self, partition: Partition) -> str:
        segments = [
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        ]
        return "/".join([self.path, *segments])

    def _from_path(self, name: str) -> Column:
        path_suffix = F.substring_index("_metadata.file_path", f"/{name}=", -1)
        return F.substring_index(path_suffix, "/", 1).cast(self.schema[name].dataType)


class DeltaTable(Table):
    """A Delta Lake table, whose transaction log makes writes atomic. Requires the Delta package."""

    def read(self) -> DataFrame:
        if not files.exists(self.spark, f"{self.path}/_delta_log"):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(self.path, self.format)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        return self.read().filter(self._condition(partitions))

    def read_stream(self) -> DataFrame:
        """Stream appended rows. Rewrite commits are skipped, so each key is emitted once."""
        return self.spark.readStream.load(
            self.path, self.format, skipChangeCommits=True
        )

    def existing(self, partitions: Collection[Partition]) -> list[Partition]:
        return list(partitions)

    def load_partitions(self, df: DataFrame, row_counts: RowCounts) -> int:
        condition = self._condition(row_counts)
        self._writer(df).save(self.path, mode="overwrite", replaceWhere=condition)
        return sum(row_counts.values())

    def rewrite_partitions(
        self, df: DataFrame, layout_fn: LayoutFn | None = None
    ) -> None:
        self._overwrite_touched(df, layout_fn)

    def _writer(
        self, df: DataFrame, layout_fn: LayoutFn | None = None
    ) -> DataFrameWriter:
        return super()._writer(df, layout_fn).option("mergeSchema", self.evolving)

    def _condition(self, partitions: Collection[Partition]) -> str:
        literals = ", ".join(
            repr("/".join(map(str, partition))) for partition in partitions
        )
        return (
            f"concat_ws('/', {', '.join(self.partition_by)}) IN ({literals or 'NULL'})"
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).limit(0).to(schema.toNullable())


def table_class(format: str) -> type[Table]:
    """Return the table class for a storage format."""
    return DeltaTable if format == "delta" else Table


def silver_table(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Return the silver table: one row per symbol and second, partitioned by local hour."""
    table_cls = table_class(format)
    return table_cls(
        spark, path, SILVER, sort_by=CLUSTER_ORDER, format=format, evolving=True
    )


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of topic records rejected from silver, partitioned by rejection reason."""
    return Table(spark, path, QUARANTINE, partition_by=["reason"])
