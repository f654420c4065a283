"""Helpers for processing documents while preserving input columns and avoiding name collisions."""

from collections.abc import Iterable
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.once import pushdown_barrier
from barflow.sources.scratch import new_scratch_path, materialize_to_parquet

_HASH_BUCKETS = 1 << 40
_ROWS_PER_BATCH = 1 << 14


def row_key(*content_cols: str) -> Column:
    """Build a non-null key that sorts by ``doc_id`` and distinguishes versions by content hash."""
    # Match a materialized key's type; otherwise a join adds a cast, causing extra shuffles downstream.
    return F.struct("doc_id", F.hash(*content_cols)).cast(
        "struct<doc_id: long, version: int>"
    )


def wrap_docs(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``temp_cols`` to avoid column name collisions."""
    aliased_cols = [value.alias(name) for name, value in temp_cols.items()]
    return docs.select(F.struct("*").alias("doc"), *aliased_cols)


def unwrap_docs(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``output_cols``, overwriting columns of the same name."""
    doc = F.col("doc")
    for name, value in output_cols.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of the expensive expression ``struct_col`` to ``docs`` as a column."""
    wrapped_df = wrap_docs(docs, result=pushdown_barrier(struct_col))
    field_names = wrapped_df.schema["result"].dataType.names
    return unwrap_docs(
        wrapped_df, **{name: F.col("result")[name] for name in field_names}
    )


def hash_fraction(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom value in [0, 1), deterministic across runs and retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def stored(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet in the shared scratch directory."""
    return materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))


def materialize_int_rows(
    spark: SparkSession, rows: Iterable[tuple], col_names: list[str], label: str
) -> DataFrame:
    """Materialize local integer ``rows`` in the shared scratch directory, batching to bound memory."""
    path = new_scratch_path(spark, label)
    empty_df = spark.range(0).select(*[F.col("id").alias(name) for name in col_names])
    empty_df.write.parquet(path)
    for batch in batched(rows, _ROWS_PER_BATCH):
        table = pa.table(
            [pa.array(column, pa.int64()) for column in zip(*batch)], col_names
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path, "append")
    return spark.read.schema(empty_df.schema).parquet(path)
