"""Running aggregates over a global ordering, without shuffling a whole group to one task.

Rows are sorted into range partitions, called *blocks*. A window function runs within each block,
and a per-block aggregate carries the result forward to subsequent blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row number in the lower 33 bits and the partition id above.
_ROW_ID_BITS = 33


def sort_globally(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort ``df`` by ``sort_cols`` within and across partitions."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def with_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a ``position`` that increases in ``sort_cols`` order but is not consecutive.

    Range boundaries are resampled on each evaluation, so materialize the result before reusing it.
    """
    return sort_globally(df, *sort_cols).withColumn(
        "position", F.monotonically_increasing_id()
    )


def with_running_sum(
    df: DataFrame, output_col: str, value: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running sum of ``value`` per group, ordered by ``position``."""
    running_sum = F.sum(value).over(_block_window()) + F.zeroifnull("carried")
    return _with_carry(df, group, F.sum(value), F.sum, output_col, running_sum)


def with_running_max(
    df: DataFrame, output_col: str, value: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running maximum of ``value`` per group, ordered by ``position``."""
    running_max = F.greatest(F.max(value).over(_block_window()), "carried")
    return _with_carry(df, group, F.max(value), F.max, output_col, running_max)


def with_previous(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the lag of ``value`` by ``position`` (null for the first row). ``value`` must be non-null."""
    previous = F.coalesce(F.lag(value).over(_block_window()), "carried")
    return _with_carry(
        df, (), F.max_by(value, "position"), F.last, output_col, previous
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("block").orderBy("position")


def _with_carry(
    df: DataFrame,
    group: Sequence[str],
    block_agg: Column,
    combine: Callable[[str], Column],
    output_col: str,
    result: Column,
) -> DataFrame:
    """Add ``result`` as ``output_col``.

    ``result`` can reference ``carried``: ``combine`` applied to the preceding blocks' ``block_agg``.
    """
    block_id = F.shiftright("position", _ROW_ID_BITS).alias("number")
    blocks_df = df.withColumn(
        "block", F.struct(F.struct(F.lit(0), *group).alias("group"), block_id)
    )
    group_window = Window.partitionBy("block.group").orderBy("block.number")
    carry = combine("summary").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggs_df = blocks_df.groupBy("block").agg(block_agg.alias("summary"))
    joined_df = blocks_df.join(
        block_aggs_df.select("block", carry.alias("carried")), "block"
    )
    return joined_df.withColumn(output_col, result).drop("block", "carried")
