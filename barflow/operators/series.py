"""Window functions over long ordered series, parallelised within each series.

A window partitioned only by symbol sorts that symbol's entire history in one task. This module
splits a series into blocks of consecutive positions, such as days, and evaluates the window per
block. The history a block needs is added as lookback rows and dropped afterwards, so results match
those of a regular window. Only per-block summaries are ever sorted across a whole series.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.numbers import floor_div

# Lower bound on a block's cumulative decay, which keeps scaled values well within double range.
_MIN_BLOCK_DECAY = 1e-150


@dataclass(frozen=True)
class Series:
    """A series of rows grouped by ``keys`` and ordered by the integer column ``position``.

    If the input already has a ``block`` column, the position can be any sortable type, such as a
    struct.

    Results include the ``block`` column and are partitioned by keys and block, so a downstream
    step on the same blocks needs no shuffle.
    """

    keys: tuple[str, ...]
    position: str
    block_size: int
    block: str = "block"

    @property
    def window(self) -> WindowSpec:
        """The per-block window spec. Use it to build the columns passed to ``over_*`` methods."""
        return Window.partitionBy(*self.keys, self.block).orderBy(self.position)

    def blocked(self, df: DataFrame) -> DataFrame:
        """Add the block number column to ``df`` if it is missing."""
        if self.block in df.columns:
            return df
        return df.withColumn(
            self.block, floor_div(F.col(self.position), self.block_size)
        )

    def over_distance(
        self, df: DataFrame, lookback: int, **columns: Column
    ) -> DataFrame:
        """Add window columns that look back at most ``lookback`` positions."""
        position = F.col(self.position)
        source_block = floor_div(position, self.block_size)
        target_blocks = F.sequence(
            source_block, floor_div(position + lookback, self.block_size)
        )
        return (
            df.withColumn(self.block, F.explode(target_blocks))
            .withColumns(columns)
            .filter(F.col(self.block) == source_block)
        )

    def over_rows(self, df: DataFrame, num_rows: int, **columns: Column) -> DataFrame:
        """Add window columns that look back at most ``num_rows`` rows, across gaps of any size."""
        df = self.blocked(df)
        return _compute_with_lookback(
            df, self._rows_beside(df, num_rows, before=True), columns
        )

    def around_rows(
        self, df: DataFrame, num_rows: int, reads: Sequence[str] = (), **columns: Column
    ) -> DataFrame:
        """Add window columns that look at most ``num_rows`` rows back and ahead.

        If ``reads`` lists the columns needed from other rows, only those are copied across blocks.
        The output is range-partitioned by block, so it can be written by date without a shuffle.
        """
        df = self.blocked(df)
        projected_df = (
            df.select(*self.keys, self.block, self.position, *reads) if reads else df
        )
        lookback_df, lookahead_df = (
            self._rows_beside(projected_df, num_rows, before)
            for before in (True, False)
        )
        return _compute_with_lookback(
            df, lookback_df.unionByName(lookahead_df), columns, (self.block, *self.keys)
        )

    def with_previous(self, df: DataFrame, *names: str) -> DataFrame:
        """Add ``previous_<name>`` columns from the preceding row, across gaps of any size."""
        return self._with_neighbour(df, names, "previous", F.max_by, 1)

    def with_next(self, df: DataFrame, *names: str) -> DataFrame:
        """Add ``next_<name>`` columns from the following row, across gaps of any size."""
        return self._with_neighbour(df, names, "next", F.min_by, -1)

    def with_running(
        self,
        df: DataFrame,
        agg_fn: Callable[[str], Column],
        source_columns: Mapping[str, str],
        inclusive: bool = True,
    ) -> DataFrame:
        """Add running aggregates from the start of the series.

        ``agg_fn`` is ``sum``, ``min`` or ``max``; ``source_columns`` maps each output column to its
        input column. The current row is excluded unless ``inclusive`` is true.
        """
        df = self.blocked(df)
        names = sorted(set(source_columns.values()))
        preceding_blocks = self._along_blocks.rowsBetween(Window.unboundedPreceding, -1)
        lookback_df = (
            df.groupBy(*self.keys, self.block)
            .agg(*[agg_fn(name).alias(name) for name in names])
            .withColumns({name: agg_fn(name).over(preceding_blocks) for name in names})
        )
        # The lookback row has a null position, so it sorts first.
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        columns = {
            name: agg_fn(source).over(running_window)
            for name, source in source_columns.items()
        }
        return _compute_with_lookback(df, lookback_df, columns)

    def with_decayed_sums(
        self, df: DataFrame, decays: Mapping[str, float]
    ) -> DataFrame:
        """Replace each column ``u`` in ``decays`` with ``s[i] = decay * s[i - 1] + u[i]``.

        Within a block, the recurrence is a running sum of scaled values. The contribution of
        earlier blocks is carried forward with the same decay, so no history is truncated. Decay
        factors must be in [0, 1); fast decays use shorter blocks so scaled values cannot overflow.
        """
        decays = {name: decay for name, decay in decays.items() if decay}
        if not decays:
            return self.blocked(df)
        max_block_size = max(1, int(math.log(_MIN_BLOCK_DECAY, min(decays.values()))))
        if max_block_size < self.block_size:
            resized_series = replace(
                self, block_size=max_block_size, block="short_block"
            )
            return self.blocked(
                resized_series.with_decayed_sums(df, decays).drop(resized_series.block)
            )
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        weights = {name: F.pow(F.lit(decay), "step") for name, decay in decays.items()}
        numbered_df = self.blocked(df).withColumn(
            "step", F.row_number().over(self.window)
        )
        local_sums_df = numbered_df.withColumns(
            {
                name: F.sum(F.col(name) / weight).over(running_window) * weight
                for name, weight in weights.items()
            }
        )
        summaries = local_sums_df.groupBy(*self.keys, self.block).agg(
            F.count("*").alias("steps"),
            F.array(*[F.max_by(name, "step") for name in decays]).alias("added"),
        )
        carried_df = self.carry_decayed_sums(summaries, list(decays.values()))
        totals = {
            name: F.col(name) + F.col("carried")[index] * weight
            for index, (name, weight) in enumerate(weights.items())
        }
        # An inner join would add a filter to one side, preventing shuffle exchange reuse.
        joined_df = local_sums_df.join(carried_df, [*self.keys, self.block], "left")
        return joined_df.withColumns(totals).drop("step", "carried")

    def carry_decayed_sums(
        self, summaries: DataFrame, decays: list[float]
    ) -> DataFrame:
        """Compute ``carried``, the decayed sums just before the first row of each block.

        ``summaries`` has one row per block, with its step count in ``steps`` and its block-local
        sums, one per decay, in ``added``. Each pass of the prefix scan doubles the number of blocks
        a sum covers, until the weight of older blocks underflows a double. The number of passes
        depends only on the decays, so the cost is linear in the number of blocks.
        """
        decay_array = F.expr(f"array({', '.join(f'{value!r}D' for value in decays)})")
        steps = F.col("steps")
        block_sums = F.col("added")
        lagged = F.col("older")
        merged_sums = F.transform(
            block_sums, lambda x, i: x + lagged["added"][i] * decay_array[i] ** steps
        )
        summary = F.struct(steps, block_sums)
        cross_block_window = self._along_blocks
        for level in range(int(math.log(sys.float_info.min, max(decays))).bit_length()):
            summaries = (
                summaries.withColumn(
                    "older", F.lag(summary, 2**level).over(cross_block_window)
                )
                .withColumn(
                    "added", F.when(lagged.isNull(), block_sums).otherwise(merged_sums)
                )
                .withColumn("steps", steps + F.zeroifnull(lagged["steps"]))
            )
        initial_sums = F.array_repeat(F.lit(0.0), len(decays))
        carried_sums = F.coalesce(
            F.lag(block_sums).over(cross_block_window), initial_sums
        )
        return summaries.select(*self.keys, self.block, carried_sums.alias("carried"))

    @property
    def _along_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.block)

    def _other_columns(self, df: DataFrame) -> list[str]:
        key_columns = (*self.keys, self.block, self.position)
        return [name for name in df.columns if name not in key_columns]

    def _rows_beside(self, df: DataFrame, num_rows: int, before: bool) -> DataFrame:
        """Return the ``num_rows`` rows preceding each block, or following it if not ``before``."""
        value_columns = [self.position, *self._other_columns(df)]
        sort_fn = F.desc if before else F.asc
        boundary_window = Window.partitionBy(*self.keys, self.block).orderBy(
            sort_fn(self.position)
        )
        boundary_df = (
            df.withColumn("from_edge", F.row_number().over(boundary_window))
            .filter(F.col("from_edge") <= num_rows)
            .groupBy(*self.keys, self.block)
            .agg(F.collect_list(F.struct(*value_columns)).alias("edge"))
        )
        # Blocks are never empty, so the nearest N rows are always within the nearest N blocks.
        neighbour_window = self._along_blocks.rowsBetween(
            *((-num_rows, -1) if before else (1, num_rows))
        )
        nearest_rows = F.slice(
            F.sort_array(F.flatten("nearby"), asc=not before), 1, num_rows
        )
        neighbours_df = boundary_df.withColumn(
            "nearby", F.collect_list("edge").over(neighbour_window)
        )
        return neighbours_df.select(*self.keys, self.block, F.inline(nearest_rows))

    def _with_neighbour(
        self,
        df: DataFrame,
        names: tuple[str, ...],
        prefix: str,
        boundary_fn: Callable[[str, str], Column],
        offset: int,
    ) -> DataFrame:
        df = self.blocked(df)
        required_columns = dict.fromkeys([self.position, *names])
        boundary_df = (
            df.groupBy(*self.keys, self.block)
            .agg(
                *[
                    boundary_fn(name, self.position).alias(name)
                    for name in required_columns
                ]
            )
            .withColumn(self.block, F.lead(self.block, offset).over(self._along_blocks))
            .filter(F.isnotnull(self.block))
        )
        columns = {
            f"{prefix}_{name}": F.lag(name, offset).over(self.window) for name in names
        }
        return _compute_with_lookback(df, boundary_df, columns)


def _compute_with_lookback(
    df: DataFrame,
    lookback_df: DataFrame,
    columns: Mapping[str, Column],
    range_partition_keys: Sequence[str] = (),
) -> DataFrame:
    union_df = df.withColumn("is_lead_in", F.lit(False)).unionByName(
        lookback_df.withColumn("is_lead_in", F.lit(True)), allowMissingColumns=True
    )
    if range_partition_keys:
        union_df = union_df.repartitionByRange(*range_partition_keys)
    return (
        union_df.withColumns(dict(columns))
        .filter(~F.col("is_lead_in"))
        .drop("is_lead_in")
    )
