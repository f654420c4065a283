"""Pairwise sums over the minutes that two symbols share, computed as tiled matrix products.

A self-join of returns on minute would produce one row per pair and minute. Instead, symbols are
hashed into tiles, and each task multiplies the matrices of two tiles for one week. Weekly results
are summed as one array per symbol and partner tile, so a pair is only materialised as a row if the
caller keeps it. No task holds more than one week of data for two tiles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.numbers import floor_div
from barflow.functions.times import MINUTES_PER_DAY
from barflow.operators.spreading import repartition_across_cores
from barflow.sources.scratch import checkpointed

SYMBOLS_PER_TILE = 256

# Maps two symbol-by-minute matrices, with NaN for missing values, to one symbol-by-symbol matrix
# per required sum.
MeasureFn = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]
# Maps a symbol, its partner symbols and the totals (one array per sum) to result rows.
FinalizeFn = Callable[[str, np.ndarray, np.ndarray], pd.DataFrame]

_WEEK_DDL = "symbol string, tile int, partners array<string>, sums array<double>"


def pack_daily_returns(returns: DataFrame) -> DataFrame:
    """Collect time-ordered ``minutes`` and ``returns`` arrays per symbol and day, and checkpoint."""
    minute_of_day = (F.col("minute") % MINUTES_PER_DAY).cast("short").alias("minute")
    return checkpointed(
        returns.groupBy("symbol", "day")
        .agg(
            F.sort_array(F.collect_list(F.struct(minute_of_day, "log_return"))).alias(
                "series"
            )
        )
        .select(
            "symbol",
            "day",
            F.col("series.minute").alias("minutes"),
            F.col("series.log_return").alias("returns"),
        )
    )


def compute_pairwise_sums(
    packed_df: DataFrame,
    symbol_count: int,
    measure_fn: MeasureFn,
    finalize_fn: FinalizeFn,
    schema: str,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Sum ``measure_fn`` over the output of ``pack_daily_returns``, then apply ``finalize_fn``.

    Each unordered pair with data in a common week is processed once, including self-pairs.
    """
    num_tiles = max(1, math.ceil(symbol_count / symbols_per_tile))

    def multiply_tiles(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        low_tile, high_tile, _ = key
        symbols, partners = (
            np.unique(pdf.symbol[pdf.tile == tile]) for tile in (low_tile, high_tile)
        )
        sums = sum(
            np.stack(
                measure_fn(_as_matrix(day_pdf, symbols), _as_matrix(day_pdf, partners)),
                axis=-1,
            )
            for _, day_pdf in pdf.groupby("day")
        )
        start_indices = (
            range(len(symbols)) if low_tile == high_tile else [0] * len(symbols)
        )
        return pd.DataFrame(
            (symbol, high_tile, partners[start:], row[start:].ravel())
            for symbol, row, start in zip(symbols, sums, start_indices)
            if start < len(partners)
        )

    def merge_weekly_sums(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        totals = None
        for batch in batches:
            partners = np.concatenate(batch.partners.to_numpy())
            sums = np.concatenate(batch.sums.to_numpy()).reshape(len(partners), -1)
            totals = (
                pd.concat([totals, pd.DataFrame(sums, partners)]).groupby(level=0).sum()
            )
        yield finalize_fn(key[0], totals.index.to_numpy(), totals.to_numpy().T)

    tile_pairs_df = (
        packed_df.withColumn("tile", F.pmod(F.hash("symbol"), F.lit(num_tiles)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .withColumn("week", floor_div(F.col("day"), 7))
    )
    group_keys = ("low", "high", "week")
    weekly_df = (
        repartition_across_cores(tile_pairs_df, *group_keys)
        .groupBy(*group_keys)
        .applyInPandas(multiply_tiles, _WEEK_DDL)
    )
    return weekly_df.groupBy("symbol", "tile").applyInPandas(merge_weekly_sums, schema)


def _as_matrix(day_pdf: pd.DataFrame, symbols: np.ndarray) -> np.ndarray:
    matrix = np.full((len(symbols), MINUTES_PER_DAY), np.nan)
    for row_index, series in zip(
        pd.Index(symbols).get_indexer(day_pdf.symbol), day_pdf.itertuples()
    ):
        if row_index >= 0:
            matrix[row_index, series.minutes] = series.returns
    return matrix
