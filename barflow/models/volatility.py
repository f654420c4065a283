"""Per-symbol GARCH(1,1) models, fitted without loading a symbol's full history into one task.

Let z be a squared return divided by the symbol's mean squared return. The model variance on that
scale is ``1 + alpha * state``, where ``state = beta * previous state + (previous z - 1)``. The
state is an exponentially decayed sum, so its value at the start of each day can be precomputed for
every beta on a fixed grid. Each day then contributes to the loss independently. The loss is
evaluated on a coarse grid first, then on progressively finer grids around the best candidates.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators.bars import BARS, compute_minute_returns, read_bars
from barflow.operators.lookups import join_on_symbol
from barflow.operators.pair_sums import pack_daily_returns
from barflow.operators.ranking import top_n_per_group
from barflow.operators.spreading import repartition_across_cores
from barflow.sources.scratch import checkpointed

MIN_RETURNS = 50
# Upper bound on alpha + beta, with a margin so that rounding error cannot exceed the limit.
MAX_PERSISTENCE = 0.999 - 1e-12

# Fractions from 0 to 1, denser at both ends, where the loss is steep. A grid point is a pair of
# them: beta as a fraction of MAX_PERSISTENCE, and alpha as a fraction of the remainder.
_GRID_FRACTIONS = np.r_[0.0, 1 / (1 + np.exp(-np.linspace(-9, 9, 383))), 1.0]
_GRID_SIZE = len(_GRID_FRACTIONS)
_BETAS = MAX_PERSISTENCE * _GRID_FRACTIONS
# Each pass evaluates points `stride` apart, within `reach` of the previous pass's best points.
_SEARCH_PASSES = (
    {"stride": 16, "reach": _GRID_SIZE},
    {"stride": 4, "reach": 16},
    {"stride": 1, "reach": 4},
)
_TOP_K_POINTS = 6

_PER_SYMBOL_COLUMNS = ["symbol", "return_count", "mean_square"]
_PER_POINT_COLUMNS = ["point", "alpha", "beta", "loss", "variance"]
_LOSSES_DDL = (
    "symbol string, return_count bigint, mean_square double, day bigint, point array<bigint>, "
    "alpha array<double>, beta array<double>, loss array<double>, variance array<double>"
)


def fit_garch(bars: DataFrame) -> DataFrame:
    """Return each symbol's fitted ``alpha`` and ``beta``, loss and next-minute volatility."""
    daily_inputs = _prepare_daily_inputs(bars)
    coarse_pass, *refinement_passes = _SEARCH_PASSES
    losses = _compute_total_losses(
        daily_inputs.withColumn("around", F.lit([0])), **coarse_pass
    )
    for refinement_pass in refinement_passes:
        best_points = checkpointed(
            top_n_per_group(losses, ["symbol"], ["loss", "point"], _TOP_K_POINTS)
            .groupBy("symbol")
            .agg(F.collect_list("point").alias("around"))
        )
        losses = _compute_total_losses(
            join_on_symbol(daily_inputs, best_points, spread_by="day"),
            **refinement_pass,
        )
    mean_square = F.col("mean_square")
    return top_n_per_group(losses, ["symbol"], ["loss", "point"], 1).select(
        *_PER_SYMBOL_COLUMNS,
        "alpha",
        "beta",
        (F.col("loss") / F.col("return_count") + F.log(mean_square)).alias("fit_loss"),
        F.sqrt(mean_square * F.col("next_variance")).alias("next_volatility"),
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute volatility for the warehouse's symbols using GARCH(1,1)."""
    return fit_garch(read_bars(spark, data_dir))


def _prepare_daily_inputs(bars: DataFrame) -> DataFrame:
    """Compute ``z`` and each beta's initial state (``carried``) per symbol and day."""
    join_keys = ["symbol", "day"]
    packed_returns = pack_daily_returns(compute_minute_returns(bars))
    sum_of_squares = F.aggregate("returns", F.lit(0.0), lambda acc, x: acc + x * x)
    symbol_window = Window.partitionBy("symbol")
    return_stats = (
        packed_returns.select(
            *join_keys,
            F.size("returns").alias("steps"),
            sum_of_squares.alias("squares"),
        )
        .withColumn("return_count", F.sum("steps").over(symbol_window))
        .withColumn(
            "mean_square", F.sum("squares").over(symbol_window) / F.col("return_count")
        )
        .where((F.col("return_count") >= MIN_RETURNS) & (F.col("mean_square") > 0))
    )
    z = F.transform("returns", lambda x: x * x / F.col("mean_square"))
    scaled = repartition_across_cores(
        packed_returns.join(return_stats, join_keys), *join_keys
    ).select(*_PER_SYMBOL_COLUMNS, "day", "steps", z.alias("z"))
    increments = scaled.select(
        *join_keys, "steps", _daily_state_increment(F.col("z")).alias("added")
    )
    initial_states = BARS.carry_decayed_sums(increments, _BETAS.tolist())
    return checkpointed(scaled.join(initial_states, join_keys))


def _daily_state_increment(z: Column) -> Column:
    """Compute the end-of-day state for each beta, assuming an initial state of zero."""

    @F.pandas_udf("array<double>")
    def compute_increments(z_arrays: pd.Series) -> pd.Series:
        decay_weights = np.vander(_BETAS, z_arrays.map(len).max())
        return z_arrays.map(
            lambda z_values: decay_weights[:, -len(z_values) :] @ (z_values - 1)
        )

    return compute_increments(z)


def _compute_total_losses(
    daily_inputs: DataFrame, stride: int, reach: int
) -> DataFrame:
    """Compute the loss over all days and the next-minute variance per symbol and grid point."""

    def compute_batch_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [
                _compute_daily_losses(
                    row.z, row.carried, _select_nearby_points(row.around, stride, reach)
                )
                for row in batch.itertuples()
            ]
            yield batch[[*_PER_SYMBOL_COLUMNS, "day"]].join(
                pd.DataFrame(results, columns=_PER_POINT_COLUMNS)
            )

    return (
        daily_inputs.mapInPandas(compute_batch_losses, _LOSSES_DDL)
        .select(
            *_PER_SYMBOL_COLUMNS, "day", F.inline(F.arrays_zip(*_PER_POINT_COLUMNS))
        )
        .groupBy(*_PER_SYMBOL_COLUMNS, "point", "alpha", "beta")
        .agg(
            F.sum("loss").alias("loss"),
            F.max_by("variance", "day").alias("next_variance"),
        )
    )


def _select_nearby_points(centres: np.ndarray, stride: int, reach: int) -> np.ndarray:
    mask = np.zeros((_GRID_SIZE, _GRID_SIZE), dtype=bool)
    for centre in zip(*np.divmod(centres, _GRID_SIZE)):
        mask[tuple(slice(max(0, i - reach), i + reach + 1, stride) for i in centre)] = (
            True
        )
    # Beta has no effect when alpha is 0, so only one such point needs evaluating.
    mask[1:, 0] = False
    return np.flatnonzero(mask)


def _compute_daily_losses(
    z: np.ndarray, initial_states: np.ndarray, grid_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute one day's ``_PER_POINT_COLUMNS``, one beta at a time for CPU cache locality."""
    beta_idx, alpha_idx = np.divmod(grid_points, _GRID_SIZE)
    beta = _BETAS[beta_idx]
    alpha = (MAX_PERSISTENCE - beta) * _GRID_FRACTIONS[alpha_idx]
    loss, next_variance = np.empty((2, len(grid_points)))
    unique_beta_idx = np.unique(beta_idx)
    for i, state in zip(
        unique_beta_idx,
        _scan_variance_state(
            z, _BETAS[unique_beta_idx], initial_states[unique_beta_idx]
        ),
    ):
        beta_mask = beta_idx == i
        variance = 1 + np.outer(alpha[beta_mask], state[:-1])
        loss[beta_mask] = np.log(variance).sum(axis=1) + (1 / variance) @ z
        next_variance[beta_mask] = 1 + alpha[beta_mask] * state[-1]
    return grid_points, alpha, beta, loss, next_variance


def _scan_variance_state(
    z: np.ndarray, betas: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Compute each beta's state before every return and after the last, using a prefix scan."""
    state = np.column_stack([initial_states, np.tile(z - 1, (len(betas), 1))])
    shift = 1
    while shift <= len(z):
        state[:, shift:] += betas[:, None] ** shift * state[:, :-shift]
        shift *= 2
    return state
