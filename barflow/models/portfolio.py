"""Long-only minimum-variance portfolio optimisation on one-minute returns.

The covariance matrix is never materialised. As in Spark's own linear models, the returns stay
distributed, and each step multiplies the matrix by a few vectors with one entry per symbol.

Let y be the weights times the standard deviations, up to scale. The objective is to minimise
y'Ry / 2 - b'y subject to y >= 0, where R is the shrunk correlation matrix and b holds the inverse
standard deviations. Each step solves this for a surrogate of R that matches its leading factors
exactly and overestimates the remainder.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import compute_minute_returns, read_bars
from barflow.operators.lookups import join_on_symbol
from barflow.sources.scratch import cached, checkpointed

MIN_RETURNS = 30
MIN_STDDEV = 1e-12
# Scale factor for off-diagonal covariances, which keeps the problem well posed.
SHRINKAGE = 0.9
# Limits the vectors sent to each task to 64 MiB.
MAX_SYMBOLS = 1 << 18

_NUM_FACTORS = 32
_SKETCH_PASSES = 3
_TOLERANCE = 2e-4

# Maps a matrix of column vectors V to R @ V.
LinearOperator = Callable[[np.ndarray], np.ndarray]


def compute_min_variance_weights(bars: DataFrame) -> DataFrame:
    """Compute each symbol's ``weight`` and the portfolio volatility.

    Missing returns are imputed with the symbol's mean.
    """
    returns = checkpointed(
        compute_minute_returns(bars).select("symbol", "minute", "log_return")
    )
    symbol_stats = returns.groupBy("symbol").agg(
        F.count("*").alias("return_count"),
        F.avg("log_return").alias("mean"),
        F.stddev_pop("log_return").alias("deviation"),
    )
    is_eligible = (F.col("return_count") >= MIN_RETURNS) & (
        F.col("deviation") > MIN_STDDEV
    )
    eligible_symbols = (
        symbol_stats.filter(is_eligible)
        .limit(MAX_SYMBOLS + 1)
        .toArrow()
        .sort_by("symbol")
    )
    if eligible_symbols.num_rows > MAX_SYMBOLS:
        raise ValueError(f"A portfolio takes {MAX_SYMBOLS} symbols at most")

    weights, volatility = np.zeros(0), 0.0
    if eligible_symbols.num_rows:
        with cached(
            _normalize_returns_by_minute(returns, eligible_symbols)
        ) as returns_by_minute:
            inv_stddevs = 1 / eligible_symbols["deviation"].to_numpy()
            solution, product = minimise(
                lambda vectors: _multiply_by_correlation(returns_by_minute, vectors),
                inv_stddevs,
            )
        weights = solution * inv_stddevs / (solution @ inv_stddevs)
        volatility = (solution @ product) ** 0.5 / (solution @ inv_stddevs)
    weights_table = eligible_symbols.select(["symbol", "return_count"]).append_column(
        "weight", pa.array(weights)
    )
    weights_df = bars.sparkSession.createDataFrame(weights_table)
    return weights_df.withColumn("portfolio_volatility", F.lit(float(volatility)))


def minimise(
    matmul: LinearOperator, inv_stddevs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal y and R @ y, using accelerated proximal gradient with restarts."""
    factors, ridge = _sketch_low_rank(matmul, len(inv_stddevs))
    current = previous = np.zeros((2, len(inv_stddevs)))
    momentum_steps = 0
    while True:
        lookahead, lookahead_product = current + momentum_steps / (
            momentum_steps + 3
        ) * (current - previous)
        linear_term = (
            inv_stddevs
            - lookahead_product
            + ridge * lookahead
            + factors @ (factors.T @ lookahead)
        )
        solution = _minimise_surrogate(factors, ridge, linear_term)
        product = matmul(solution[:, None])[:, 0]
        # At the optimum, no symbol's marginal variance is below the portfolio variance.
        variance = solution @ product
        scale = solution @ inv_stddevs
        if (
            scale > 0
            and (product / inv_stddevs).min() * scale >= (1 - _TOLERANCE) * variance
        ):
            return solution, product
        step = solution - lookahead
        surrogate_curvature = ridge * step @ step + np.sum((factors.T @ step) ** 2)
        if step @ (product - lookahead_product) > 1.05 * surrogate_curvature:
            ridge, momentum_steps = 1.5 * ridge, 0
            continue
        should_restart = (product - inv_stddevs) @ (solution - current[0]) > 0
        previous = current
        current = np.stack([solution, product])
        momentum_steps = 0 if should_restart else momentum_steps + 1


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum-variance portfolio weights for the warehouse's symbols."""
    return compute_min_variance_weights(read_bars(spark, data_dir))


def _normalize_returns_by_minute(
    returns: DataFrame, symbol_stats: pa.Table
) -> DataFrame:
    """Centre each symbol's returns, scale to unit norm, and group by minute with symbol indices."""
    indexed_stats = symbol_stats.append_column(
        "number", pa.array(range(symbol_stats.num_rows))
    )
    returns_with_stats = join_on_symbol(
        returns, returns.sparkSession.createDataFrame(indexed_stats), "minute"
    )
    scaled_return = (
        (F.col("log_return") - F.col("mean"))
        / F.col("deviation")
        / F.sqrt("return_count")
    )
    entries = F.collect_list(F.struct("number", scaled_return.alias("score"))).alias(
        "cells"
    )
    return checkpointed(
        returns_with_stats.groupBy("minute")
        .agg(entries)
        .select("cells.number", "cells.score")
    )


def _multiply_by_correlation(
    returns_by_minute: DataFrame, vectors: np.ndarray
) -> np.ndarray:
    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vectors.shape)
        for batch in batches:
            minute_idx = batch["number"].value_parent_indices().to_numpy()
            symbol_idx, scaled_returns = (
                column.flatten().to_numpy() for column in batch.columns
            )
            for vector, total in zip(vectors.T, totals.T):
                projection = np.bincount(
                    minute_idx, scaled_returns * vector[symbol_idx]
                )
                total += np.bincount(
                    symbol_idx, scaled_returns * projection[minute_idx], len(vector)
                )
        yield pa.record_batch(
            [np.arange(totals.size), totals.ravel()], names=["cell", "value"]
        )

    partial_products = returns_by_minute.mapInArrow(
        compute_partial_products, "cell long, value double"
    )
    flat_product = (
        partial_products.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    return SHRINKAGE * flat_product.reshape(vectors.shape) + (1 - SHRINKAGE) * vectors


def _sketch_low_rank(
    matmul: LinearOperator, num_symbols: int
) -> tuple[np.ndarray, float]:
    """Return factors F and a ridge term such that FF' + ridge * I roughly upper-bounds R."""
    product = np.random.default_rng(0).normal(
        size=(num_symbols, min(num_symbols, _NUM_FACTORS))
    )
    for _ in range(_SKETCH_PASSES):
        basis = np.linalg.qr(product).Q
        product = matmul(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    return (
        product @ eigenvectors / eigenvalues * np.sqrt(eigenvalues - eigenvalues[0]),
        eigenvalues[0],
    )


def _minimise_surrogate(
    factors: np.ndarray, ridge: float, linear_term: np.ndarray
) -> np.ndarray:
    """Minimise y'(FF' + ridge * I)y / 2 - linear_term'y over y >= 0, by Newton's method on F'y."""

    def compute_solution(exposure: np.ndarray) -> np.ndarray:
        return np.maximum(linear_term - factors @ exposure, 0) / ridge

    def compute_cost(exposure: np.ndarray) -> float:
        return exposure @ exposure + ridge * np.sum(compute_solution(exposure) ** 2)

    exposure = np.zeros(factors.shape[1])
    while True:
        solution = compute_solution(exposure)
        active_loadings = factors[solution > 0]
        hessian = np.eye(len(exposure)) + active_loadings.T @ active_loadings / ridge
        step = np.linalg.solve(hessian, factors.T @ solution - exposure)
        if np.array_equal(compute_solution(exposure + step) > 0, solution > 0):
            return compute_solution(exposure + step)
        candidate = min(
            (exposure + step / 2**halvings for halvings in range(20)), key=compute_cost
        )
        if compute_cost(candidate) >= compute_cost(exposure):
            return solution
        exposure = candidate
