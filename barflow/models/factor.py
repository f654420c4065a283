"""Market factor estimation using the first principal component of all symbols' returns.

The symbol-by-symbol matrix is never materialised. Instead, the eigenvector is computed
iteratively as a DataFrame with one row per symbol.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators.bars import compute_minute_returns, read_bars
from barflow.operators.lookups import join_on_symbol, estimate_size_bytes
from barflow.operators.pair_sums import pack_daily_returns
from barflow.sources.scratch import checkpointed

MIN_RETURNS = 30

_TOLERANCE = 5e-5


def compute_factor_loadings(bars: DataFrame) -> DataFrame:
    """Compute each symbol's factor ``loading`` and the factor's explained variance ratio."""
    packed_returns = pack_daily_returns(compute_minute_returns(bars))
    symbol_stats = checkpointed(
        packed_returns.select("symbol", F.explode("returns").alias("value"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("deviation"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter((F.col("return_count") >= MIN_RETURNS) & F.col("varies"))
    )
    # A standardised series has a sum of squares equal to its length.
    symbol_count, trace = symbol_stats.agg(F.count("*"), F.sum("return_count")).first()
    return_counts = symbol_stats.select("symbol", "return_count")
    if not symbol_count:
        return return_counts.withColumns(
            {"loading": F.lit(0.0), "explained_share": F.lit(0.0)}
        )

    z_scores = F.transform(
        "returns", lambda x: (x - F.col("mean")) / F.col("deviation")
    )
    standardised = join_on_symbol(packed_returns, symbol_stats, spread_by="day").select(
        "symbol", "day", "minutes", z_scores.alias("returns")
    )
    eigenvalue, loadings = _compute_leading_eigenvector(
        checkpointed(standardised), return_counts
    )
    return return_counts.join(loadings, "symbol").withColumn(
        "explained_share", F.lit(eigenvalue / trace)
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market factor loadings for the warehouse's symbols."""
    return compute_factor_loadings(read_bars(spark, data_dir))


def _compute_leading_eigenvector(
    packed_returns: DataFrame, symbols: DataFrame
) -> tuple[float, DataFrame]:
    """Find the leading eigenpair with Knyazev's LOBPCG, using one matrix-vector product per step.

    Each step takes the linear combination of the ``estimate``, its ``residual`` and the previous
    ``change`` that maximises the Rayleigh quotient, until the residual is within tolerance. The
    column ``m_<name>`` holds the product of the matrix and the vector ``<name>``.
    """
    # Use a non-uniform initial vector so symmetry cannot make it orthogonal to the eigenvector.
    state = symbols.select("symbol", (1 + F.hash("symbol") / 2.0**31).alias("residual"))
    vector_bytes = estimate_size_bytes(state)
    basis = ["residual"]
    while True:
        state = checkpointed(_with_matrix_product(packed_returns, state, vector_bytes))
        eigenvalue, residual_norm, weights = _solve_rayleigh_ritz(state, basis)
        if residual_norm <= _TOLERANCE * eigenvalue:
            return eigenvalue, state.select(
                "symbol", _linear_combination(weights, "").alias("loading")
            )
        update_weights = {
            name: weight for name, weight in weights.items() if name != "estimate"
        }
        state = state.select(
            "symbol",
            *[
                _linear_combination(weights, prefix).alias(f"{prefix}estimate")
                for prefix in ("", "m_")
            ],
            *[
                _linear_combination(update_weights, prefix).alias(f"{prefix}change")
                for prefix in ("", "m_")
            ],
        ).withColumn("residual", F.col("m_estimate") - eigenvalue * F.col("estimate"))
        basis = ["residual", "estimate", "change"][: len(basis) + 1]


def _with_matrix_product(
    packed_returns: DataFrame, state: DataFrame, vector_bytes: int
) -> DataFrame:
    """Add ``m_residual``, the product of the matrix and ``residual``, to ``state``.

    Each per-minute window partition holds at most one row per symbol.
    """
    vector = state.select("symbol", "residual")
    exploded_returns = join_on_symbol(
        packed_returns, vector, spread_by="day", known_bytes=vector_bytes
    ).select("symbol", "day", "residual", F.inline(F.arrays_zip("minutes", "returns")))
    factor_score = F.sum(F.col("returns") * F.col("residual")).over(
        Window.partitionBy("day", "minutes")
    )
    product_terms = exploded_returns.select(
        "symbol", (F.col("returns") * factor_score).alias("m_residual")
    )
    combined = state.unionByName(product_terms, allowMissingColumns=True)
    return combined.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in combined.columns[1:]]
    )


def _solve_rayleigh_ritz(
    state: DataFrame, basis: list[str]
) -> tuple[float, float, dict[str, float]]:
    """Return the largest Rayleigh quotient in the span of ``basis``, its residual norm and weights.

    The weights define a unit vector whose entries have a non-negative sum.
    """
    operands = [*basis, *[f"m_{name}" for name in basis], "1"]
    basis_size = len(basis)
    index_pairs = list(combinations_with_replacement(range(len(operands)), 2))
    dot_products = state.selectExpr(
        [f"sum({operands[i]} * {operands[j]})" for i, j in index_pairs]
    ).first()
    gram = np.zeros((len(operands), len(operands)))
    rows, columns = zip(*index_pairs)
    gram[rows, columns] = gram[columns, rows] = dot_products
    basis_gram = gram[:basis_size, :basis_size]
    projected = gram[:basis_size, basis_size:-1]

    norms = np.sqrt(np.diag(basis_gram))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram / np.outer(norms, norms))
    is_independent = gram_eigvals > 1e-12
    orthonormal = (
        gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
        / norms[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    weights = orthonormal @ eigenvectors[:, -1]
    weights *= -1 if weights @ gram[:basis_size, -1] < 0 else 1
    squared_residual = (
        weights @ gram[basis_size:-1, basis_size:-1] @ weights - eigenvalues[-1] ** 2
    )
    return (
        float(eigenvalues[-1]),
        max(0, squared_residual) ** 0.5,
        dict(zip(basis, weights.tolist())),
    )


def _linear_combination(weights: dict[str, float], prefix: str) -> Column:
    return sum(F.col(f"{prefix}{name}") * weight for name, weight in weights.items())
