"""Pairwise correlations of minute returns, and groups of correlated symbols."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import compute_minute_returns, read_bars
from barflow.operators.components import find_connected_components
from barflow.operators.pair_sums import (
    SYMBOLS_PER_TILE,
    pack_daily_returns,
    compute_pairwise_sums,
)
from barflow.sources.scratch import checkpointed

MIN_OVERLAP_MINUTES = 30

# A variance below this fraction of the mean square is treated as rounding error on constant data.
_VARIANCE_TOLERANCE = 1e-12


def find_correlated_pairs(
    bars: DataFrame, threshold: float = 0.5, tile_symbols: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Return pairs whose absolute Pearson correlation over shared minutes meets ``threshold``."""

    def filter_pairs(
        symbol: str, partners: np.ndarray, moments: np.ndarray
    ) -> pd.DataFrame:
        count = moments[0]
        correlation = _pearson(*moments)
        mask = (count >= MIN_OVERLAP_MINUTES) & (np.abs(correlation) >= threshold)
        mask &= partners != symbol
        return pd.DataFrame(
            {
                "symbol": symbol,
                "partner": partners[mask],
                "shared_minutes": count[mask].astype(np.int64),
                "correlation": correlation[mask],
            }
        )

    packed_returns = pack_daily_returns(compute_minute_returns(bars))
    symbol_count = packed_returns.agg(F.approx_count_distinct("symbol")).first()[0]
    schema = "symbol string, partner string, shared_minutes bigint, correlation double"
    return compute_pairwise_sums(
        packed_returns,
        symbol_count,
        _compute_pairwise_moments,
        filter_pairs,
        schema,
        tile_symbols,
    ).select(
        F.least("symbol", "partner").alias("symbol_a"),
        F.greatest("symbol", "partner").alias("symbol_b"),
        "shared_minutes",
        "correlation",
    )


def group_correlated_symbols(bars: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Group symbols into connected components, using strong positive correlations as edges."""
    edges = checkpointed(
        find_correlated_pairs(bars, threshold)
        .where(F.col("correlation") > 0)
        .select("symbol_a", "symbol_b")
    )
    degrees = (
        edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("link_count"))
    )
    components = find_connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = components.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        bars.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .join(degrees, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .select("symbol", "group_symbol", "group_size", "link_count")
        .fillna({"group_size": 1, "link_count": 0})
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs whose returns have a strong positive or negative correlation."""
    return find_correlated_pairs(read_bars(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked directly or transitively by strong positive correlations."""
    return group_correlated_symbols(read_bars(spark, data_dir))


def _compute_pairwise_moments(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right.T)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right.T)
    return [
        has_x @ has_y,
        x @ has_y,
        has_x @ y,
        (x * x) @ has_y,
        has_x @ (y * y),
        x @ y,
    ]


def _pearson(count, sum_x, sum_y, sum_xx, sum_yy, sum_xy) -> np.ndarray:
    """Compute Pearson correlations from sums, returning NaN where either series is constant."""
    scaled_var_x = count * sum_xx - sum_x**2
    scaled_var_y = count * sum_yy - sum_y**2
    has_variance = (scaled_var_x > _VARIANCE_TOLERANCE * count * sum_xx) & (
        scaled_var_y > _VARIANCE_TOLERANCE * count * sum_yy
    )
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan))
    return np.clip((count * sum_xy - sum_x * sum_y) / denominator, -1, 1)
