"""Per-symbol anomaly detection using each bar's Mahalanobis distance from a fitted baseline."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import read_bars_with_amounts, bar_start_time, taker_share
from barflow.operators.lookups import join_on_symbol
from barflow.sources.jobs import run_concurrently
from barflow.sources.scratch import (
    checkpointed,
    new_scratch_path,
    materialize_to_parquet,
)

FEATURES = ("price_move", "price_range", "turnover", "taker_share")
MIN_BARS = 30
# Flags 0.1% of normally distributed bars (0.999 chi-squared quantile, four degrees of freedom).
ANOMALY_THRESHOLD = 18.467**0.5

# Keep the model solvable when features are constant or collinear.
_MIN_STDDEV = 1e-6
_RIDGE = 1e-3
_FEATURE_INDICES = range(len(FEATURES))


def score_bars(bars: DataFrame, path: str) -> DataFrame:
    """Fit a baseline model per symbol, save the models under a new ``path``, and score all bars.

    Outliers from the initial fit are excluded from a second fit, since they would otherwise
    inflate the variance and mask each other. ``leading_feature`` is the feature with the largest
    absolute z-score. Symbols with fewer than ``MIN_BARS`` bars have ``own_model`` set to false
    and fall back to a pooled model, fitted in the same way on all symbols.
    """
    features = checkpointed(
        bars.select(
            "symbol",
            "minute",
            F.log(F.col("close_price") / F.col("open_price")).alias("price_move"),
            F.log(F.col("high_price") / F.col("low_price")).alias("price_range"),
            F.log1p("quote_asset_volume").alias("turnover"),
            taker_share().alias("taker_share"),
        )
    )
    score = F.col("anomaly_score")
    symbol_models, pooled_model = run_concurrently(
        bars.sparkSession,
        lambda args: _fit_and_save_trimmed_model(*args),
        [
            (features, MIN_BARS, f"{path}/normal_bars"),
            (features.withColumn("symbol", F.lit("")), 1, f"{path}/pooled"),
        ],
    )
    features_with_model = join_on_symbol(
        features, symbol_models, "minute", "left"
    ).withColumns(
        {
            "own_model": F.isnotnull("model"),
            "model": F.coalesce("model", pooled_model.select("model").scalar()),
        }
    )
    abs_z_scores = [
        F.struct(F.abs(f"z_{i}").alias("by"), F.lit(name).alias("name"))
        for i, name in enumerate(FEATURES)
    ]
    return _with_anomaly_score(features_with_model).select(
        "symbol",
        bar_start_time(),
        score,
        (score > ANOMALY_THRESHOLD).alias("is_unusual"),
        F.greatest(*abs_z_scores)["name"].alias("leading_feature"),
        "own_model",
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar in the warehouse on its price move, range, turnover and taker share."""
    return score_bars(
        read_bars_with_amounts(spark, data_dir), new_scratch_path(spark, "anomalies")
    )


def _fit_and_save_trimmed_model(
    features: DataFrame, min_bars: int, path: str
) -> DataFrame:
    initial_models = checkpointed(
        _fit(features).filter(F.col("model.bars") >= min_bars)
    )
    scored = _with_anomaly_score(join_on_symbol(features, initial_models, "minute"))
    return materialize_to_parquet(
        _fit(scored.filter(F.col("anomaly_score") <= ANOMALY_THRESHOLD)), path
    )


def _fit(features: DataFrame) -> DataFrame:
    """Compute each symbol's feature means, standard deviations and correlation Cholesky factor.

    Results are fields of the ``model`` struct; factor entries are named ``factor_<row>_<column>``.
    """
    stddevs = [F.greatest(F.stddev_pop(name), F.lit(_MIN_STDDEV)) for name in FEATURES]
    models = features.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.array(*map(F.avg, FEATURES)).alias("means"),
        F.array(*stddevs).alias("deviations"),
        *[
            (F.covar_pop(FEATURES[i], FEATURES[j]) / stddevs[i] / stddevs[j]).alias(
                f"correlation_{j}_{i}"
            )
            for i, j in combinations(_FEATURE_INDICES, 2)
        ],
    )
    for row in _FEATURE_INDICES:
        for column in range(row + 1):
            dot_product = sum(
                F.col(f"factor_{row}_{k}") * F.col(f"factor_{column}_{k}")
                for k in range(column)
            )
            if column == row:
                entry = F.sqrt(F.lit(1 + _RIDGE) - dot_product)
            else:
                residual = F.col(f"correlation_{row}_{column}") - dot_product
                entry = residual / F.col(f"factor_{column}_{column}")
            models = models.withColumn(f"factor_{row}_{column}", entry)
    return models.select("symbol", F.struct(*models.columns[1:]).alias("model"))


def _with_anomaly_score(features_with_model: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the norm of the features after whitening by forward substitution."""
    df = features_with_model.select("*", "model.*")
    for i, name in enumerate(FEATURES):
        z = (F.col(name) - F.col("means")[i]) / F.col("deviations")[i]
        dot_product = sum(
            F.col(f"factor_{i}_{j}") * F.col(f"own_{j}") for j in range(i)
        )
        whitened = (z - dot_product) / F.col(f"factor_{i}_{i}")
        df = df.withColumns({f"z_{i}": z, f"own_{i}": whitened})
    squared_distance = sum(F.col(f"own_{i}") ** 2 for i in _FEATURE_INDICES)
    return df.withColumn("anomaly_score", F.sqrt(squared_distance))
