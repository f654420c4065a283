"""K-means clustering of symbols by volatility, turnover and trade size."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import read_bars_with_amounts
from barflow.sources.scratch import checkpointed

FEATURES = ("volatility", "log_turnover", "log_trade_value")
MIN_BARS = 30

_SEEDS = range(10)


def build_symbol_features(bars: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each traded symbol with at least ``MIN_BARS`` bars."""
    log_return = F.log(F.col("close_price") / F.col("open_price"))
    turnover = F.col("turnover")
    return (
        bars.groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.sqrt(F.avg(log_return * log_return)).alias("volatility"),
            F.sum("quote_asset_volume").alias("turnover"),
            F.sum("number_of_trades").alias("trades"),
        )
        .filter((F.col("bars") >= MIN_BARS) & (turnover > 0) & (F.col("trades") > 0))
        .select(
            "symbol",
            "volatility",
            F.log(turnover / F.col("bars")).alias("log_turnover"),
            F.log(turnover / F.col("trades")).alias("log_trade_value"),
        )
    )


def cluster_symbols(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the standardised features and add ``cluster_id`` and ``centre_distance``."""
    features = checkpointed(features)
    distinct_count, means, stddevs = features.agg(
        F.countDistinct(*FEATURES),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    if min(distinct_count, num_clusters) <= 1:
        return features.withColumns(
            {"cluster_id": F.lit(0), "centre_distance": F.lit(0.0)}
        )

    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    model = _fit_without_empty_clusters(
        feature_vectors, min(distinct_count, num_clusters)
    )
    centroid = F.lit([centre.tolist() for centre in model.clusterCenters()])[
        F.col("cluster_id")
    ]
    distance = F.sqrt(
        sum((value - centroid[i]) ** 2 for i, value in enumerate(z_scores))
    )
    return (
        model.transform(feature_vectors)
        .withColumn("centre_distance", distance)
        .drop("features")
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the warehouse's symbols into up to four clusters."""
    return cluster_symbols(
        build_symbol_features(read_bars_with_amounts(spark, data_dir))
    )


def _fit_without_empty_clusters(
    feature_vectors: DataFrame, num_clusters: int
) -> KMeansModel:
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            tol=1e-6,
            maxIter=1000,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(feature_vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"No start led to {num_clusters} clusters that all have members")
