"""Tests that compare the models with brute-force fits and check their accuracy on held-out bars."""

import json
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from barflow.models import anomalies, clusters
from barflow.models.direction import train_and_classify
from barflow.models.factor import compute_factor_loadings
from barflow.models.next_close import train_and_forecast
from barflow.models.portfolio import minimise, minimum_variance_portfolio
from barflow.models.volatility import volatility_forecast
from barflow.operators.bars import read_bars, read_bars_with_amounts
from tests.support.comparing import sql_rows

BAR_KEY = ["symbol", "kline_start_time"]


def sql_to_pandas(data_dir: str, view_name: str) -> pd.DataFrame:
    query = f"SELECT * FROM {view_name} ORDER BY symbol, kline_start_time"
    return pd.DataFrame(sql_rows(data_dir, view_name, query))


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return pd.DataFrame(df.toArrow().to_pylist()).sort_values(
        list(sort_cols), ignore_index=True
    )


def split_train_test_pairs(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split bar pairs chronologically into train and test sets, keyed by the first bar's start time."""
    start_times = sql_to_pandas(data_dir, "bars").kline_start_time
    pairs = sql_to_pandas(data_dir, "returns").rename(
        columns={"earlier_move": "x", "log_return": "y"}
    )
    pairs["kline_start_time"] -= pd.Timedelta(minutes=1)
    is_train = (
        pairs.kline_start_time
        < start_times.min() + (start_times.max() - start_times.min()) * 4 / 5
    )
    return pairs[is_train], pairs[~is_train].reset_index(drop=True)


def read_test_scores(output_dir: Path) -> dict:
    return json.loads(
        "".join(path.read_text() for path in output_dir.glob("test_scores/*.json"))
    )


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def compute_garch_losses(
    returns: np.ndarray, alpha, beta
) -> tuple[np.ndarray, np.ndarray]:
    mean_square = np.mean(returns**2)
    variance = np.full(np.shape(alpha), mean_square)
    total_loss = 0.0
    for log_return in returns:
        total_loss = total_loss + np.log(variance) + log_return**2 / variance
        variance = (
            (1 - alpha - beta) * mean_square + alpha * log_return**2 + beta * variance
        )
    return total_loss / len(returns), variance


def test_next_close_forecasts_match_least_squares_fit_on_training_pairs(
    spark, data_dir, tmp_path
):
    train, test = split_train_test_pairs(data_dir)
    sums = train.assign(xy=train.x * train.y, xx=train.x**2, pairs=1)
    sums = sums.groupby("symbol")[["xy", "xx", "pairs"]].sum().query("pairs >= 30")
    test = test.join(
        (sums.xy / sums.xx).fillna(0).rename("slope"), on="symbol", how="inner"
    )

    result = to_sorted_pandas(
        train_and_forecast(read_bars(spark, data_dir), str(tmp_path)), *BAR_KEY
    )

    assert result[BAR_KEY].values.tolist() == test[BAR_KEY].values.tolist()
    np.testing.assert_array_equal(result.next_close, test.close_price)
    expected = test.earlier_close * np.exp(test.slope * test.x)
    np.testing.assert_allclose(result.predicted_close, expected, rtol=1e-12)
    assert read_test_scores(tmp_path) == {
        "test_pairs": len(test),
        "model_mse": pytest.approx(((test.y - test.slope * test.x) ** 2).mean()),
        "no_change_mse": pytest.approx((test.y**2).mean()),
    }


def test_classifier_scores_all_test_bars_and_meets_baseline_auc(
    spark, data_dir, tmp_path
):
    _, test = split_train_test_pairs(data_dir)
    bars_df = read_bars_with_amounts(spark, data_dir)

    result = to_sorted_pandas(train_and_classify(bars_df, str(tmp_path)), *BAR_KEY)

    assert result[BAR_KEY].values.tolist() == test[BAR_KEY].values.tolist()
    assert result.went_up.tolist() == (test.close_price > test.earlier_close).tolist()
    assert result.up_probability.between(0, 1).all()
    auc = roc_area(result.up_probability, result.went_up)
    assert read_test_scores(tmp_path)["roc_area"] == pytest.approx(auc, abs=1e-3)
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numFeatures == 2
    if len(result) >= 500:
        assert auc >= roc_area(test.x, result.went_up)
        assert result.up_probability.mean() == pytest.approx(
            result.went_up.mean(), abs=0.1
        )


def test_garch_loss_is_within_tolerance_of_grid_search(spark, data_dir):
    returns_by_symbol = {
        symbol: group.log_return.to_numpy()
        for symbol, group in sql_to_pandas(data_dir, "returns").groupby("symbol")
        if len(group) >= 50 and group.log_return.any()
    }
    beta, alpha_fraction = np.meshgrid(
        0.999 * (1 - np.linspace(0, 1, 150) ** 2), np.linspace(0, 1, 150)
    )

    fits = volatility_forecast(spark, data_dir).collect()

    assert sorted(fit.symbol for fit in fits) == sorted(returns_by_symbol)
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        loss, variance = compute_garch_losses(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.return_count == len(returns)
        assert (fit.fit_loss, fit.next_volatility) == pytest.approx(
            (loss, variance**0.5), rel=1e-9
        )
        assert (
            loss
            <= compute_garch_losses(returns, (0.999 - beta) * alpha_fraction, beta)[
                0
            ].min()
            + 0.0005
        )


def test_loadings_are_the_leading_eigenvector(spark, data_dir):
    returns = sql_to_pandas(data_dir, "returns").pivot(
        index="kline_start_time", columns="symbol", values="log_return"
    )
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    z_scores = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    gram_matrix = z_scores.T @ z_scores
    max_eigenvalue = np.linalg.eigvalsh(gram_matrix)[-1]

    result = to_sorted_pandas(
        compute_factor_loadings(read_bars(spark, data_dir)), "symbol"
    )

    loadings = result.loading.to_numpy()
    assert dict(zip(result.symbol, result.return_count)) == returns.count().to_dict()
    assert np.linalg.norm(loadings) == pytest.approx(1) and loadings.sum() >= 0
    assert (
        np.linalg.norm(gram_matrix @ loadings - max_eigenvalue * loadings)
        <= 1e-4 * max_eigenvalue
    )
    np.testing.assert_allclose(
        result.explained_share, max_eigenvalue / gram_matrix.trace(), rtol=1e-6
    )


def test_finds_leading_factor_when_eigenvalues_are_nearly_equal(spark):
    # Synthetic data: two pairs of identical series, with 101 and 100 returns over disjoint periods.
    closes = np.random.default_rng(0).uniform(1, 2, 300).tolist()
    minutes_by_symbol = {
        "A": range(102),
        "B": range(102),
        "C": range(199, 300),
        "D": range(199, 300),
    }
    rows = [
        (symbol, minute, closes[minute])
        for symbol, minutes in minutes_by_symbol.items()
        for minute in minutes
    ]
    bars_df = spark.createDataFrame(
        rows, "symbol string, minute long, close_price double"
    )

    result = to_sorted_pandas(compute_factor_loadings(bars_df), "symbol")

    np.testing.assert_allclose(result.loading, [0.5**0.5] * 2 + [0] * 2, atol=0.01)
    np.testing.assert_allclose(result.explained_share, 202 / 402, rtol=1e-6)


def test_minimum_variance_portfolio_satisfies_optimality_conditions(spark, data_dir):
    returns = sql_to_pandas(data_dir, "returns").pivot(
        index="kline_start_time", columns="symbol", values="log_return"
    )
    returns = returns.loc[:, (returns.count() >= 30) & (returns.std(ddof=0) > 1e-12)]
    centred = ((returns - returns.mean()) / returns.count() ** 0.5).fillna(0).to_numpy()
    covariance = centred.T @ centred * (0.9 + 0.1 * np.eye(returns.shape[1]))

    result = to_sorted_pandas(minimum_variance_portfolio(spark, data_dir), "symbol")

    weights = result.weight.to_numpy()
    variance = weights @ covariance @ weights
    assert dict(zip(result.symbol, result.return_count)) == returns.count().to_dict()
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert (covariance @ weights).min() >= 0.999 * variance
    np.testing.assert_allclose(result.portfolio_volatility, variance**0.5, rtol=1e-9)


@pytest.mark.parametrize(
    ("symbols", "minutes", "products"),
    [(1, 40, 5), (5, 40, 5), (400, 1000, 35), (300, 50, 60)],
)
def test_portfolio_solver_converges_within_matvec_limit(symbols, minutes, products):
    rng = np.random.default_rng(symbols)
    returns = rng.normal(size=(minutes, 4)) @ rng.normal(0.5, size=(4, symbols))
    returns += rng.normal(size=returns.shape)
    returns /= np.linalg.norm(returns, axis=0)
    matrix = 0.9 * returns.T @ returns + 0.1 * np.eye(symbols)
    targets = rng.lognormal(0, 2, symbols)
    matvec = Mock(wraps=matrix.dot)

    solution, product = minimise(matvec, targets)

    assert (product / targets).min() * (solution @ targets) >= 0.999 * (
        solution @ product
    )
    assert solution.min() >= 0 and matvec.call_count < products


def test_assigns_each_symbol_to_nearest_centroid(spark, data_dir):
    features = sql_rows(
        data_dir,
        "bars_with_amounts",
        """SELECT sqrt(avg(ln(close_price / open_price) ** 2)), ln(avg(quote_asset_volume)),
            ln(sum(quote_asset_volume) / sum(number_of_trades))
        FROM bars_with_amounts GROUP BY symbol
        HAVING count(*) >= 30 AND sum(quote_asset_volume) > 0 AND sum(number_of_trades) > 0
        ORDER BY symbol""",
    )
    points = pd.DataFrame(features)

    result = to_sorted_pandas(clusters.symbol_clusters(spark, data_dir), "symbol")

    np.testing.assert_allclose(result[list(clusters.FEATURES)], points)
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert distances.argmin(axis=1).tolist() == result.cluster_id.tolist()
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-9)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    features_df = spark.range(9).selectExpr("string(id)", "1D", "id % 2D", "0D")
    result = clusters.cluster_symbols(
        features_df.toDF("symbol", *clusters.FEATURES)
    ).collect()

    assert {(row.cluster_id, round(row.centre_distance, 9)) for row in result} == {
        (0, 0),
        (1, 0),
    }


def test_anomaly_scores_match_mahalanobis_distances_from_trimmed_fit(spark, data_dir):
    def compute_mahalanobis(
        points: pd.DataFrame, reference: pd.DataFrame
    ) -> np.ndarray:
        stddevs = reference.std(ddof=0).clip(lower=1e-6).to_numpy()
        correlations = reference.cov(ddof=0).to_numpy() / np.outer(stddevs, stddevs)
        np.fill_diagonal(correlations, 1.001)
        z = (points - reference.mean()).to_numpy() / stddevs
        return np.sqrt((z @ np.linalg.inv(correlations) * z).sum(axis=1))

    bars = sql_to_pandas(data_dir, "bars_with_amounts")
    taker_buy_ratio = (
        bars.taker_buy_quote_asset_volume / bars.quote_asset_volume.replace(0, np.nan)
    )
    price_features = np.log(bars.close_price / bars.open_price), np.log(
        bars.high_price / bars.low_price
    )
    volume_features = np.log1p(bars.quote_asset_volume), taker_buy_ratio.fillna(
        0.5
    ).clip(upper=1)
    expected = pd.Series(np.nan, bars.index)
    all_points = pd.concat([*price_features, *volume_features], axis=1)
    for _, points in all_points.groupby(bars.symbol):
        train_points = points if len(points) >= anomalies.MIN_BARS else all_points
        inliers = train_points[
            compute_mahalanobis(train_points, train_points)
            <= anomalies.ANOMALY_THRESHOLD
        ]
        expected[points.index] = compute_mahalanobis(points, inliers)

    result = to_sorted_pandas(anomalies.bar_anomaly_scores(spark, data_dir), *BAR_KEY)

    np.testing.assert_allclose(
        result.anomaly_score, expected, rtol=1e-6, equal_nan=False
    )
    assert set(result.own_model) == {True, False}


def test_injected_spike_is_flagged_as_turnover_anomaly(spark, sample_dir, tmp_path):
    bars_df = read_bars_with_amounts(spark, sample_dir)
    spike_minute = bars_df.agg(F.percentile_approx("minute", 0.5)).first()[0]
    # Synthetic data: inject an extreme turnover value for every symbol in a single minute.
    turnover = F.when(F.col("minute") == spike_minute, 1e200).otherwise(
        F.col("quote_asset_volume")
    )

    scores_df = anomalies.score_bars(
        bars_df.withColumn("quote_asset_volume", turnover), str(tmp_path)
    )

    result = to_sorted_pandas(scores_df, *BAR_KEY)
    is_spike = result.kline_start_time == pd.Timestamp(spike_minute, unit="m")
    assert set(result[is_spike].leading_feature) == {"turnover"}
    assert (
        result[is_spike].is_unusual.all() and result[~is_spike].is_unusual.mean() < 0.1
    )
