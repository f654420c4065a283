"""A single classifier across all symbols that predicts whether the next minute closes higher."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.models.examples import report_metrics, split_train_test_by_time
from barflow.operators.bars import read_bars_with_amounts, bar_start_time, taker_share
from barflow.sources.scratch import checkpointed, new_scratch_path

# A typical one-minute return. Larger returns are compressed so outliers do not dominate the fit.
_MOVE_SCALE = 0.001


def train_and_classify(bars: DataFrame, path: str) -> DataFrame:
    """Fit a logistic regression on earlier bars, save it under ``path``, and score later bars.

    The features are the bar's open-to-close log return and its taker buy share. Reports ROC AUC
    on the test set. If the training set is empty, every probability defaults to 0.5.
    """
    train, test = split_train_test_by_time(
        bars.withColumn("taker_share", taker_share()), "taker_share"
    )
    train = checkpointed(_with_features(train).select("features", "label"))
    predictions = _with_features(test).withColumn("up_probability", F.lit(0.5))
    if not train.isEmpty():
        model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
            train
        )
        model.save(f"{path}/model")
        up_probability = vector_to_array(F.col("probability"))[1]
        predictions = model.transform(predictions).withColumn(
            "up_probability", up_probability
        )

    predictions = checkpointed(
        predictions.select("symbol", "minute", "label", "up_probability")
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="up_probability").evaluate(
        predictions
    )
    metrics = predictions.agg(
        F.count("*").alias("test_examples"), F.lit(roc_auc).alias("roc_area")
    )
    report_metrics(metrics, path)
    went_up = (F.col("label") == 1).alias("went_up")
    return predictions.select("symbol", bar_start_time(), went_up, "up_probability")


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of the time range and predict ``up_probability`` for the rest."""
    bars = read_bars_with_amounts(spark, data_dir)
    return train_and_classify(bars, new_scratch_path(spark, "direction"))


def _with_features(pairs: DataFrame) -> DataFrame:
    features = F.array(F.asinh(F.col("move") / _MOVE_SCALE), F.col("taker_share") - 0.5)
    label = (F.col("next_close") > F.col("close_price")).cast("double")
    # Declaring both classes lets the fit succeed on data in which only one of them occurs.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return pairs.select(
        "symbol",
        "minute",
        array_to_vector(features).alias("features"),
        label.alias("label", metadata=label_metadata),
    )
