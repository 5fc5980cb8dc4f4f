"""Train, save, apply and evaluate a logistic regression on an array column ``features``."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.columns import alias_columns
from caretrail.sinks.output import Output

log = logging.getLogger(__name__)

L2_PENALTY = 0.002
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the features into an array of doubles. Booleans become 0 or 1, and nulls become 0."""
    return F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in features.values()
        )
    )


def train(
    examples_df: DataFrame, label_col: str, n_features: int, model_path: str
) -> None:
    """Fit a logistic regression for the probability that ``label_col`` is 1, and save the model.

    One synthetic example per class, weighted 0.5, is added as a prior. This guarantees a model that
    never predicts exactly 0 or 1, even for a small site with few examples, a single class or no data.
    """
    zero_features = F.array_repeat(F.lit(0.0), n_features)
    classes_df = examples_df.sparkSession.range(2, numPartitions=1)
    prior_df = classes_df.select(
        *alias_columns(features=zero_features, label="id", weight=F.lit(0.5))
    )
    train_df = examples_df.select(
        "features", *alias_columns(label=label_col, weight=F.lit(1.0))
    ).unionByName(prior_df)
    estimator = LogisticRegression(
        weightCol="weight", regParam=L2_PENALTY, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    estimator.fit(_vectorize_features(train_df)).write().overwrite().save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model, replacing ``features`` with the predicted probability ``risk``."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _vectorize_features(df)
    )
    passthrough_cols = [name for name in df.columns if name != "features"]
    return scored_df.select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def report_metrics(
    scored_df: DataFrame, label_col: str, sink: Output, name: str
) -> None:
    """Write and log the ROC AUC and calibration of ``risk`` against held-out labels."""
    metrics_df = scored_df.agg(
        F.count("*").alias("n_rows"),
        F.avg(label_col).alias("observed_rate"),
        F.avg("risk").alias("mean_risk"),
    )
    metrics, auc = metrics_df.first(), None
    if metrics.n_rows and 0 < metrics.observed_rate < 1:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", labelCol=label_col
        )
        auc = evaluator.evaluate(scored_df)
    log.info("%s: %s, area under the ROC curve %s", name, metrics.asDict(), auc)
    sink.write(name, metrics_df.withColumn("area_under_roc", F.lit(auc).cast("double")))


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))
