"""A logistic regression on categorical features, trained and applied with Spark ML."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_TOKENS_COLUMN = "traits"

# Feature hashing keeps the model size fixed and handles values not seen in training.
_NUM_FEATURES = 1 << 14

# L2 regularization, expressed as the precision of a zero-mean Gaussian prior on each weight. It
# shrinks rare features towards the average, and its effect decreases as the training set grows.
_PRIOR_PRECISION = 3.0

_MAX_ITERATIONS = 30


def encode_features(features: Mapping[str, Column]) -> Column:
    """Encode features as an array of ``name=value`` tokens, treating null as its own category."""
    tokens = [
        F.concat_ws("=", F.lit(name), features[name].cast("string"))
        for name in features
    ]
    return F.array(*tokens).alias(FEATURE_TOKENS_COLUMN)


def log_bucket(value: Column) -> Column:
    """Map a number to a signed log2 bucket: 0, then 1 to 2, 3 to 6, 7 to 14 and so on."""
    return (F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))).cast(
        "int"
    )


def train_classifier(examples: DataFrame, label_column: str, model_dir: str) -> None:
    """Train and save a model that predicts the boolean ``label_column`` from the ``traits`` column.

    ``model_dir`` must not exist yet. One featureless example per class is added, which keeps the
    coefficients finite if ``examples`` has only one class or is empty.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<string>").alias(FEATURE_TOKENS_COLUMN),
        F.col("id").cast("double").alias("label"),
    )
    training_data = examples.select(
        FEATURE_TOKENS_COLUMN, F.col(label_column).cast("double").alias("label")
    ).union(pseudo_examples)
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / training_data.count(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    hashing_tf = HashingTF(
        inputCol=FEATURE_TOKENS_COLUMN, outputCol="features", numFeatures=_NUM_FEATURES
    )
    Pipeline(stages=[hashing_tf, regression]).fit(training_data).save(model_dir)


def with_risk(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace the ``traits`` column with ``risk``, the saved model's positive-class probability."""
    scored = PipelineModel.load(model_dir).transform(df)
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return scored.select(*df.drop(FEATURE_TOKENS_COLUMN).columns, risk)
