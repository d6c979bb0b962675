"""Shared model utilities: the train/holdout split and a binary classifier."""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.runtime.scratch import new_scratch_path

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Check whether an ID is in the 20% holdout set reserved for evaluation."""
    return F.col(id_column) % HOLDOUT_MODULUS == 0


def train(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model, save it to the shared scratch directory and return the reloaded copy.

    A freshly fitted model serializes its training summary, including the session, into every task that
    applies it. That fails once the session has observed metrics. Reloading drops the summary and session.
    """
    model = estimator.fit(examples)
    path = new_scratch_path(examples.sparkSession, "model")
    model.save(path)
    return type(model).load(path)


def classify(
    training_df: DataFrame, scoring_df: DataFrame, balanced: bool = False
) -> DataFrame:
    """Train on ``features`` and a boolean ``label``, then add ``probability`` and ``predicted`` to ``scoring_df``.

    The model is a logistic regression with a standard normal prior, so it needs no hyperparameter tuning.
    With ``balanced``, both classes get equal total weight. If either class is missing from the training
    data, no model is fitted and every row gets the smoothed base rate of the training set.
    """
    positives, total = training_df.agg(F.count_if("label"), F.count("*")).first()
    if 0 < positives < total:
        class_frequency = F.when(F.col("label"), positives / total).otherwise(
            1 - positives / total
        )
        weight = 0.5 / class_frequency if balanced else F.lit(1.0)
        examples = training_df.select(
            "features", weight.alias("weight"), F.col("label").cast("double")
        )
        estimator = LogisticRegression(weightCol="weight", regParam=1 / total, tol=1e-3)
        predictions = train(estimator, examples).transform(scoring_df)
        probabilities = predictions.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    else:
        probabilities = scoring_df.withColumn(
            "probability", F.lit((positives + 1) / (total + 2))
        )
    predicted = (F.col("probability") >= 0.5).alias("predicted")
    return probabilities.select(*scoring_df.columns, "probability", predicted).drop(
        "features"
    )
