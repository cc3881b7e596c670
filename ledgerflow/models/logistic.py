"""Regularised logistic regression shared by the classifiers."""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.scratch import checkpoint_reliably

# Hold out every fifth labelled row to evaluate the model on unseen data.
HOLDOUT_MODULUS = 5
MAX_ITERATIONS = 200
# Training stops when the relative loss improvement of an iteration falls below this value.
TOLERANCE = 1e-3


def assign_train_test_split(id_col: str) -> Column:
    """Assign 'test' or 'train' by row ID, so the split is stable across retraining."""
    return F.when(F.col(id_col) % HOLDOUT_MODULUS == 0, "test").otherwise("train")


def fit_and_score(
    train_df: DataFrame,
    inference_df: DataFrame,
    reg_param: float,
    standardize: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a model on `train_df` and add the predicted probability to `inference_df` as `score`.

    `train_df` needs `features`, a boolean `label` and a `weight` giving the number of rows each
    example represents. If either class is missing, every score is 0.5. Warns if the fit reaches
    `max_iterations` without converging.
    """
    training = checkpoint_reliably(
        train_df.select("features", "weight", F.col("label").cast("double"))
    )
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return inference_df.withColumn("score", F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=reg_param,
        standardization=standardize,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    model = estimator.fit(training)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the fit had not converged after {max_iterations} iterations", stacklevel=2
        )
    scored = model.transform(inference_df)
    return scored.select(
        *inference_df.columns, vector_to_array("probability")[1].alias("score")
    )
