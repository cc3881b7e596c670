"""Predict which pending tasks will need manual review, using finished tasks as training data."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cells
from ledgerflow.models.logistic import (
    MAX_ITERATIONS,
    fit_and_score,
    assign_train_test_split,
)
from ledgerflow.operators.returns.tasks import (
    DONE,
    NEEDS_REVIEW,
    PENDING,
    drop_short_rows,
    has_status,
)
from ledgerflow.sources.tables import ROW_KEY

# Use only columns known before a task is attempted; the result columns would leak the label.
FEATURE_COLUMNS = ["platform", "amount", "num_products", "return_window"]
# Platform names are free text. Hashing them keeps the size of the model fixed.
HASH_BUCKETS = 2**12
REG_PARAM = 0.002


def score_review_risk(
    tasks: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each task's review `risk` and its `data_split`: 'train', 'test' or 'pending'."""
    split = F.when(has_status(PENDING), "pending").otherwise(
        assign_train_test_split("sheet_row")
    )
    valid_tasks = drop_short_rows(tasks).filter(has_status(PENDING, DONE, NEEDS_REVIEW))
    dataset = valid_tasks.withColumns(
        {"data_split": split, "label": has_status(NEEDS_REVIEW)}
    )
    train_df = dataset.filter(F.col("data_split") == "train")
    weighted_df = train_df.groupBy(*FEATURE_COLUMNS, "label").agg(
        F.count("*").alias("weight")
    )
    scored = fit_and_score(
        _add_features(weighted_df),
        _add_features(dataset),
        REG_PARAM,
        standardize=False,
        max_iterations=max_iterations,
    )
    return scored.select(*ROW_KEY, "data_split", F.col("score").alias("risk"))


def _add_features(tasks: DataFrame) -> DataFrame:
    """Hash the platform, return window text, and each numeric field's log and missing indicator."""
    numeric_fields = {
        "price": cells.parse_amount("amount"),
        "pieces": cells.parse_amount("num_products"),
        "window": cells.parse_day_count("return_window"),
    }
    features: dict[str, Column] = {"shop": cells.folded("platform")}
    features["window_text"] = cells.folded("return_window")
    for name, value in numeric_fields.items():
        features[f"log_{name}"] = F.log1p(F.greatest(value, F.lit(0)))
        features[f"no_{name}"] = (~(value > 0).eqNullSafe(True)).cast("double")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASH_BUCKETS
    )
    return hasher.transform(tasks.withColumns(features))
