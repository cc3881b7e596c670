"""Predict which paying users will pay again in a given month.

Training uses monthly snapshots: for each of the last few months, the features come from a user's
history before that month, and the label is whether they paid in it. Features for the prediction
month are built the same way, so transactions in or after it cannot leak into the scores.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.models.logistic import MAX_ITERATIONS, fit_and_score
from ledgerflow.operators.ledger.bookings import (
    transaction_month,
    is_debit,
    filter_not_null,
)
from ledgerflow.scratch import checkpoint_reliably

TRAINING_MONTHS = 3
# Lookback windows, in months, for the transaction count features.
RECENT_PERIODS = (1, 3, 6)
REG_PARAM = 0.01


def score_next_month(
    txns: DataFrame,
    month: date,
    training_months: int = TRAINING_MONTHS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the probability of paying in `month` for each user who paid before it.

    Labels come from the preceding `training_months`; features cover each user's full history.
    `was_active` indicates whether the ledger already has a debit in `month`, for model evaluation.
    """
    target_month = F.lit(month.replace(day=1))
    histories = checkpoint_reliably(
        _build_user_histories(txns, target_month, training_months)
    )
    feature_cols = [name for name in histories.columns if name.startswith("log_")]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        histories
    )
    train_df = assembled.filter(F.col("as_of") < target_month).withColumns(
        {"label": F.col("was_active"), "weight": F.lit(1)}
    )
    inference_df = assembled.filter(F.col("as_of") == target_month)
    scored = fit_and_score(
        train_df, inference_df, REG_PARAM, max_iterations=max_iterations
    )
    return scored.select("user_id", "cohort_month", "was_active", "score")


def _build_user_histories(
    txns: DataFrame, target_month: Column, training_months: int
) -> DataFrame:
    """Return point-in-time features and the `was_active` label per user and `as_of` month."""
    cutoff = F.add_months(target_month, 1).cast("timestamp_ntz")
    monthly = (
        filter_not_null(txns, "user_id")
        .filter(F.col("txn_time") < cutoff)
        .groupBy("user_id", transaction_month().alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_debit()).alias("debits"),
            F.max("txn_time").cast("date").alias("last_booking"),
            F.max(F.when(is_debit(), F.col("txn_time")))
            .cast("date")
            .alias("last_debit"),
        )
    )
    month = F.col("month")
    as_of = F.col("as_of")
    has_debit = F.col("debits") > 0

    def before_as_of(value: Column) -> Column:
        return F.when(month < as_of, value)

    def trailing_sum(column: str, months: int) -> Column:
        return F.sum(
            before_as_of(
                F.when(month >= F.add_months(as_of, -months), F.col(column)).otherwise(
                    0
                )
            )
        )

    cohort_month = F.min(before_as_of(F.when(has_debit, month)))
    features = {
        "days_since_debit": F.datediff(as_of, F.max(before_as_of(F.col("last_debit")))),
        "days_since_booking": F.datediff(
            as_of, F.max(before_as_of(F.col("last_booking")))
        ),
        "days_as_member": F.datediff(as_of, cohort_month),
        "debits": F.sum(before_as_of(F.col("debits"))),
        "paying_months": F.count_if(before_as_of(has_debit)),
    }
    for months in RECENT_PERIODS:
        features[f"debits_{months}m"] = trailing_sum("debits", months)
        features[f"bookings_{months}m"] = trailing_sum("bookings", months)

    as_of_months = F.array(
        *(F.add_months(target_month, -lag) for lag in range(training_months + 1))
    )
    histories = (
        monthly.withColumn("as_of", F.explode(as_of_months))
        .groupBy("user_id", "as_of")
        .agg(
            cohort_month.alias("cohort_month"),
            F.bool_or(has_debit & (month == as_of)).alias("was_active"),
            *(F.log1p(value).alias(f"log_{name}") for name, value in features.items()),
        )
    )
    return filter_not_null(histories, "cohort_month")
