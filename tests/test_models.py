"""Check model accuracy on held-out data and guard against data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.models.activity import score_next_month
from ledgerflow.models.confirmation import score_confirmations
from ledgerflow.models.mixture import fit_mixture
from ledgerflow.models.review_risk import FEATURE_COLUMNS, score_review_risk
from ledgerflow.operators.ledger.distribution import Distribution
from ledgerflow.queries import amounts, cohorts, pages, tasks
from ledgerflow.sources.tables import ROW_KEY, read_table
from tests.builders import make_transaction, make_observation, table, task
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql


def roc_auc(score_label_pairs: list[tuple[float, bool]]) -> float:
    scores, labels = map(np.array, zip(*score_label_pairs))
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_same_scores(left_df, right_df, key_cols: list[str], score_col: str) -> None:
    left_scores, right_scores = (
        {row[:-1]: row[-1] for row in collect_sorted_rows(df, *key_cols, score_col)}
        for df in (left_df, right_df)
    )
    assert left_scores == pytest.approx(right_scores, abs=1e-9)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_confirmation_classifier_meets_holdout_accuracy_threshold(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    holdout_df = pages.confirmation_classifier(spark, data_dir).where(
        "data_split = 'test'"
    )
    labeled_rows = holdout_df.join(
        read_table(spark, data_dir, "page_verdicts"), "obs_id"
    ).collect()
    assert len(labeled_rows) >= 100
    assert np.mean([row.predicted == row.confirmed for row in labeled_rows]) >= 0.9


def test_holdout_labels_do_not_leak_into_confirmation_scores(spark, awkward_dir):
    observations_df = read_table(spark, awkward_dir, "observations")
    labels_df = read_table(spark, awkward_dir, "page_verdicts")
    flipped_labels_df = labels_df.withColumn(
        "confirmed", F.expr("confirmed != (obs_id % 5 = 0)")
    )
    scores_df = score_confirmations(observations_df, labels_df)
    assert_same_scores(
        scores_df,
        score_confirmations(observations_df, flipped_labels_df),
        ["obs_id"],
        "score",
    )

    splits_sql = """
    SELECT DISTINCT obs_id, CASE WHEN confirmed IS NULL THEN 'unlabelled'
                                 WHEN obs_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split
    FROM observations LEFT JOIN page_verdicts USING (obs_id) WHERE page_text IS NOT NULL"""
    assert_matches_sql(
        scores_df.select("obs_id", "data_split"), awkward_dir, splits_sql
    )
    text_score_pairs = (
        scores_df.join(observations_df, "obs_id")
        .select("page_text", "score")
        .distinct()
        .collect()
    )
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize(
    ("folder", "floor"), [("sample_dir", 0.6), ("large_sample_dir", 0.7)]
)
def test_review_risk_meets_holdout_auc_threshold(spark, request, folder, floor):
    data_dir = request.getfixturevalue(folder)
    holdout_df = tasks.review_risk_model(spark, data_dir).where("data_split = 'test'")
    labeled_df = holdout_df.join(read_table(spark, data_dir, "return_tasks"), ROW_KEY)
    assert (
        roc_auc(labeled_df.selectExpr("risk", "status ILIKE '%review%'").collect())
        >= floor
    )


def test_review_risk_depends_only_on_features_and_training_rows(spark, awkward_dir):
    tasks_df = read_table(spark, awkward_dir, "return_tasks")
    relabeled_status = F.expr(
        "if(sheet_row % 5 = 0 AND status = 'Done', 'Needs Review', status)"
    )
    perturbed_df = tasks_df.withColumns(
        {"status": relabeled_status, "return_status": F.lit("Failed")}
    )
    scores_df = score_review_risk(tasks_df)
    assert_same_scores(scores_df, score_review_risk(perturbed_df), ROW_KEY, "risk")

    assert scores_df.where("risk BETWEEN 0 AND 1").count() == scores_df.count() > 200
    feature_scores_df = (
        scores_df.join(tasks_df, ROW_KEY).select(*FEATURE_COLUMNS, "risk").distinct()
    )
    assert (
        feature_scores_df.count() == feature_scores_df.drop("risk").distinct().count()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_next_month_activity_meets_auc_threshold(spark, request, folder):
    scores_df = cohorts.next_month_activity_model(
        spark, request.getfixturevalue(folder)
    )
    assert roc_auc(collect_sorted_rows(scores_df, "score", "was_active")) >= 0.85


def test_target_month_does_not_leak_into_activity_scores(spark, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "ledger_txns")
    target_month = date(2024, 12, 1)
    scores_df = score_next_month(ledger_df, target_month)
    history_only_scores_df = score_next_month(
        ledger_df.where("txn_time < TIMESTAMP_NTZ '2024-12-01'"), target_month
    )
    assert_same_scores(scores_df, history_only_scores_df, ["user_id"], "score")

    cohort_members_sql = """
    SELECT user_id, date_trunc('month', min(txn_time))::DATE AS cohort_month,
           bool_or(strftime(txn_time, '%Y-%m') = '2024-12') AS was_active
    FROM ledger_txns WHERE txn_type = 'DEBIT' AND user_id IS NOT NULL
    GROUP BY user_id HAVING cohort_month < DATE '2024-12-01'"""
    assert_matches_sql(scores_df.drop("score"), awkward_dir, cohort_members_sql)


def test_score_is_constant_with_fewer_than_two_training_classes(spark):
    single_class_df = table(spark, "return_tasks", [task(2, status="Done"), task(3)])
    assert collect_sorted_rows(score_review_risk(single_class_df), "risk") == [
        (0.5,),
        (0.5,),
    ]
    observations_df = table(spark, "observations", [make_observation(1, 2, "")])
    unlabeled_scores_df = score_confirmations(
        observations_df, table(spark, "page_verdicts", [])
    )
    assert unlabeled_scores_df.collect() == [(1, "unlabelled", 0.5, True)]


def assert_valid_mixture(components: list, values: np.ndarray) -> float:
    """Validate the mixture against the values and return its mean log-likelihood gain over a single Gaussian."""
    component, n, weight, mu, sigma, log_likelihood = map(
        np.array, zip(*sorted(components))
    )
    assert component.tolist() == [1, 2, 3] and set(n) == {len(values)}
    assert sorted(mu) == mu.tolist() and min(sigma) >= 1 and min(weight) > 0
    assert weight.sum() == pytest.approx(1)
    assert abs(weight @ mu - values.mean()) <= 0.01 * values.std()
    weighted_log_probs = (
        np.log(weight / sigma / np.sqrt(2 * np.pi))
        - ((values[:, None] - mu) / sigma) ** 2 / 2
    )
    assert log_likelihood == pytest.approx(
        np.logaddexp.reduce(weighted_log_probs, axis=1).mean(), abs=1e-6
    )
    return log_likelihood[0] + np.log(2 * np.pi * np.e * values.var()) / 2


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_mixture_fits_better_than_single_gaussian(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    credits_sql = "SELECT amount::DOUBLE FROM ledger_txns WHERE txn_type = 'CREDIT' AND amount NOTNULL"
    values = np.array(run_sql(data_dir, credits_sql)[1]).ravel()
    log_likelihood_gain = assert_valid_mixture(
        amounts.credit_mixture_fit(spark, data_dir).collect(), values
    )
    assert log_likelihood_gain > 0.25


def fit_mixture_to_amounts(spark, values) -> list:
    rows = [make_transaction("t", None, 1, value) for value in values]
    return fit_mixture(Distribution(table(spark, "ledger_txns", rows))).collect()


@pytest.mark.parametrize("offset", [0, 10**9])
def test_mixture_recovers_known_components(spark, offset):
    rng = np.random.default_rng(5)
    samples = [
        rng.normal(*params)
        for params in [(100, 10, 1000), (500, 80, 600), (3000, 400, 400)]
    ]
    values = (np.concatenate(samples) + offset).round(2)
    components = fit_mixture_to_amounts(spark, values.tolist())
    assert_valid_mixture(components, values)
    assert [row.mu - offset for row in components] == pytest.approx(
        [100, 500, 3000], rel=0.03
    )
    assert [row.weight for row in components] == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.01
    )


def test_mixture_requires_three_distinct_amounts(spark):
    assert fit_mixture_to_amounts(spark, [1, 2, 2, None]) == []
    close_amounts = [1000, 1000.01, 1000.02]
    assert_valid_mixture(
        fit_mixture_to_amounts(spark, close_amounts), np.array(close_amounts)
    )


def test_training_months_and_max_iterations_are_configurable(spark):
    january_rows = [make_transaction("t", "2024-01-05", user, 1) for user in range(20)]
    february_rows = [make_transaction("t", "2024-02-05", user, 1) for user in range(10)]
    ledger_df = table(spark, "ledger_txns", january_rows + february_rows)
    target_month = date(2024, 6, 1)
    assert {
        row.score for row in score_next_month(ledger_df, target_month).collect()
    } == {0.5}
    with pytest.warns(UserWarning, match="not converged after 2 iterations"):
        scores_df = score_next_month(
            ledger_df, target_month, training_months=4, max_iterations=2
        )
    assert all(row.score < 0.5 for row in scores_df.collect())
