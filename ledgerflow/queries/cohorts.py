"""Monthly cohort analysis queries for paying users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.activity import TRAINING_MONTHS, score_next_month
from ledgerflow.operators.ledger import cohorts, estimates
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import open_store, read_ledger
from ledgerflow.scratch import checkpoint_reliably


def _checkpoint_cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_reliably(cohort_active_users(spark, data_dir))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a cohort by the month of their first debit."""
    return cohorts.assign_user_cohorts(read_ledger(spark, data_dir))


USER_COHORTS_SQL = (
    f"WITH {_sql.COHORT_DEBITS_CTE} SELECT DISTINCT user_id, cohort_month FROM debits"
)


def user_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count debits per user and month, including each user's cohort."""
    return cohorts.compute_user_month_activity(read_ledger(spark, data_dir))


USER_MONTH_ACTIVITY_SQL = f"""
WITH {_sql.COHORT_DEBITS_CTE}
SELECT user_id, txn_month AS active_month, cohort_month, count(*) AS txn_count
FROM debits GROUP BY ALL"""


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the transaction month and the user's cohort month to each debit."""
    return cohorts.attach_cohort(read_ledger(spark, data_dir))


ATTACH_COHORT_SQL = f"WITH {_sql.COHORT_DEBITS_CTE} SELECT * FROM debits"


def cohort_transactions(
    spark: SparkSession,
    data_dir: str,
    cohort_month: date = date(2024, 1, 1),
    active_month: date | None = None,
) -> DataFrame:
    """Return the debits of one cohort's users, optionally filtered to `active_month`."""
    return cohorts.cohort_transactions(
        read_ledger(spark, data_dir), cohort_month, active_month
    )


COHORT_TRANSACTIONS_SQL = f"""
WITH {_sql.COHORT_DEBITS_CTE}
SELECT txn_id, txn_time, user_id, amount, channel FROM debits
WHERE cohort_month = DATE '2024-01-01'"""


def cohort_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with at least one debit, by cohort and activity month."""
    return cohorts.cohort_active_users(read_ledger(spark, data_dir))


COHORT_ACTIVE_USERS_SQL = f"WITH {_sql.COHORT_CELLS_CTE} SELECT * FROM cells"


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who made their first debit in each month."""
    return cohorts.cohort_sizes(read_ledger(spark, data_dir))


COHORT_SIZES_SQL = f"""
WITH {_sql.COHORT_DEBITS_CTE}
SELECT cohort_month, count(DISTINCT user_id) AS users FROM debits GROUP BY cohort_month"""


def cohort_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months with debits, flagging those that start a cohort."""
    return cohorts.get_cohort_axes(cohort_active_users(spark, data_dir))


COHORT_AXES_SQL = f"""
WITH {_sql.COHORT_DEBITS_CTE}
SELECT DISTINCT txn_month AS active_month,
       txn_month IN (SELECT cohort_month FROM debits) AS starts_cohort
FROM debits ORDER BY active_month"""


def cohort_heat_cells(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Return cohort heatmap cells, flagging counts above `threshold` times the maximum."""
    return cohorts.cohort_heat_cells(
        _checkpoint_cohort_cells(spark, data_dir), threshold
    )


COHORT_HEAT_CELLS_SQL = f"""
WITH {_sql.COHORT_CELLS_CTE}
SELECT *, 10 * active_users > 6 * max(active_users) OVER () AS is_hot FROM cells"""

_COHORT_GRID_CTE = f"""{_sql.COHORT_CELLS_CTE},
grid AS (
    SELECT cohort_month, active_month,
           if(active_month >= cohort_month, coalesce(active_users, 0), NULL) AS active_users
    FROM (SELECT cohort_month, unnest((SELECT list(DISTINCT active_month) FROM cells))
              AS active_month
          FROM (SELECT DISTINCT cohort_month FROM cells))
    LEFT JOIN cells USING (cohort_month, active_month))"""


def cohort_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense cohort grid, with 0 for inactive months and null before a cohort starts."""
    return cohorts.cohort_grid(_checkpoint_cohort_cells(spark, data_dir))


COHORT_GRID_SQL = f"WITH {_COHORT_GRID_CTE} SELECT * FROM grid"


def cohort_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return an array of monthly counts per cohort, and write a copy pivoted by month."""
    matrix = checkpoint_reliably(
        cohorts.cohort_matrix(_checkpoint_cohort_cells(spark, data_dir))
    )
    with open_store(spark, out_dir, "cohorts").commit() as draft:
        draft.write("cohort_matrix", cohorts.pivot_cohort_matrix(matrix))
    return matrix


COHORT_MATRIX_SQL = f"""
WITH {_COHORT_GRID_CTE}
SELECT strftime(cohort_month, '%Y-%m') AS cohort_month,
       list(strftime(active_month, '%Y-%m') ORDER BY active_month) AS months,
       list(active_users ORDER BY active_month) AS active_users
FROM grid GROUP BY grid.cohort_month"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention rate by months since first debit."""
    return cohorts.compute_cohort_retention(_checkpoint_cohort_cells(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {_COHORT_GRID_CTE}
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INTEGER)
           AS months_since,
       max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users,
       active_users, active_users / cohort_users AS retention
FROM grid WHERE active_users IS NOT NULL"""


def cohort_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total net amount and top-percentile user count per cohort."""
    return cohorts.compute_cohort_net_value(read_ledger(spark, data_dir))


COHORT_NET_VALUE_SQL = f"""
WITH {_sql.USER_RANKS_CTE}, {_sql.COHORT_DEBITS_CTE}
SELECT cohort_month, count(*) AS users, count(*) FILTER (is_top) AS top_users,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS total_net
FROM standings JOIN (SELECT DISTINCT user_id, cohort_month FROM debits) USING (user_id)
GROUP BY cohort_month"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative paying user counts per channel."""
    return estimates.approx_active_users(read_ledger(spark, data_dir))


def next_month_activity_model(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2024, 12, 1),
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Predict each cohort user's probability of a debit in `month`, training on prior months."""
    return score_next_month(read_ledger(spark, data_dir), month, training_months)
