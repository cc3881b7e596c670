"""Queries that rank debits by amount and users by net amount."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.ledger import estimates, highest, net
from ledgerflow.operators.ledger.bookings import DEBIT, filter_ledger
from ledgerflow.plans.ledger_report import RANKED_CHANNEL
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import read_ledger
from ledgerflow.scratch import checkpoint_reliably


def _read_ranked_channel_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_ledger(read_ledger(spark, data_dir), DEBIT, [RANKED_CHANNEL])


_RANKED_DEBITS_CTE = """
placed AS (
    SELECT amount, user_id, txn_time, txn_id,
           CAST(dense_rank() OVER (ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rnk,
           row_number() OVER (
               ORDER BY amount DESC NULLS LAST, txn_id, txn_time NULLS LAST, user_id NULLS LAST
           ) AS place
    FROM ledger_txns WHERE channel = 'IMPS' AND txn_type = 'DEBIT')"""


def nth_highest_dense(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Return all IMPS debits with the nth highest distinct amount."""
    return highest.get_nth_highest_dense(
        _read_ranked_channel_debits(spark, data_dir), n
    )


NTH_HIGHEST_DENSE_SQL = (
    f"WITH {_RANKED_DEBITS_CTE} SELECT * EXCLUDE (place) FROM placed WHERE rnk = 7"
)


def nth_highest_row(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Return the nth largest IMPS debit, giving tied amounts separate row numbers."""
    return highest.get_nth_highest_row(_read_ranked_channel_debits(spark, data_dir), n)


NTH_HIGHEST_ROW_SQL = f"""
WITH {_RANKED_DEBITS_CTE} SELECT * EXCLUDE (place, rnk) FROM placed WHERE place = 7"""


def top_ranked(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` largest IMPS debits with their dense rank by amount."""
    return highest.top_ranked(_read_ranked_channel_debits(spark, data_dir), k)


TOP_RANKED_SQL = (
    f"WITH {_RANKED_DEBITS_CTE} SELECT * EXCLUDE (place) FROM placed WHERE place <= 10"
)


def nth_highest_by_channel_month(
    spark: SparkSession, data_dir: str, n: int = 7
) -> DataFrame:
    """Return the nth highest distinct debit amount per channel and month."""
    debits = filter_ledger(read_ledger(spark, data_dir), DEBIT)
    return highest.nth_highest_by_channel_month(debits, n)


NTH_HIGHEST_BY_CHANNEL_MONTH_SQL = """
WITH ranked AS (
    SELECT channel, CAST(date_trunc('month', txn_time) AS DATE) AS txn_month, amount,
           dense_rank() OVER (PARTITION BY channel, txn_month ORDER BY amount DESC) AS rnk,
           rank() OVER (PARTITION BY channel, txn_month ORDER BY amount DESC) - 1 AS higher_rows
    FROM ledger_txns
    WHERE txn_type = 'DEBIT'
      AND channel IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL)
SELECT channel, txn_month, amount, count(*) AS tied_rows, higher_rows
FROM ranked WHERE rnk = 7 GROUP BY ALL"""


def user_net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsorted per-user totals, avoiding the cost of the leaderboard's sort."""
    return net.user_net_amounts(read_ledger(spark, data_dir))


USER_NET_AMOUNTS_SQL = f"WITH {_sql.USER_NETS_CTE} SELECT * FROM user_nets"


def net_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debit, credit and net totals per user, sorted by net amount descending."""
    return net.net_leaderboard(read_ledger(spark, data_dir))


NET_LEADERBOARD_SQL = f"""
WITH {_sql.USER_NETS_CTE} SELECT * FROM user_nets ORDER BY net_amount DESC NULLS LAST"""

_USER_DECILES_CTE = f"""{_sql.USER_NETS_CTE},
deciles AS (
    SELECT *, CAST(ntile(10) OVER (
        ORDER BY net_amount DESC NULLS LAST, user_id NULLS LAST) AS INTEGER) AS decile
    FROM user_nets)"""


def top_tile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of users by net amount, split by row count as in `ntile`."""
    return net.top_tile_users(read_ledger(spark, data_dir))


TOP_TILE_USERS_SQL = f"WITH {_USER_DECILES_CTE} SELECT * FROM deciles WHERE decile = 1"


def net_decile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and the min, max and total net amount per decile."""
    return net.summarize_net_tiles(read_ledger(spark, data_dir))


NET_DECILE_SUMMARY_SQL = f"""
WITH {_USER_DECILES_CTE}
SELECT decile, count(*) AS users, min(net_amount) AS min_net, max(net_amount) AS max_net,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_net
FROM deciles GROUP BY decile"""


def top_percentile_users(
    spark: SparkSession, data_dir: str, cutoff: float = 0.9
) -> DataFrame:
    """Return users whose percent rank by net amount is at least `cutoff`; ties share a rank."""
    user_totals = checkpoint_reliably(
        net.user_net_amounts(read_ledger(spark, data_dir))
    )
    return net.top_percentile_users(user_totals, cutoff)


TOP_PERCENTILE_USERS_SQL = f"""
WITH {_sql.USER_RANKS_CTE}
SELECT user_id, total_debit, total_credit, net_amount,
       CAST({_sql.rounded_ratio("100 * beaten", "rivals")} AS DOUBLE) AS percentile_rank
FROM standings WHERE is_top"""


def monthly_top_percentile_users(
    spark: SparkSession, data_dir: str, cutoff: float = 0.9
) -> DataFrame:
    """Return each month's users whose percent rank by monthly net amount is at least `cutoff`."""
    return net.get_monthly_top_percentile_users(read_ledger(spark, data_dir), cutoff)


MONTHLY_TOP_PERCENTILE_USERS_SQL = """
WITH monthly AS (
    SELECT CAST(date_trunc('month', txn_time) AS DATE) AS txn_month, user_id,
           CAST(sum(if(txn_type = 'DEBIT', amount, -amount)) AS DECIMAL(28,2)) AS net_amount
    FROM ledger_txns
    WHERE txn_type IN ('DEBIT', 'CREDIT')
      AND user_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL)
SELECT *, percent_rank() OVER (PARTITION BY txn_month ORDER BY net_amount) AS standing
FROM monthly QUALIFY standing >= 0.9"""


def approx_top_percentile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roughly the top 10% of users by net amount, using an approximate percentile."""
    return estimates.approx_top_percentile_users(read_ledger(spark, data_dir))
