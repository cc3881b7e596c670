"""Queries that normalize, profile and update the ledger, and aggregate it by channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.ledger import bookings, channels
from ledgerflow.operators.ledger.bookings import DEBIT
from ledgerflow.operators.ledger.channels import MAIN_CHANNELS
from ledgerflow.plans import ledger_load, ledger_report
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import open_store, read_ledger
from ledgerflow.scratch import new_scratch_path
from ledgerflow.sources.tables import LEDGER_COLUMNS, read_table, table_path


def normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported sheet rows into typed transactions, setting `problem` on invalid rows."""
    return bookings.normalize_ledger(
        read_table(spark, data_dir, "ledger_sheet_rows")
    ).drop("cells")


NORMALIZE_LEDGER_SQL = rf"""
WITH texts AS (
    SELECT *, {_sql.trim("cells[1]")} AS time_text, {_sql.trim("cells[2]")} AS user_text,
           {_sql.trim("cells[3]")} AS amount_text
    FROM ledger_sheet_rows),
typed AS (
    SELECT *,
           CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(time_text,
                    '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN TRY_CAST(time_text AS TIMESTAMP) END AS booked,
           CASE WHEN regexp_full_match(user_text, '\d{{1,18}}(\.0+)?')
                THEN TRY_CAST(split_part(user_text, '.', 1) AS BIGINT) END AS account,
           {_sql.number("amount_text")} AS money,
           CASE WHEN len(cells) <> 6 THEN 'width'
                WHEN coalesce(array_to_string(cells, ''), '') = '' THEN 'blank'
                WHEN time_text <> '' AND booked IS NULL THEN 'time'
                WHEN user_text <> '' AND account IS NULL THEN 'user'
                WHEN amount_text <> '' AND money IS NULL THEN 'amount' END AS problem,
           problem IS NULL AS valid
    FROM texts)
SELECT source_file, sheet_row, if(valid, booked, NULL) AS txn_time,
       if(valid, account, NULL) AS user_id, if(valid, money, NULL) AS amount,
       if(valid, nullif(cells[4], ''), NULL) AS channel,
       if(valid, nullif(cells[5], ''), NULL) AS txn_type,
       if(valid, nullif(cells[6], ''), NULL) AS txn_id, problem
FROM typed"""


def ledger_merge_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the exports into a new ledger snapshot and return each transaction's merge action."""
    store = open_store(spark, out_dir, "ledger")
    if "ledger" not in store.latest().tables:
        ledger_load.adopt_ledger(table_path(data_dir, "ledger_txns"), store)
    snapshot = ledger_load.merge_exports(
        read_table(spark, data_dir, "ledger_sheet_rows"), store
    )
    return snapshot.read("merge_actions").select(*LEDGER_COLUMNS, "action")


LEDGER_MERGE_EXPORTS_SQL = f"""
WITH latest AS (
    SELECT txn_time, user_id, amount, channel, txn_type, txn_id FROM ({NORMALIZE_LEDGER_SQL})
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY txn_id, txn_type ORDER BY source_file DESC, sheet_row DESC) = 1)
SELECT e.*,
       CASE WHEN count(l.txn_id) = 0 THEN 'insert'
            WHEN count(l.txn_id) = 1 AND bool_and(
                (l.txn_time, l.user_id, l.amount, l.channel)
                IS NOT DISTINCT FROM (e.txn_time, e.user_id, e.amount, e.channel)) THEN 'unchanged'
            ELSE 'update' END AS action
FROM latest e
LEFT JOIN ledger_txns l ON l.txn_id = e.txn_id AND l.txn_type IS NOT DISTINCT FROM e.txn_type
GROUP BY ALL"""


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row count, column count and date range."""
    return bookings.ledger_profile(read_ledger(spark, data_dir))


LEDGER_PROFILE_SQL = """
SELECT count(*) AS row_count, 6 AS column_count,
       CAST(min(txn_time) AS DATE) AS first_date, CAST(max(txn_time) AS DATE) AS last_date
FROM ledger_txns"""


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's distinct user IDs in ascending order."""
    return bookings.get_distinct_users(read_ledger(spark, data_dir))


DISTINCT_USERS_SQL = (
    "SELECT DISTINCT user_id FROM ledger_txns ORDER BY user_id NULLS LAST"
)


def filter_ledger(
    spark: SparkSession,
    data_dir: str,
    txn_type: str | None = DEBIT,
    channel_names: Sequence[str] | None = MAIN_CHANNELS,
) -> DataFrame:
    """Filter transactions by type and channel, defaulting to debits on the main channels."""
    filtered_df = bookings.filter_ledger(
        read_ledger(spark, data_dir), txn_type, channel_names
    )
    return filtered_df.select(*LEDGER_COLUMNS)


FILTER_LEDGER_SQL = """
SELECT txn_time, user_id, amount, channel, txn_type, txn_id FROM ledger_txns
WHERE txn_type = 'DEBIT' AND channel IN ('UPI', 'IMPS', 'RTGS', 'NEFT')"""

# Default statement for `ledger_sql`: per channel, count users whose debits exceed their credits.
NET_PAYERS_STATEMENT = """
WITH user_nets AS (
    SELECT channel, user_id, sum(if(txn_type = 'DEBIT', amount, -amount)) AS net
    FROM transactions
    WHERE txn_type IN ('DEBIT', 'CREDIT')
      AND user_id IS NOT NULL AND channel IS NOT NULL AND amount IS NOT NULL
    GROUP BY channel, user_id)
SELECT channel, count(*) AS users, count(*) FILTER (WHERE net > 0) AS net_payers,
       CAST(max(net) AS DECIMAL(28,2)) AS highest_net
FROM user_nets GROUP BY channel"""


def ledger_sql(
    spark: SparkSession, data_dir: str, statement: str = NET_PAYERS_STATEMENT
) -> DataFrame:
    """Run ad hoc SQL against the ledger, which is exposed as `transactions`."""
    return bookings.run_ledger_sql(read_ledger(spark, data_dir), statement)


LEDGER_SQL_SQL = (
    f"WITH transactions AS (FROM ledger_txns) SELECT * FROM ({NET_PAYERS_STATEMENT})"
)


def ledger_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and the excess amount from exact duplicate rows."""
    return bookings.find_duplicate_ids(read_ledger(spark, data_dir))


LEDGER_REPEATED_IDS_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY txn_id, txn_time, user_id, amount, channel, txn_type) > 1 AS is_repeat
    FROM ledger_txns)
SELECT txn_id, count(*) AS bookings, count(*) FILTER (NOT is_repeat) AS versions,
       CAST(coalesce(sum(amount) FILTER (is_repeat), 0) AS DECIMAL(28,2)) AS repeated_amount,
       count(DISTINCT txn_type) FILTER (txn_type IN ('DEBIT', 'CREDIT')) = 2 AS both_directions
FROM marked GROUP BY txn_id HAVING count(*) > 1"""


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, debit and credit counts for the four main channels."""
    return channels.channel_counts(read_ledger(spark, data_dir))


CHANNEL_COUNTS_SQL = f"""
SELECT channel, {_sql.TXN_COUNT_AGGREGATES}
FROM ledger_txns WHERE channel IN ('UPI', 'IMPS', 'RTGS', 'NEFT')
GROUP BY channel ORDER BY total_transactions DESC"""


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts, average amount and total amount per channel."""
    return channels.channel_totals(read_ledger(spark, data_dir))


CHANNEL_TOTALS_SQL = f"""
SELECT channel, {_sql.TXN_COUNT_AGGREGATES},
       {_sql.rounded_ratio("sum(amount)", "count(amount)")} AS avg_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ledger_txns GROUP BY channel ORDER BY total_transactions DESC"""


def channel_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, transaction share and month-over-month change per channel."""
    return channels.compute_channel_month_trend(read_ledger(spark, data_dir))


CHANNEL_MONTH_TREND_SQL = """
WITH monthly AS (
    SELECT channel, CAST(date_trunc('month', txn_time) AS DATE) AS txn_month, count(*) AS txns,
           CAST(coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0) AS DECIMAL(28,2))
               AS debit_total,
           CAST(coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS DECIMAL(28,2))
               AS credit_total
    FROM ledger_txns WHERE txn_time IS NOT NULL GROUP BY ALL)
SELECT m.*, m.txns / sum(m.txns) OVER (PARTITION BY m.txn_month) AS txn_share,
       m.txns - coalesce(p.txns, 0) AS txn_change
FROM monthly m
LEFT JOIN monthly p
    ON p.channel IS NOT DISTINCT FROM m.channel AND p.txn_month = m.txn_month - INTERVAL 1 MONTH"""


def publish_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the eight ledger report tables and return their names and row counts."""
    report_dir = out_dir or new_scratch_path(spark, "report")
    return ledger_report.publish_report(
        read_ledger(spark, data_dir), report_dir, file_format
    )


PUBLISH_REPORT_SQL = f"""
WITH {_sql.USER_RANKS_CTE}, {_sql.COHORT_DEBITS_CTE},
channels AS (SELECT DISTINCT channel FROM ledger_txns)
SELECT 'top_ranked' AS table_name, least(count(*), 10) AS row_count
FROM ledger_txns WHERE channel = 'IMPS' AND txn_type = 'DEBIT'
UNION ALL SELECT 'channel_counts', count(*) FROM channels
    WHERE channel IN ('UPI', 'IMPS', 'RTGS', 'NEFT')
UNION ALL SELECT 'channel_totals', count(*) FROM channels
UNION ALL SELECT 'distribution_stats', 12
UNION ALL SELECT 'cohort_matrix', count(DISTINCT cohort_month) FROM debits
UNION ALL SELECT 'cohort_sizes', count(DISTINCT cohort_month) FROM debits
UNION ALL SELECT 'net_leaderboard', count(*) FROM standings
UNION ALL SELECT 'top_percentile_users', count(*) FROM standings WHERE is_top"""
