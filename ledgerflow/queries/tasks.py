"""Read-only queries that validate, order and audit return tasks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.review_risk import score_review_risk
from ledgerflow.operators.returns import audits, pages, resolution, summaries, tasks
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import (
    BULK_ORDER_ID,
    RUN_TIME,
    read_runnable_tasks,
    read_tasks,
)
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.tables import ROW_KEY, read_table

_WIDE_ROWS_CTE = f"""
wide_rows AS (SELECT *, {_sql.normalize_text("status")} AS state FROM return_tasks WHERE n_cols > 10)"""


def drop_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out task rows from sheets with too few columns to include the platform."""
    return tasks.drop_short_rows(read_tasks(spark, data_dir))


DROP_SHORT_ROWS_SQL = "SELECT * FROM return_tasks WHERE n_cols > 10"


def tasks_for_order(
    spark: SparkSession, data_dir: str, order_id: str | None = BULK_ORDER_ID
) -> DataFrame:
    """Return all line items of one order, regardless of status."""
    return tasks.tasks_for_order(read_tasks(spark, data_dir), order_id)


TASKS_FOR_ORDER_SQL = f"SELECT * FROM return_tasks WHERE order_id = '{BULK_ORDER_ID}'"


def lenient_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each task's refund amount to a decimal, with null for non-numeric values."""
    refunds_df = read_tasks(spark, data_dir).select(*ROW_KEY, "refund_amount")
    return tasks.try_cast_amount(refunds_df, "refund_amount")


LENIENT_AMOUNT_SQL = f"""
SELECT source_file, sheet_row, {_sql.number("refund_amount")} AS refund_amount FROM return_tasks"""


def coerce_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast tasks of every status to typed columns. Non-numeric prices and counts become null."""
    return tasks.coerce_tasks(drop_short_rows(spark, data_dir))


COERCE_TASKS_SQL = f"""
SELECT source_file, sheet_row, coalesce(address, '') AS address, coalesce(contact, '') AS contact,
       coalesce(product_link, '') AS product_link, {_sql.price("amount")} AS amount,
       CASE WHEN {_sql.price("num_products")} IS NOT NULL THEN
           coalesce(TRY_CAST(split_part({_sql.trim("num_products")}, '.', 1) AS BIGINT), 0)
       END AS num_products,
       coalesce(order_date, '') AS order_date, coalesce(order_id, '') AS order_id,
       coalesce(delivery_date, '') AS delivery_date, coalesce(return_window, '') AS return_window,
       coalesce({_sql.trim("status")}, '') AS status, coalesce(platform, '') AS platform,
       if(n_cols >= 12, coalesce(refund_id, ''), NULL) AS refund_id,
       if(n_cols >= 13, coalesce(return_status, ''), NULL) AS return_status,
       if(n_cols >= 14, {_sql.number("refund_amount")}, NULL) AS refund_amount,
       if(n_cols >= 15, coalesce(processed_at, ''), NULL) AS processed_at,
       if(n_cols >= 16, coalesce(log_text, ''), NULL) AS log_text
FROM return_tasks WHERE n_cols > 10"""


def pending_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending tasks with columns cast and default values filled in."""
    return tasks.coerce_tasks(read_runnable_tasks(spark, data_dir))


PENDING_TASKS_SQL = f"""
SELECT * FROM ({COERCE_TASKS_SQL})
WHERE lower(status) = 'pending' AND amount IS NOT NULL AND num_products IS NOT NULL"""


def task_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with too few columns and pending rows with an unparseable amount or count."""
    return tasks.find_rejected_tasks(read_tasks(spark, data_dir))


TASK_REJECTS_SQL = f"""
WITH {_WIDE_ROWS_CTE}
SELECT source_file, sheet_row, 'short_row' AS problem, NULL AS bad_value
FROM return_tasks WHERE n_cols < 11
UNION ALL
SELECT source_file, sheet_row, 'bad_amount', amount FROM wide_rows
WHERE state = 'pending' AND {_sql.price("amount")} IS NULL
UNION ALL
SELECT source_file, sheet_row, 'bad_count', num_products FROM wide_rows
WHERE state = 'pending' AND {_sql.price("amount")} IS NOT NULL
  AND {_sql.price("num_products")} IS NULL"""


def platform_task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending tasks per platform name, treating each spelling as a separate group."""
    return tasks.count_tasks_by_platform(read_runnable_tasks(spark, data_dir))


PLATFORM_TASK_COUNTS_SQL = f"""
WITH {_sql.RUNNABLE_TASKS_CTE} SELECT shop AS platform, count(*) AS tasks FROM tasks GROUP BY shop"""


def task_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by first appearance and number each platform's tasks as i of n."""
    return tasks.task_order(read_runnable_tasks(spark, data_dir))


TASK_ORDER_SQL = f"""
WITH {_sql.RUNNABLE_TASKS_CTE},
placed AS (SELECT *, row_number() OVER (ORDER BY source_file, sheet_row) AS place FROM tasks),
opened AS (SELECT *, min(place) OVER (PARTITION BY shop) AS first_place FROM placed)
SELECT source_file, sheet_row, shop AS platform,
       dense_rank() OVER (ORDER BY first_place) AS platform_position,
       row_number() OVER (PARTITION BY shop ORDER BY place) AS task_position,
       count(*) OVER (PARTITION BY shop) AS platform_tasks
FROM opened"""


def route_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each pending task to its platform, failing it if that is unsupported or unavailable."""
    platforms_df = read_table(spark, data_dir, "platforms")
    return resolution.route_platforms(
        read_runnable_tasks(spark, data_dir), platforms_df
    )


ROUTE_PLATFORMS_SQL = f"""
WITH {_sql.RUNNABLE_TASKS_CTE}
SELECT source_file, sheet_row, shop AS platform, available IS TRUE AS routed,
       CASE WHEN available IS NULL THEN 'Platform not supported'
            WHEN NOT available THEN 'Login failed' END AS return_status,
       CASE WHEN available IS NULL THEN 'Platform ''' || shop || ''' automation not implemented'
            WHEN NOT available THEN 'Could not login to ' || shop END AS log_message
FROM tasks LEFT JOIN platforms ON platform_key = lower(shop)"""


def triage_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve pending tasks from their previous return status and flag the rest for an attempt."""
    return resolution.triage_tasks(read_runnable_tasks(spark, data_dir))


TRIAGE_TASKS_SQL = f"""
WITH {_sql.RUNNABLE_TASKS_CTE},
sorted AS (
    SELECT *, CASE WHEN contains(earlier, 'cancelled') THEN 1
                   WHEN contains(earlier, 'not yet delivered') THEN 2
                   WHEN contains(earlier, 'support') THEN 3 END AS kind
    FROM tasks)
SELECT source_file, sheet_row, kind IS NULL AS needs_attempt, kind = 1 AS success,
       ['Already Cancelled & Refunded', 'Not yet delivered', 'Support Needed'][kind]
           AS return_status,
       if(kind = 1, coalesce(refund_id, ''), NULL) AS return_id,
       if(kind = 1, {_sql.number("refund_amount")}, NULL) AS refund_amount,
       ['Skipped: ' || sorted.return_status, 'Order not yet delivered',
        coalesce(nullif(log_text, ''), 'Manual support needed')][kind] AS log_message
FROM sorted"""


def match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each task's order ID appears on any captured order page."""
    orders_df = checkpoint_reliably(
        pages.listed_orders(read_table(spark, data_dir, "order_pages"))
    )
    return pages.match_orders(
        read_tasks(spark, data_dir).select(*ROW_KEY, "order_id"), orders_df
    )


MATCH_ORDERS_SQL = """
SELECT source_file, sheet_row, order_id,
       coalesce(order_id, '') IN (
           SELECT unnest(regexp_extract_all(page_text, 'OD[0-9]{18}')) FROM order_pages
       ) AS order_found
FROM return_tasks"""


def duplicate_pending_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending rows that duplicate a done or earlier pending row for the same order item."""
    return audits.find_duplicate_pending_tasks(read_tasks(spark, data_dir))


DUPLICATE_PENDING_TASKS_SQL = f"""
WITH {_WIDE_ROWS_CTE}
SELECT source_file, sheet_row, order_id, first(source_file) OVER item AS lead_file,
       first(sheet_row) OVER item AS lead_row, first(state) OVER item = 'done' AS lead_done
FROM wide_rows WHERE state IN ('done', 'pending') AND order_id <> '' AND product_link <> ''
WINDOW item AS (PARTITION BY order_id, product_link ORDER BY state, source_file, sheet_row)
QUALIFY state = 'pending' AND row_number() OVER item > 1"""


def return_window_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_TIME.date()
) -> DataFrame:
    """Check whether each pending item is still within its return window on `run_date`."""
    return audits.check_return_windows(read_tasks(spark, data_dir), run_date)


RETURN_WINDOW_CHECK_SQL = rf"""
WITH {_WIDE_ROWS_CTE},
dated AS (
    SELECT *, regexp_extract({_sql.trim("delivery_date")}, '^\d{{4}}-\d\d-\d\d') AS day_text,
           if(day_text LIKE '0000%', NULL, TRY_CAST(day_text AS DATE)) AS delivered,
           delivered + TRY_CAST(regexp_extract({_sql.trim("return_window")},
               '(?i)^(\d{{1,4}})[{_sql.WHITESPACE_CHARS}]*(days?)?$', 1) AS INTEGER) AS deadline
    FROM wide_rows WHERE state = 'pending')
SELECT source_file, sheet_row, deadline,
       CASE WHEN deadline IS NULL THEN 'Unknown'
            WHEN delivered > DATE '2025-01-01' THEN 'Not yet delivered'
            WHEN deadline < DATE '2025-01-01' THEN 'Out of Return Window'
            ELSE 'Open' END AS window_state
FROM dated"""


def order_return_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by order and label each order as fully, partly or not yet returned."""
    return summaries.compute_order_return_progress(read_tasks(spark, data_dir))


ORDER_RETURN_PROGRESS_SQL = f"""
WITH {_WIDE_ROWS_CTE}
SELECT order_id, count(*) AS line_items, count(*) FILTER (state = 'done') AS done,
       count(*) FILTER (state = 'needs review') AS needs_review,
       count(*) FILTER (state = 'pending') AS pending,
       CAST(coalesce(sum({_sql.number("refund_amount")}) FILTER (state = 'done'), 0)
           AS DECIMAL(28,2)) AS refunded,
       CASE done WHEN line_items THEN 'complete' WHEN 0 THEN 'none' ELSE 'partial' END AS progress
FROM wide_rows WHERE order_id <> '' GROUP BY order_id"""


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose confirmation page shows a refund that differs from the price paid."""
    observations_df = read_table(spark, data_dir, "observations")
    return audits.refund_reconciliation(read_tasks(spark, data_dir), observations_df)


REFUND_RECONCILIATION_SQL = f"""
WITH {_sql.PARSED_PAGES_CTE},
completed AS (
    SELECT * FROM read_pages WHERE error_text IS NULL AND return_offered
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY source_file, sheet_row)),
priced AS (SELECT *, {_sql.number("amount")} AS paid FROM return_tasks)
SELECT source_file, sheet_row, order_id, paid AS amount, shown_refund,
       CAST(CAST(paid AS DECIMAL(27,2)) - shown_refund AS DECIMAL(28,2)) AS shortfall
FROM priced JOIN completed USING (source_file, sheet_row)
WHERE shown_refund > 0 AND shown_refund <> paid"""


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the items awaiting manual review within each platform, highest amount first."""
    desk_results_df = read_table(spark, data_dir, "desk_results")
    return audits.manual_review_queue(read_tasks(spark, data_dir), desk_results_df)


MANUAL_REVIEW_QUEUE_SQL = f"""
WITH {_WIDE_ROWS_CTE},
waiting AS (
    SELECT source_file, sheet_row, {_sql.normalize_text("platform")} AS platform,
           if(state = 'pending', 'support', 'review') AS reason, {_sql.number("amount")} AS amount,
           count(DISTINCT result_id) AS desk_tries
    FROM wide_rows t LEFT JOIN desk_results USING (source_file, sheet_row)
    WHERE state = 'needs review' OR state = 'pending' AND t.return_status ILIKE '%support%'
    GROUP BY ALL HAVING bool_or(success) IS NOT TRUE)
SELECT *, row_number() OVER (
    PARTITION BY platform ORDER BY amount DESC NULLS LAST, source_file, sheet_row) AS queue_position
FROM waiting"""


def review_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each task's probability of needing manual review, training on finished tasks."""
    return score_review_risk(read_tasks(spark, data_dir))
