"""SQL expressions and common table expressions (CTEs) shared by the reference queries."""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\s\v\x{85}\p{Z}"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_text(expr: str) -> str:
    return f"coalesce(lower({trim(expr)}), '')"


def number(expr: str) -> str:
    is_number = rf"regexp_full_match({trim(expr)}, '[+-]?[0-9]{{1,15}}(\.[0-9]+)?')"
    return f"(CASE WHEN {is_number} THEN TRY_CAST({trim(expr)} AS DECIMAL(18,2)) END)"


def price(expr: str) -> str:
    return f"(CASE WHEN coalesce({expr}, '') = '' THEN 0 ELSE {number(expr)} END)"


def rounded_ratio(total: str, count: str) -> str:
    cents = f"(CAST(abs({total}) * 200 AS HUGEINT) + {count}) // (2 * {count})"
    return (
        f"CAST(sign({total}) * CAST({cents} AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2))"
    )


USER_NETS_CTE = """
user_nets AS (
    SELECT user_id,
           CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(28,2))
               AS total_debit,
           CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(28,2))
               AS total_credit,
           CAST(total_debit - total_credit AS DECIMAL(28,2)) AS net_amount
    FROM ledger_txns GROUP BY user_id)"""

USER_RANKS_CTE = f"""{USER_NETS_CTE},
standings AS (
    SELECT *, rank() OVER (ORDER BY net_amount NULLS FIRST) - 1 AS beaten,
           count(*) OVER () - 1 AS rivals, rivals > 0 AND 10 * beaten >= 9 * rivals AS is_top
    FROM user_nets)"""

COHORT_DEBITS_CTE = """
debits AS (
    SELECT txn_id, txn_time, user_id, amount, channel,
           CAST(date_trunc('month', txn_time) AS DATE) AS txn_month,
           min(txn_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM ledger_txns
    WHERE txn_type = 'DEBIT' AND user_id IS NOT NULL AND txn_time IS NOT NULL)"""

COHORT_CELLS_CTE = f"""{COHORT_DEBITS_CTE},
cells AS (
    SELECT cohort_month, txn_month AS active_month, count(DISTINCT user_id) AS active_users
    FROM debits GROUP BY ALL)"""

TXN_COUNT_AGGREGATES = """count(*) AS total_transactions,
       count(*) FILTER (txn_type = 'DEBIT') AS debit_count,
       count(*) FILTER (txn_type = 'CREDIT') AS credit_count"""

RUNNABLE_TASKS_CTE = f"""
tasks AS (
    SELECT *, coalesce({trim("platform")}, '') AS shop, {price("amount")} AS price,
           lower(coalesce(return_status, '')) AS earlier
    FROM return_tasks
    WHERE n_cols > 10 AND {normalize_text("status")} = 'pending'
      AND {price("amount")} IS NOT NULL AND {price("num_products")} IS NOT NULL)"""

PARSED_PAGES_CTE = rf"""
read_pages AS (
    SELECT DISTINCT obs_id, source_file, sheet_row, return_offered, error_text,
           nullif(regexp_extract(page_text,
               '(?i)(?:return|refund)[{WHITESPACE_CHARS}]*(?:id|#|number)[:{WHITESPACE_CHARS}]*([a-z0-9]+)', 1), '')
               AS shown_id,
           replace(nullif(regexp_extract(page_text,
               '(?i)(?:refund|amount)[:{WHITESPACE_CHARS}]*₹?[{WHITESPACE_CHARS}]*([0-9,]+(?:\.[0-9]{{2}})?)', 1), ''),
               ',', '') AS digits,
           TRY_CAST(digits AS DECIMAL(18,2)) AS shown_refund,
           coalesce(digits = '', false) AS amount_unparseable,
           regexp_matches(lower(coalesce(page_text, '')),
               'return (initiated|placed|request)|successfully|pickup scheduled')
               AS looks_successful,
           CASE WHEN error_text IS NOT NULL THEN 'Failed'
                WHEN return_offered IS NOT TRUE THEN 'Support Needed'
                WHEN looks_successful AND NOT amount_unparseable THEN 'Return Placed'
                ELSE 'Needs human review' END AS attempt_outcome
    FROM observations)"""


def build_outcomes_cte(attempt_order: str = "obs_id DESC") -> str:
    """Build the `outcomes` CTE: each runnable task with its top-ranked attempt and `outcome`."""
    return f"""{RUNNABLE_TASKS_CTE}, {PARSED_PAGES_CTE},
attempts AS (
    SELECT * FROM read_pages
    QUALIFY row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY {attempt_order}) = 1),
listed AS (
    SELECT DISTINCT unnest(regexp_extract_all(page_text, 'OD[0-9]{{18}}')) AS listed_id
    FROM order_pages),
outcomes AS (
    SELECT *,
           CASE WHEN available IS NULL THEN 'Platform not supported'
                WHEN NOT available THEN 'Login failed'
                WHEN contains(earlier, 'cancelled') THEN 'Already Cancelled & Refunded'
                WHEN contains(earlier, 'not yet delivered') THEN 'Not yet delivered'
                WHEN contains(earlier, 'support') THEN 'Support Needed'
                WHEN listed_id IS NULL THEN 'Order Not Found'
           END AS screened,
           coalesce(screened, attempt_outcome) AS outcome,
           outcome IN ('Already Cancelled & Refunded', 'Return Placed') AS success,
           CASE WHEN success THEN 'Done' WHEN outcome = 'Needs human review' THEN 'Needs Review'
                ELSE status END AS status_after
    FROM tasks
    LEFT JOIN platforms ON platform_key = lower(shop)
    LEFT JOIN listed ON listed_id = order_id
    LEFT JOIN attempts USING (source_file, sheet_row))"""


FULL_RESULTS_CTE = f"""
full_results AS (
    SELECT source_file, sheet_row, success, outcome AS return_status,
           CASE WHEN outcome = 'Already Cancelled & Refunded' THEN coalesce(refund_id, '')
                WHEN outcome IN ('Return Placed', 'Needs human review') THEN shown_id
           END AS return_id,
           CASE outcome WHEN 'Already Cancelled & Refunded' THEN {number("refund_amount")}
                        WHEN 'Return Placed' THEN coalesce(nullif(shown_refund, 0), price)
                        WHEN 'Needs human review' THEN shown_refund END AS refund_amount,
           CASE outcome
               WHEN 'Platform not supported'
                   THEN 'Platform ''' || shop || ''' automation not implemented'
               WHEN 'Login failed' THEN 'Could not login to ' || shop
               WHEN 'Already Cancelled & Refunded' THEN 'Skipped: ' || outcomes.return_status
               WHEN 'Not yet delivered' THEN 'Order not yet delivered'
               WHEN 'Support Needed' THEN if(screened IS NULL,
                   'The shop offered no return; the return window may have passed',
                   coalesce(nullif(log_text, ''), 'Manual support needed'))
               WHEN 'Order Not Found' THEN concat('Could not find order ', order_id, ' on ', shop)
               WHEN 'Failed' THEN 'Error: ' || error_text
               WHEN 'Return Placed' THEN 'Return successfully initiated for order ' || order_id
               ELSE 'The return was submitted, but the page does not confirm it'
           END AS log_message
    FROM outcomes WHERE outcome IS NOT NULL)"""

TASKS_WITH_RESULTS_SELECT = """
SELECT t.* REPLACE (
    if(success IS NULL, n_cols, greatest(n_cols, 16)) AS n_cols,
    CASE WHEN success THEN 'Done' WHEN r.return_status = 'Needs human review' THEN 'Needs Review'
         ELSE t.status END AS status,
    if(success IS NULL, t.refund_id, coalesce(r.return_id, '')) AS refund_id,
    coalesce(r.return_status, t.return_status) AS return_status,
    coalesce(CAST(r.refund_amount AS VARCHAR), t.refund_amount) AS refund_amount,
    if(success IS NULL, t.processed_at, '2025-01-01T00:00:00') AS processed_at,
    coalesce(r.log_message, t.log_text) AS log_text)
FROM return_tasks t LEFT JOIN full_results r USING (source_file, sheet_row)"""

MERGED_DESK_RESULTS_CTE = """
desk AS (
    SELECT source_file, sheet_row, true AS updated,
           last(coalesce(return_id, '') ORDER BY result_id) AS refund_id,
           last(return_status ORDER BY result_id) AS return_status,
           last(log_message ORDER BY result_id) AS log_text,
           last(refund_amount ORDER BY result_id) FILTER (refund_amount IS NOT NULL) AS refund,
           last(if(success, 'Done', 'Needs Review') ORDER BY result_id)
               FILTER (success OR contains(lower(return_status), 'human review')) AS status
    FROM desk_results GROUP BY source_file, sheet_row),
merged AS (
    SELECT source_file, sheet_row, coalesce(updated, false) AS updated, t.status AS status_before,
           coalesce(d.status, t.status) AS status,
           coalesce(d.refund_id, t.refund_id) AS refund_id,
           coalesce(d.return_status, t.return_status) AS return_status,
           coalesce(CAST(d.refund AS VARCHAR), t.refund_amount) AS refund_amount,
           if(d.updated, '2025-01-01T00:00:00', t.processed_at) AS processed_at,
           coalesce(d.log_text, t.log_text) AS log_text
    FROM return_tasks t LEFT JOIN desk d USING (source_file, sheet_row))"""
