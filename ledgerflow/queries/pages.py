"""Queries on pages captured during return attempts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.page_text import SUCCESS_PHRASES
from ledgerflow.models.confirmation import score_confirmations
from ledgerflow.operators.returns import pages, resolution
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import read_runnable_tasks
from ledgerflow.sources.tables import ROW_KEY, read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def extract_return_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the return or refund ID from each captured page."""
    return pages.extract_return_ids(_read_observations(spark, data_dir))


EXTRACT_RETURN_IDS_SQL = f"""
WITH {_sql.PARSED_PAGES_CTE} SELECT obs_id, shown_id AS return_id FROM read_pages"""


def extract_refund_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first labelled refund amount from each captured page."""
    return pages.extract_refund_amounts(_read_observations(spark, data_dir))


EXTRACT_REFUND_AMOUNTS_SQL = f"""
WITH {_sql.PARSED_PAGES_CTE}
SELECT obs_id, shown_refund AS refund_amount, amount_unparseable FROM read_pages"""


def detect_success(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SUCCESS_PHRASES
) -> DataFrame:
    """Flag whether each captured page contains a success phrase."""
    return pages.detect_success(_read_observations(spark, data_dir), phrases)


DETECT_SUCCESS_SQL = (
    f"WITH {_sql.PARSED_PAGES_CTE} SELECT obs_id, looks_successful FROM read_pages"
)


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, return ID and effective refund of each pending task's latest attempt."""
    attempts = pages.get_latest_attempts(_read_observations(spark, data_dir))
    outcomes = resolution.classify_outcomes(
        read_runnable_tasks(spark, data_dir), attempts
    )
    return outcomes.select(
        *ROW_KEY, "success", "return_status", "return_id", "refund_amount"
    )


CLASSIFY_OUTCOMES_SQL = f"""
WITH {_sql.build_outcomes_cte()}
SELECT source_file, sheet_row, attempt_outcome = 'Return Placed' AS success,
       attempt_outcome AS return_status,
       if(error_text IS NULL AND return_offered, shown_id, NULL) AS return_id,
       CASE attempt_outcome WHEN 'Return Placed' THEN coalesce(nullif(shown_refund, 0), price)
                            WHEN 'Needs human review' THEN shown_refund END AS refund_amount
FROM outcomes WHERE attempt_outcome IS NOT NULL"""


def effective_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempted task's page refund, falling back to its price if null or zero."""
    attempts = pages.get_latest_attempts(_read_observations(spark, data_dir))
    return resolution.compute_effective_refunds(
        read_runnable_tasks(spark, data_dir), attempts
    )


EFFECTIVE_REFUND_SQL = f"""
WITH {_sql.build_outcomes_cte()}
SELECT source_file, sheet_row, price AS amount, shown_refund,
       coalesce(nullif(shown_refund, 0), price) AS effective_refund
FROM outcomes WHERE attempt_outcome IS NOT NULL"""


def success_phrase_audit(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SUCCESS_PHRASES
) -> DataFrame:
    """Compute each success phrase's precision and recall against human labels."""
    labels = read_table(spark, data_dir, "page_verdicts")
    return pages.success_phrase_audit(
        _read_observations(spark, data_dir), labels, phrases
    )


SUCCESS_PHRASE_AUDIT_SQL = f"""
WITH judged AS (
    SELECT DISTINCT obs_id, lower(page_text) AS wording, confirmed
    FROM observations JOIN page_verdicts USING (obs_id)),
phrases AS (SELECT unnest({list(SUCCESS_PHRASES)}) AS phrase),
tests AS (
    SELECT phrase, phrase AS pattern FROM phrases
    UNION ALL SELECT 'any', string_agg(phrase, '|') FROM phrases),
tallies AS (
    SELECT phrase, count(obs_id) AS hits, count(*) FILTER (confirmed) AS confirmed_hits
    FROM tests LEFT JOIN judged ON regexp_matches(wording, pattern) GROUP BY phrase)
SELECT *, confirmed_hits / nullif(hits, 0) AS hit_precision,
       confirmed_hits / (SELECT nullif(count(*), 0) FROM judged WHERE confirmed) AS hit_recall
FROM tallies"""


def confirmation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page confirms a return, training on human labels."""
    labels = read_table(spark, data_dir, "page_verdicts")
    return score_confirmations(_read_observations(spark, data_dir), labels)
