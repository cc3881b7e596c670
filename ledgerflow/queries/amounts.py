"""Amount distribution queries. Each query uses credit transactions unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.mixture import fit_mixture
from ledgerflow.operators.ledger import distribution, estimates, outliers
from ledgerflow.operators.ledger.bookings import (
    CREDIT,
    filter_ledger,
    filter_debits_and_credits,
)
from ledgerflow.queries import _sql
from ledgerflow.queries._inputs import read_ledger


def _load_credit_distribution(
    spark: SparkSession, data_dir: str
) -> distribution.Distribution:
    return distribution.Distribution(
        filter_ledger(read_ledger(spark, data_dir), CREDIT)
    )


_QUARTILES_AND_FENCES = """
           quantile_cont(CAST(amount AS DECIMAL(24,4)), 0.25) AS q1,
           quantile_cont(CAST(amount AS DECIMAL(24,4)), 0.5) AS q2,
           quantile_cont(CAST(amount AS DECIMAL(24,4)), 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi"""

_QUARTILES_AS_DOUBLES = "q1::DOUBLE AS q1, q2::DOUBLE AS median, q3::DOUBLE AS q3"

_CREDIT_SUMMARY_CTE = f"""
credits AS (SELECT * FROM ledger_txns WHERE txn_type = 'CREDIT'),
summary AS (
    SELECT count(*) AS credit_rows, count(amount) AS n, sum(amount) AS total, avg(amount) AS mean,
           stddev_samp(amount) AS std, var_samp(amount) AS spread,
           min(amount) AS min_amount, max(amount) AS max_amount, {_QUARTILES_AND_FENCES}
    FROM credits)"""


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles, unrounded."""
    return distribution.describe_amounts(_load_credit_distribution(spark, data_dir))


DESCRIBE_AMOUNTS_SQL = f"""
WITH {_CREDIT_SUMMARY_CTE}
SELECT n, mean, std, min_amount, {_QUARTILES_AS_DOUBLES}, max_amount FROM summary"""


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve summary statistics shown in the report."""
    return distribution.distribution_stats(_load_credit_distribution(spark, data_dir))


DISTRIBUTION_STATS_SQL = f"""
WITH {_CREDIT_SUMMARY_CTE},
shape AS (
    SELECT skewness(amount - mean) AS skew, kurtosis(amount - mean) AS excess
    FROM credits JOIN summary ON min_amount < max_amount)
SELECT statistic, CAST(value AS DOUBLE) AS value FROM summary, shape, (VALUES
    ('Count', credit_rows),
    ('Mean', {_sql.rounded_ratio("total", "n")}),
    ('Std Dev', round(std, 2)),
    ('Min', min_amount),
    ('25th Percentile (Q1)', round(q1, 2)),
    ('Median (50th Percentile)', round(q2, 2)),
    ('75th Percentile (Q3)', round(q3, 2)),
    ('Max', max_amount),
    ('Skewness', CASE WHEN n > 2 THEN round(coalesce(skew, 0), 4) END),
    ('Kurtosis', CASE WHEN n > 3 THEN round(coalesce(excess, 0), 4) END),
    ('IQR', round(q3 - q1, 2)),
    ('Variance', round(spread, 2))) AS printed(statistic, value)"""


def density_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Compute a density histogram with `bins` equal-width bins."""
    return distribution.density_histogram(
        _load_credit_distribution(spark, data_dir), bins
    )


DENSITY_HISTOGRAM_SQL = f"""
WITH {_CREDIT_SUMMARY_CTE},
bins AS (
    SELECT CAST(unnest(range(25)) AS INTEGER) AS bin, n AS amounts,
           CAST(if(min_amount = max_amount, min_amount - 0.5, min_amount) AS DECIMAL(24,2))
               AS origin,
           (if(min_amount = max_amount, max_amount + 0.5, max_amount) - origin) * 0.04 AS width
    FROM summary WHERE n > 0)
SELECT bin, CAST(origin + bin * width AS DOUBLE) AS lo,
       CAST(origin + (bin + 1) * width AS DOUBLE) AS hi, count(amount) AS n,
       count(amount) / (CAST(width AS DOUBLE) * amounts) AS density
FROM bins LEFT JOIN credits
    ON amount >= origin + bin * width AND (amount < origin + (bin + 1) * width OR bin = 24)
GROUP BY bin, origin, width, amounts"""


def normal_fit(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Evaluate the fitted normal PDF at `points` grid points, with its one-sigma band."""
    return distribution.normal_fit(_load_credit_distribution(spark, data_dir), points)


NORMAL_FIT_SQL = f"""
WITH {_CREDIT_SUMMARY_CTE},
grid AS (SELECT CAST(unnest(range(200)) AS INTEGER) AS i, * FROM summary WHERE n > 0)
SELECT i, min_amount::DOUBLE - 500 + (max_amount::DOUBLE - min_amount + 1000) * i / 199 AS x,
       exp(-pow((x - mean) / nullif(std, 0), 2) / 2) / (std * sqrt(2 * pi())) AS density,
       mean AS mu, std AS sigma, mean - std AS band_lo, mean + std AS band_hi
FROM grid"""


def normal_fit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kolmogorov-Smirnov distances to the fitted normal and uniform distributions."""
    return distribution.compute_ks_distances(_load_credit_distribution(spark, data_dir))


def credit_mixture_fit(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Fit a Gaussian mixture, which models the amounts far better than a single normal."""
    return fit_mixture(_load_credit_distribution(spark, data_dir), components)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics: min, max, quartiles and whisker ends."""
    return outliers.box_summary(_load_credit_distribution(spark, data_dir))


BOX_SUMMARY_SQL = f"""
WITH {_CREDIT_SUMMARY_CTE}
SELECT min_amount, {_QUARTILES_AS_DOUBLES}, max_amount,
       least(q1, (SELECT min(amount) FROM credits WHERE amount >= fence_lo))::DOUBLE AS whisker_lo,
       greatest(q3, (SELECT max(amount) FROM credits WHERE amount <= fence_hi))::DOUBLE
           AS whisker_hi
FROM summary"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits whose amounts fall outside the 1.5 * IQR fences."""
    return outliers.box_outliers(_load_credit_distribution(spark, data_dir)).drop(
        "txn_type"
    )


BOX_OUTLIERS_SQL = f"""
WITH {_CREDIT_SUMMARY_CTE}
SELECT txn_id, txn_time, user_id, amount, channel, if(amount < fence_lo, 'low', 'high') AS side
FROM credits JOIN summary ON amount NOT BETWEEN fence_lo AND fence_hi"""


def channel_box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and outlier counts per channel, separately for debits and credits."""
    txns_df = filter_debits_and_credits(read_ledger(spark, data_dir))
    return outliers.compute_grouped_box_stats(txns_df, ["channel", "txn_type"])


_DEBITS_AND_CREDITS_CTE = """
movements AS (
    SELECT * FROM ledger_txns WHERE txn_type IN ('DEBIT', 'CREDIT') AND amount IS NOT NULL)"""

CHANNEL_BOX_SUMMARIES_SQL = f"""
WITH {_DEBITS_AND_CREDITS_CTE},
boxes AS (
    SELECT channel, txn_type, count(*) AS n, {_QUARTILES_AND_FENCES}
    FROM movements GROUP BY channel, txn_type)
SELECT b.channel, b.txn_type, n, {_QUARTILES_AS_DOUBLES},
       count(amount) AS outliers, count(DISTINCT user_id) AS outlier_users
FROM boxes b LEFT JOIN movements m
    ON m.channel IS NOT DISTINCT FROM b.channel AND m.txn_type = b.txn_type
    AND amount NOT BETWEEN fence_lo AND fence_hi
GROUP BY ALL"""


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim debit and credit outliers separately until the IQR fences converge."""
    return outliers.trim_outliers_iteratively(read_ledger(spark, data_dir))


REPEATED_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE {_DEBITS_AND_CREDITS_CTE},
passes(txn_type, round_no, n, lo, hi, kept) AS (
    SELECT txn_type, 0, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, list(amount)
    FROM movements GROUP BY txn_type
    UNION ALL
    SELECT txn_type, round_no + 1, len(kept), fence_lo, fence_hi,
           [amount FOR amount IN kept IF amount BETWEEN fence_lo AND fence_hi]
    FROM passes JOIN (
        SELECT txn_type, {_QUARTILES_AND_FENCES}
        FROM (SELECT txn_type, unnest(kept) AS amount FROM passes) GROUP BY txn_type
    ) USING (txn_type)
    WHERE n IS DISTINCT FROM len(kept))
SELECT txn_type, round_no, n, lo AS fence_lo, hi AS fence_hi, n - len(kept) AS removed
FROM passes WHERE round_no > 0"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles, separately for debits and credits."""
    return estimates.approx_amount_quantiles(read_ledger(spark, data_dir))
