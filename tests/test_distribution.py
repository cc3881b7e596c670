"""Compare distribution statistics with pandas and NumPy reference results."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from ledgerflow.operators.ledger import distribution, outliers
from ledgerflow.operators.ledger.distribution import Distribution
from ledgerflow.queries.amounts import normal_fit_distance
from tests.builders import make_transaction, table
from tests.comparison import collect_sorted_rows, run_sql

SKEWED_AMOUNTS = [
    *np.random.default_rng(3).lognormal(6, 1.2, 900).round(2).tolist(),
    *[100] * 500,
    -40,
]


def make_distribution(spark, values) -> Distribution:
    return Distribution(
        table(spark, "ledger_txns", [make_transaction("t", None, 1, x) for x in values])
    )


def compute_distribution_stats(spark, values) -> dict:
    return dict(
        distribution.distribution_stats(make_distribution(spark, values)).collect()
    )


def ks_statistic(values: list[float], cdf) -> float:
    n = len(values)
    return max(
        max(cdf(x) - i / n, (i + 1) / n - cdf(x)) for i, x in enumerate(sorted(values))
    )


@pytest.mark.parametrize(
    "values", [SKEWED_AMOUNTS, [7], [1, 2], [1, 2, 10], [5] * 4], ids=len
)
def test_moments_and_quartiles_match_pandas(spark, values):
    dist = make_distribution(spark, [*values, None])
    series = pd.Series(values, dtype=float)
    shape_stats = dist.moments.select("skewness", "kurtosis").first()
    actual = [*distribution.describe_amounts(dist).first(), *shape_stats]
    expected = [*series.describe(), series.skew(), series.kurt()]
    actual_floats = [math.nan if value is None else float(value) for value in actual]
    assert actual_floats == pytest.approx(expected, rel=1e-12, nan_ok=True)


def test_stats_round_half_away_from_zero(spark):
    assert compute_distribution_stats(spark, [1000.1, 1000.2])["Variance"] == 0.01
    negative_stats = compute_distribution_stats(spark, [-1, -1.01, None])
    assert (negative_stats["Mean"], negative_stats["Median (50th Percentile)"]) == (
        -1.01,
        -1.01,
    )
    assert negative_stats["Count"] == 3


def test_stats_are_numerically_stable_for_large_amounts(spark):
    shifted_stats = compute_distribution_stats(
        spark, [10**15 + x for x in (100, 200, 300, 400, 5000)]
    )
    stat_names = "Std Dev", "Variance", "Skewness", "Kurtosis", "IQR"
    assert [shifted_stats[name] for name in stat_names] == [
        2127.2,
        4525000,
        2.2206,
        4.9449,
        200,
    ]


@pytest.mark.parametrize("values", [SKEWED_AMOUNTS, [5, 5], list(range(51))], ids=len)
def test_histogram_matches_numpy(spark, values):
    _, lo, hi, counts, density = zip(
        *collect_sorted_rows(
            distribution.density_histogram(make_distribution(spark, values))
        )
    )
    expected_density, edges = np.histogram(values, bins=25, density=True)
    assert list(counts) == np.histogram(values, bins=25)[0].tolist()
    assert [*lo, hi[-1]] == pytest.approx(edges)
    assert density == pytest.approx(expected_density)


def test_normal_fit_is_null_for_constant_amounts(spark):
    constant_dist = make_distribution(spark, [5, 5])
    curve = collect_sorted_rows(distribution.normal_fit(constant_dist), "x", "density")
    assert (len(curve), curve[0], curve[-1]) == (200, (-495, None), (505, None))
    assert distribution.compute_ks_distances(constant_dist).first() == (2, None, None)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_ks_distances_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    credits_sql = "SELECT amount::DOUBLE FROM ledger_txns WHERE txn_type = 'CREDIT' AND amount NOTNULL"
    values = [amount for (amount,) in run_sql(data_dir, credits_sql)[1]]
    min_value = min(values)
    value_range = max(values) - min(values)
    expected = (
        len(values),
        ks_statistic(values, NormalDist.from_samples(values).cdf),
        ks_statistic(values, lambda x: (x - min_value) / value_range),
    )
    assert tuple(normal_fit_distance(spark, data_dir).first()) == pytest.approx(
        expected, rel=1e-11
    )


def test_amount_on_iqr_fence_is_not_an_outlier(spark):
    dist = make_distribution(spark, [-0.21, -0.2, 0.1, 0.1, 0.2, 0.3, 0.3, 0.6, 0.61])
    assert collect_sorted_rows(outliers.box_outliers(dist), "side") == [
        ("high",),
        ("low",),
    ]
    assert collect_sorted_rows(
        outliers.box_summary(dist), "whisker_lo", "whisker_hi"
    ) == [(-0.2, 0.6)]


def test_upper_whisker_is_clamped_to_q3(spark):
    summary = outliers.box_summary(make_distribution(spark, [0, 0, 0, 100])).first()
    assert summary.whisker_hi == summary.q3 == 25


def test_accepts_integer_columns(spark):
    summary = distribution.describe_amounts(
        Distribution(spark.range(1, 5), "id")
    ).first()
    assert (summary.q1, summary.median, summary.q3) == (1.75, 2.5, 3.25)


@pytest.mark.parametrize("kind", ["double", "decimal(9,3)"])
def test_rejects_column_types_with_sub_cent_precision(spark, kind):
    with pytest.raises(TypeError, match="scale or cast"):
        Distribution(
            spark.range(1, 5).selectExpr(f"cast(id / 1000 AS {kind}) AS amount")
        )
