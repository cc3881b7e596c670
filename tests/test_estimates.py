"""Check that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerflow.operators import sketches
from ledgerflow.operators.ledger import estimates
from ledgerflow.queries import amounts, cohorts, rankings
from tests.builders import make_transaction, to_decimal, table
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_tolerance(value, sorted_values: list, quantile: float) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert upper_rank > lower_rank, "the answer must be one of the values"
    assert lower_rank <= (quantile + 0.001) * len(sorted_values) + 1
    assert upper_rank >= (quantile - 0.001) * len(sorted_values) - 1


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_sql = "SELECT txn_type, list(amount ORDER BY amount) FROM ledger_txns WHERE amount NOTNULL"
    amounts_by_type = dict(run_sql(data_dir, f"{amounts_sql} GROUP BY txn_type")[1])
    quantile_rows = amounts.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 12
    for txn_type, percent, n, amount in quantile_rows:
        assert n == len(amounts_by_type[txn_type])
        assert_within_rank_tolerance(amount, amounts_by_type[txn_type], percent / 100)


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
    WITH d AS (
        SELECT channel, date_trunc('month', txn_time)::DATE AS month, user_id FROM ledger_txns
        WHERE txn_type = 'DEBIT' AND channel NOTNULL AND txn_time NOTNULL AND user_id NOTNULL)
    SELECT channel, month, count(*), count(DISTINCT user_id),
           (SELECT count(DISTINCT user_id) FROM d e
            WHERE e.channel = d.channel AND e.month <= d.month)
    FROM d GROUP BY channel, month ORDER BY channel, month"""
    estimated_rows = collect_sorted_rows(cohorts.approx_active_users(spark, data_dir))
    for estimate, expected in zip(
        estimated_rows, run_sql(data_dir, exact_sql)[1], strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_top_users_match_estimated_cutoff(spark, data_dir):
    user_rows = run_sql(data_dir, rankings.USER_NET_AMOUNTS_SQL)[1]
    net_by_user = {user: net for user, _, _, net in user_rows if net is not None}
    top_users = rankings.approx_top_percentile_users(spark, data_dir).collect()
    (cutoff,) = {row.cutoff for row in top_users}
    assert_within_rank_tolerance(cutoff, sorted(net_by_user.values()), 0.9)
    assert {row[:2] for row in top_users} == {
        (user, net) for user, net in net_by_user.items() if net >= cutoff
    }


def test_sketches_stay_accurate_when_merged_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "FAN_IN", 5)
    row_count = 3_000_000
    probabilities = [percent / 100 for percent in range(1, 100)]
    df = spark.range(0, row_count, 1, 40)
    quantiles = sketches.estimate_quantiles(
        df, "id", probabilities, estimates.KLL_SKETCH_SIZE
    )
    assert [quantile / row_count for quantile in quantiles] == pytest.approx(
        probabilities, abs=0.0005
    )


def test_estimates_preserve_amounts_beyond_double_precision(spark):
    large_amount = to_decimal("9999999999999999.99")
    ledger_df = table(
        spark, "ledger_txns", [make_transaction("t", None, 1, large_amount)]
    )
    assert {
        row.amount for row in estimates.approx_amount_quantiles(ledger_df).collect()
    } == {large_amount}
    assert estimates.approx_top_percentile_users(ledger_df).collect() == [
        (1, large_amount, large_amount)
    ]
