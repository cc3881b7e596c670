import pytest

from ledgerflow.concurrency import run_concurrently


def test_returns_results_in_submission_order(spark):
    assert run_concurrently(
        spark, spark.range(10**6).count, spark.range(3).count
    ) == [10**6, 3]


def test_raises_error_only_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "finance")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty("team")) == [
            "finance"
        ]
    finally:
        sc.setLocalProperty("team", None)
