"""Reports on what a run, or a series of runs, achieved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cells import (
    folded,
    is_empty,
    null_to_empty,
    empty_to_null,
    parse_amount,
    parse_price,
)
from ledgerflow.functions.numeric import MONEY_TOTAL_TYPE
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.returns.resolution import Evidence, with_screening_columns
from ledgerflow.operators.returns.rules import screening_rules, filter_undecided
from ledgerflow.operators.returns.tasks import (
    DONE,
    NEEDS_REVIEW,
    PENDING,
    drop_short_rows,
    has_status,
)
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.tables import ROW_KEY

# Run numbers are generated in blocks of this size, so that no task has to produce them all.
_RUNS_PER_BLOCK = 100_000


def summarize_run(results: DataFrame) -> DataFrame:
    """One row with the total, successful and failed counts; zeros if there are no results."""
    success = F.col("success")
    return results.agg(
        F.count("*").alias("total"),
        F.count_if(success).alias("successful"),
        F.count_if(~success).alias("failed"),
    )


def count_platform_outcomes(results: DataFrame) -> DataFrame:
    """The number of results per platform, whatever its spelling, and outcome."""
    by_outcome = results.groupBy(folded("platform").alias("platform"), "return_status")
    return by_outcome.agg(F.count("*").alias("tasks"))


def build_run_detail(tasks: DataFrame, reported: DataFrame) -> DataFrame:
    """An audit line for each reported result of a known task. A task may have many results."""
    results = reported.select(
        "result_id",
        *ROW_KEY,
        "success",
        "return_status",
        empty_to_null("log_message").alias("message"),
    )
    items = tasks.select(*ROW_KEY, "order_id", "amount")
    return join_lookup(results.distinct(), items, ROW_KEY).select(
        "result_id",
        *ROW_KEY,
        "success",
        null_to_empty("order_id").alias("order_id"),
        parse_price("amount").alias("amount"),
        "return_status",
        "message",
    )


def compute_order_return_progress(tasks: DataFrame) -> DataFrame:
    """Roll line items up to orders, whose return is 'complete', 'partial' or 'none'."""
    items = drop_short_rows(tasks).filter(~is_empty("order_id"))
    refunded = F.sum(F.when(has_status(DONE), parse_amount("refund_amount")))
    orders = items.groupBy("order_id").agg(
        F.count("*").alias("line_items"),
        F.count_if(has_status(DONE)).alias("done"),
        F.count_if(has_status(NEEDS_REVIEW)).alias("needs_review"),
        F.count_if(has_status(PENDING)).alias("pending"),
        F.coalesce(refunded, F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("refunded"),
    )
    done = F.col("done")
    progress = F.when(done == F.col("line_items"), "complete").when(done == 0, "none")
    return orders.withColumn("progress", progress.otherwise("partial"))


def simulate_reruns(tasks: DataFrame, evidence: Evidence) -> DataFrame:
    """What each run achieves when failed attempts are retried until none is left to try.

    A task takes part in runs 1 to k, where its k-th observation is its first without an error,
    or its last. All runs therefore follow from how many tasks have each k, with no loop over runs.
    """
    known = with_screening_columns(
        tasks, evidence.platforms, checkpoint_reliably(evidence.orders())
    )
    eligible = filter_undecided(known, screening_rules()).select(*ROW_KEY)
    histories = _count_attempts_until_completed(evidence.observations).join(
        eligible, ROW_KEY
    )
    lengths = histories.groupBy("attempts", "offered").agg(F.count("*").alias("tasks"))

    block_starts = F.sequence(F.lit(1), "attempts", F.lit(_RUNS_PER_BLOCK))
    blocks = lengths.withColumn("first_run", F.explode(block_starts)).repartition(
        "first_run"
    )
    last_run = F.least(F.col("first_run") + _RUNS_PER_BLOCK - 1, "attempts")
    runs = blocks.withColumn("run_no", F.explode(F.sequence("first_run", last_run)))

    def tasks_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("tasks")).otherwise(0))

    offered_now = F.when(F.col("run_no") == F.col("attempts"), F.col("offered"))
    return runs.groupBy(F.col("run_no").cast("int").alias("run_no")).agg(
        F.sum("tasks").alias("tried"),
        tasks_where(offered_now.isNull()).alias("failed"),
        tasks_where(~offered_now).alias("no_offer"),
        tasks_where(offered_now).alias("finished"),
    )


def _count_attempts_until_completed(observations: DataFrame) -> DataFrame:
    """Each task's `attempts` up to its first without an error, and whether that one `offered`.

    `offered` is null if every attempt broke off.
    """
    offered = F.col("return_offered").eqNullSafe(True)
    completed = (
        observations.filter(F.isnull("error_text"))
        .groupBy(*ROW_KEY)
        .agg(
            F.min("obs_id").alias("completed_id"),
            F.min_by(offered, "obs_id").alias("offered"),
        )
    )
    attempts = observations.select(*ROW_KEY, "obs_id")
    marked = join_lookup(attempts, checkpoint_reliably(completed), ROW_KEY, "left")
    made = marked.filter(
        F.isnull("completed_id") | (F.col("obs_id") <= F.col("completed_id"))
    )
    return made.groupBy(*ROW_KEY).agg(
        F.count_distinct("obs_id").alias("attempts"), F.max("offered").alias("offered")
    )
