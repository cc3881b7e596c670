"""The returns job: process a store's pending tasks and write the results back.

A live run commits three tables atomically: `tasks` with the results applied, `results` with one
row per resolved task, and `quarantine` with the rejected rows.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.concurrency import run_concurrently
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.returns.resolution import (
    Evidence,
    plan_returns,
    build_task_results,
    resolve_tasks,
    join_evidence,
)
from ledgerflow.operators.returns.rules import live_run_rules
from ledgerflow.operators.returns.summaries import summarize_run
from ledgerflow.operators.returns.tasks import (
    filter_runnable_tasks,
    find_rejected_tasks,
    tasks_for_order,
)
from ledgerflow.operators.returns.writeback import (
    apply_results,
    apply_rules,
    merge_results_per_task,
    with_new_status,
    get_tasks_updated_by_rules,
    get_updated_tasks,
)
from ledgerflow.plans.task_load import (
    OPEN_RUN_TABLE,
    get_file_states,
    refresh_awaiting_tasks,
)
from ledgerflow.scratch import checkpoint_reliably, written
from ledgerflow.sources.snapshots import SnapshotTransaction, Store
from ledgerflow.sources.tables import ROW_KEY
from ledgerflow.sources.workbooks import scan_sheet, extract_task_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class RunReport:
    """The counts, results and quarantined rows of a live or dry run.

    A single-commit live run also sets `stored` to the task rows it wrote, each with its `success`.
    """

    total: int
    successful: int
    failed: int
    results: DataFrame
    quarantine: DataFrame
    stored: DataFrame | None = None


def run_returns(
    store: Store,
    evidence: Evidence,
    run_time: datetime,
    order_id: str | None = None,
    dry_run: bool = False,
) -> RunReport:
    """Process all pending tasks, or those of one order, and commit a new snapshot.

    Non-pending rows are not shuffled, and a single-order run upserts only the rows it resolves.
    A dry run returns a preview without writing. A failed write raises and leaves the previous
    snapshot current.
    """
    if dry_run:
        return preview_returns(
            store.latest().read("tasks"), evidence.platforms, order_id
        )

    with store.commit() as transaction:
        if OPEN_RUN_TABLE in transaction.progress:
            raise RuntimeError(
                "the store has a stopped run; finish it with run_returns_in_steps"
            )
        tasks = transaction.read("tasks")
        selected_tasks = tasks_for_order(tasks, order_id)
        if order_id:
            evidence = evidence.about_order(order_id, selected_tasks)
        enriched_tasks, _ = run_concurrently(
            store.spark,
            lambda: checkpoint_reliably(
                join_evidence(filter_runnable_tasks(selected_tasks), evidence)
            ),
            lambda: transaction.write(
                "quarantine", find_rejected_tasks(selected_tasks)
            ),
        )
        rules = live_run_rules()

        def write_tasks() -> DataFrame:
            if not order_id:
                return _write_all_tasks(
                    transaction, apply_rules(tasks, enriched_tasks, rules, run_time)
                )
            updated_tasks = transaction.upsert(
                "tasks",
                get_tasks_updated_by_rules(enriched_tasks, rules, run_time),
                ROW_KEY,
            )
            refresh_awaiting_tasks(transaction, updated_tasks)
            return updated_tasks.join(
                build_task_results(enriched_tasks, rules).select(*ROW_KEY, "success"),
                ROW_KEY,
            )

        stored_tasks, results = run_concurrently(
            store.spark,
            write_tasks,
            lambda: transaction.write(
                "results", with_new_status(build_task_results(enriched_tasks, rules))
            ),
        )
    return replace(
        _build_run_report(results, transaction.read("quarantine")), stored=stored_tasks
    )


def preview_returns(
    tasks: DataFrame, platforms: DataFrame, order_id: str | None = None
) -> RunReport:
    """Report the planned action for each pending task without writing anything."""
    selected_tasks = tasks_for_order(tasks, order_id)
    return _build_run_report(
        plan_returns(filter_runnable_tasks(selected_tasks), platforms),
        find_rejected_tasks(selected_tasks),
    )


def preview_workbooks(
    workbooks: DataFrame, platforms: DataFrame, order_id: str | None = None
) -> RunReport:
    """Like `preview_returns`, but read XLSX task lists directly without loading them into a store.

    Each skipped file appears once in the quarantine, with a null `sheet_row`.
    """
    scan = checkpoint_reliably(scan_sheet(workbooks))
    selected_tasks = tasks_for_order(extract_task_rows(scan), order_id)
    skipped_files = get_file_states(scan).filter(F.col("file_state") != "loaded")
    rejected_rows = find_rejected_tasks(selected_tasks).filter(
        F.col("problem") != "short_row"
    )
    quarantine = rejected_rows.unionByName(
        skipped_files.toDF("source_file", "problem", "bad_value"),
        allowMissingColumns=True,
    )
    return _build_run_report(
        plan_returns(filter_runnable_tasks(selected_tasks), platforms), quarantine
    )


def run_returns_in_steps(
    store: Store,
    evidence: Evidence,
    run_time: datetime,
    steps: int,
    stop_after: int | None = None,
) -> RunReport:
    """Process tasks in `steps` batches, committing after each to limit work lost on interruption.

    If the store has an unfinished run, it resumes from its last commit with its original evidence,
    run time and step count, and produces the same output as an uninterrupted run. `stop_after`
    limits the number of steps in this call, for example to fit a maintenance window. The report
    covers all steps completed so far.
    """
    if steps < 1 or (stop_after is not None and stop_after < 1):
        raise ValueError(
            "a run, and each call that goes on with it, needs at least one step"
        )
    if OPEN_RUN_TABLE not in store.latest().progress:
        with store.commit() as transaction:
            _initialize_run(transaction, evidence, run_time, steps)

    start_snapshot = store.latest()
    run_state = start_snapshot.progress[OPEN_RUN_TABLE]
    steps_to_run = range(run_state["steps_done"], run_state["steps"])[:stop_after]
    pending_tasks = _partition_by_step(
        filter_runnable_tasks(start_snapshot.read("tasks")), run_state["steps"]
    )
    scheduled_tasks = written(
        pending_tasks.filter(F.col("step").isin(list(steps_to_run))), "due-tasks"
    )
    for step in steps_to_run:
        with store.commit() as transaction:
            _run_step(transaction, step, scheduled_tasks)
        log.info(
            "Committed step %d of %d as version %d",
            step + 1,
            run_state["steps"],
            transaction.version,
        )
    latest_snapshot = store.latest()
    return _build_run_report(
        latest_snapshot.read("results"), latest_snapshot.read("quarantine")
    )


def commit_results(
    store: Store, reported_results: DataFrame, run_time: datetime, dry_run: bool = False
) -> DataFrame:
    """Merge externally reported results into the task table, rewriting it in a new snapshot.

    Returns the stored table with an `updated` flag marking the rows that had a result. A dry run
    returns the same rows and writes nothing.
    """
    results = merge_results_per_task(reported_results)
    if dry_run:
        merged_tasks = apply_results(store.latest().read("tasks"), results, run_time)
    else:
        with store.commit() as transaction:
            results = transaction.write("reported_results", results)
            merged_tasks = _write_all_tasks(
                transaction, apply_results(transaction.read("tasks"), results, run_time)
            )
    return merged_tasks.withColumn("updated", F.isnotnull("success")).drop("success")


def _write_all_tasks(transaction: SnapshotTransaction, tasks: DataFrame) -> DataFrame:
    """Write the task table and read it back with `success`, which is non-null for updated rows."""
    stored_tasks = transaction.write("tasks", tasks)
    transaction.hide_column("tasks", "success")
    refresh_awaiting_tasks(transaction, stored_tasks.filter(F.isnotnull("success")))
    return stored_tasks


def _initialize_run(
    transaction: SnapshotTransaction, evidence: Evidence, run_time: datetime, steps: int
) -> None:
    """Parse the pages once and materialize the evidence so steps and restarts can reuse it."""
    run_concurrently(
        transaction.store.spark,
        lambda: transaction.write("run_platforms", evidence.platforms),
        lambda: transaction.write("run_orders", evidence.orders()),
        lambda: transaction.write(
            "run_attempts", _partition_by_step(evidence.attempts(), steps)
        ),
        lambda: transaction.write(
            "quarantine", find_rejected_tasks(transaction.read("tasks"))
        ),
    )
    transaction.progress[OPEN_RUN_TABLE] = {
        "run_time": run_time.isoformat(),
        "steps": steps,
        "steps_done": 0,
    }


def _partition_by_step(df: DataFrame, steps: int) -> DataFrame:
    """Hash each task key to a `step`, and cluster by it so each step reads only its own rows."""
    step = F.pmod(F.xxhash64(*ROW_KEY), F.lit(steps))
    return df.withColumn("step", step).sortWithinPartitions("step")


def _run_step(
    transaction: SnapshotTransaction, step: int, scheduled_tasks: DataFrame
) -> None:
    """Process one batch of tasks. Each task belongs to one step, so none is processed twice."""
    run_state = transaction.progress.pop(OPEN_RUN_TABLE)
    tasks = scheduled_tasks.filter(F.col("step") == step).drop("step")
    attempts = (
        transaction.read("run_attempts").filter(F.col("step") == step).drop("step")
    )
    step_results = resolve_tasks(
        tasks,
        transaction.read("run_platforms"),
        transaction.read("run_orders"),
        attempts,
    )

    write_results = transaction.append if step else transaction.write
    results = broadcast_if_small(
        write_results("results", with_new_status(step_results))
    )
    run_time = datetime.fromisoformat(run_state["run_time"])
    refresh_awaiting_tasks(
        transaction,
        transaction.upsert(
            "tasks", get_updated_tasks(tasks, results, run_time), ROW_KEY
        ),
    )
    if step + 1 < run_state["steps"]:
        transaction.progress[OPEN_RUN_TABLE] = run_state | {"steps_done": step + 1}


def _build_run_report(results: DataFrame, quarantine: DataFrame) -> RunReport:
    quarantine_count_col = quarantine.agg(F.count("*")).scalar()
    *counts, quarantine_count = (
        summarize_run(results).withColumn("set_aside", quarantine_count_col).first()
    )
    log.info(
        "%d results: %d successful, %d failed or open; %d set aside",
        *counts,
        quarantine_count
    )
    return RunReport(*counts, results, quarantine)
