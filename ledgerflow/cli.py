"""Payment-ledger analytics and product-return processing on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.operators.ledger.bookings import run_ledger_sql
from ledgerflow.operators.returns.resolution import Evidence
from ledgerflow.plans import ledger_load, ledger_report, returns_run, task_load
from ledgerflow.queries import all_queries
from ledgerflow.session import build_session
from ledgerflow.sources.snapshots import FORMAT_OPTIONS, Store
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.workbook_export import save_workbook_folder
from ledgerflow.sources.workbooks import stream_workbook_folder, read_workbook_folder
from ledgerflow.streaming import ledger as ledger_streams
from ledgerflow.streaming import returns as return_streams
from ledgerflow.streaming.arrivals import read_parquet_stream
from ledgerflow.streaming.sink import run_available_now

LEDGER_STREAMS = {
    "channel-day-totals": ledger_streams.maintain_channel_day_totals,
    "user-net-amounts": ledger_streams.maintain_user_net_amounts,
    "highest-debits": ledger_streams.maintain_highest_debits,
    "cohort-cells": ledger_streams.maintain_cohort_cells,
}
RETURN_STREAMS = ("task-lists", "desk-results", "observations")

ARGUMENTS = {
    "folder": {"help": "the folder of the files"},
    "job": {"choices": [*LEDGER_STREAMS, *RETURN_STREAMS]},
    "kind": {"choices": ["ledger", "tasks"]},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "path": {"help": "an existing parquet table"},
    "statement": {"help": "Spark SQL in which the ledger is called transactions"},
    "table": {"help": "a table of the store"},
    "--store": {"required": True, "help": "the folder that holds the snapshots"},
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--charts": {
        "action": "store_true",
        "help": "also write the numbers behind the charts",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "show the outcome without writing anything",
    },
    "--evidence": {
        "help": "for observations: the folder with platforms and order_pages"
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "the most files to take into one batch"},
    "--format": {"choices": list(FORMAT_OPTIONS), "default": "parquet"},
    "--keep": {
        "type": int,
        "default": 2,
        "help": "how many snapshots must stay readable",
    },
    "--order-id": {"help": "take only the line items of this order"},
    "--out": {"help": "also write the whole result to this new parquet folder"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the stamp on results; default now",
    },
    "--sheet": {
        "default": ledger_load.LEDGER_SHEET,
        "help": "the sheet that holds the bookings",
    },
    "--steps": {
        "type": int,
        "default": 10,
        "help": "how many commits a new run is split into",
    },
    "--stop-after": {"type": int, "help": "stop after this many steps"},
    "--time-format": {"help": "how the sheets spell times, such as 'dd/MM/yyyy HH:mm'"},
    "--version": {"type": int, "help": "an earlier version instead of the latest"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows of the result to print",
    },
}


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Register an existing Parquet table as a store's ledger or tasks, without copying it."""
    job = ledger_load.adopt_ledger if args.kind == "ledger" else task_load.adopt_tasks
    job(args.path, Store(spark, args.store))


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load XLSX statements, write the full report and print its summary."""
    workbooks = read_workbook_folder(spark, args.folder)
    return ledger_report.analyse_workbooks(
        workbooks, args.store, args.sheet, args.time_format
    )


def load_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load XLSX statements as a store's ledger, and print quarantined row counts by problem."""
    workbooks = read_workbook_folder(spark, args.folder)
    store = Store(spark, args.store)
    snapshot = ledger_load.load_ledger(workbooks, store, args.sheet, args.time_format)
    return snapshot.read("quarantine").groupBy("problem").count()


def merge_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert later exports into a store's ledger, and print row counts by merge action."""
    exports = read_table(spark, args.data, "ledger_sheet_rows")
    snapshot = ledger_load.merge_exports(exports, Store(spark, args.store))
    return snapshot.read("merge_actions").groupBy("action").count()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the report for a store's ledger to that store, and print its manifest."""
    ledger = Store(spark, args.store).latest().read("ledger")
    return ledger_report.publish_report(ledger, args.store, args.format, args.charts)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against a store's ledger."""
    return run_ledger_sql(
        Store(spark, args.store).latest().read("ledger"), args.statement
    )


def load_tasks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load XLSX task lists as a store's tasks, and print the files that could not be read."""
    workbooks = read_workbook_folder(spark, args.folder)
    return task_load.load_tasks(workbooks, Store(spark, args.store)).read(
        "unreadable_files"
    )


def run_returns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a store's pending tasks, and print the results."""
    store = Store(spark, args.store)
    evidence = Evidence.read(spark, args.data)
    run = returns_run.run_returns(
        store, evidence, args.run_time, args.order_id, args.dry_run
    )
    return run.results


def run_in_steps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process a store's pending tasks in multiple commits, or resume an interrupted run."""
    store = Store(spark, args.store)
    evidence = Evidence.read(spark, args.data)
    step_args = args.steps, args.stop_after
    return returns_run.run_returns_in_steps(
        store, evidence, args.run_time, *step_args
    ).results


def commit_results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge support desk results into a store's tasks, and print the updated rows."""
    store = Store(spark, args.store)
    results = read_table(spark, args.data, "desk_results")
    return returns_run.commit_results(
        store, results, args.run_time, args.dry_run
    ).filter("updated")


def export_tasks(spark: SparkSession, args: Namespace) -> None:
    """Export a store's tasks and their outcomes as XLSX task lists to an empty folder."""
    save_workbook_folder(
        task_load.export_tasks(Store(spark, args.store).latest()), args.folder
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a store from new files in a folder."""
    writer = _build_stream_writer(spark, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a table from a store."""
    store = Store(spark, args.store)
    return (store.at(args.version) if args.version else store.latest()).read(args.table)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an incrementally written table into a single folder."""
    Store(spark, args.store).compact(args.table)


def unneeded(spark: SparkSession, args: Namespace) -> None:
    """List store folders that the latest snapshots do not reference. Nothing is deleted."""
    for folder in Store(spark, args.store).unneeded_folders(args.keep):
        print(folder)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a folder of input tables."""
    return all_queries()[args.name](spark, args.data)


COMMAND_ARGUMENTS = {
    adopt: "kind path --store",
    analyse: "folder --store --sheet --time-format",
    load_ledger: "folder --store --sheet --time-format",
    merge_exports: "--store --data",
    report: "--store --format --charts",
    sql: "statement --store --out --rows",
    load_tasks: "folder --store --rows",
    run_returns: "--store --data --dry-run --order-id --run-time --out --rows",
    run_in_steps: "--store --data --steps --stop-after --run-time --rows",
    commit_results: "--store --data --dry-run --run-time --rows",
    export_tasks: "folder --store",
    follow: "job folder --store --evidence --every --files-per-batch --run-time",
    show: "table --store --version --out --rows",
    compact: "table --store",
    unneeded: "--store --keep",
    query: "name --data --out --rows",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMAND_ARGUMENTS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        # Streaming jobs default to the current time of each micro-batch instead.
        run_time = None if command is follow else datetime.now()
        subparser.set_defaults(command=command, out=None, rows=20, run_time=run_time)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    spark = build_session()
    result = args.command(spark, args)
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
        result = spark.read.parquet(args.out)
    result.show(args.rows, truncate=60)


def _build_stream_writer(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    store = Store(spark, args.store)

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(spark, args.folder, table, args.files_per_batch)

    if args.job in LEDGER_STREAMS:
        return LEDGER_STREAMS[args.job](read_stream("ledger_txns"), store)
    if args.job == "task-lists":
        uploads = stream_workbook_folder(spark, args.folder, args.files_per_batch)
        return return_streams.ingest_workbooks(uploads, store)
    if args.job == "desk-results":
        results = read_stream("desk_results")
        return return_streams.commit_reported_results(results, store, args.run_time)
    if not args.evidence:
        raise SystemExit("following observations needs --evidence")
    static_dfs = [
        read_table(spark, args.evidence, table)
        for table in ("platforms", "order_pages")
    ]
    evidence = Evidence(*static_dfs, read_stream("observations"))
    return return_streams.resolve_incrementally(evidence, store, args.run_time)
