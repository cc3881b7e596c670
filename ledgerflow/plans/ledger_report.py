"""The ledger report: five analyses whose tables are published together.

    highest debits    top_ranked
    channels          channel_counts, channel_totals
    credit amounts    distribution_stats; for charts also density_histogram, normal_fit,
                      box_summary and box_outliers
    cohorts           cohort_matrix, cohort_sizes; for charts also cohort_heat_cells
    net amounts       net_leaderboard, top_percentile_users

Each analysis aggregates only the ledger columns it needs, once, and derives its tables from that.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.concurrency import run_concurrently
from ledgerflow.operators.ledger import (
    channels,
    cohorts,
    distribution,
    highest,
    net,
    outliers,
)
from ledgerflow.operators.ledger.bookings import CREDIT, DEBIT, filter_ledger
from ledgerflow.plans.ledger_load import LEDGER_SHEET, write_ledger
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.snapshots import SnapshotTransaction, Snapshot, Store

# The channel whose highest debits the report ranks.
RANKED_CHANNEL = "IMPS"


def publish_report(
    txns: DataFrame, output_dir: str, file_format: str = "parquet", charts: bool = False
) -> DataFrame:
    """Write the report to `output_dir`, replacing the previous one, and return its manifest.

    The manifest lists each table's name and stored row count. Read the tables with
    `Store(spark, output_dir).latest().read(name)`.
    """
    with Store(txns.sparkSession, output_dir).commit() as transaction:
        table_names = _ReportWriter(transaction, txns, file_format, charts).write()
    manifest_entries = [
        F.struct(
            F.lit(name).alias("table_name"),
            transaction.read(name).agg(F.count("*")).scalar().alias("row_count"),
        )
        for name in table_names
    ]
    return _single_row_df(transaction).select(F.inline(F.array(*manifest_entries)))


def analyse_workbooks(
    workbooks: DataFrame,
    output_dir: str,
    sheet_name: str = LEDGER_SHEET,
    time_format: str | None = None,
) -> DataFrame:
    """Load XLSX statements, write the report with its chart data, and return the summary metrics.

    The ledger, its quarantine, the report and `headline_answers` form one snapshot, which replaces
    the previous output. Blank amounts count as zero when netting, so every user has a net amount.
    """
    with Store(workbooks.sparkSession, output_dir).commit() as transaction:
        txns = write_ledger(transaction, workbooks, sheet_name, time_format)
        _ReportWriter(transaction, txns, charts=True, blanks_as_zero=True).write()
        transaction.progress["report_tables"].append("headline_answers")
        return transaction.write("headline_answers", headline_answers(transaction))


def headline_answers(snapshot: Snapshot) -> DataFrame:
    """Return one row with the ledger's row count and one metric from each of the five analyses."""
    read = snapshot.read
    ranked_debits = filter_ledger(read("ledger"), DEBIT, [RANKED_CHANNEL])
    txn_count = F.coalesce(F.sum("total_transactions"), F.lit(0))
    metrics = {
        "txn_count": read("channel_totals").agg(txn_count),
        "seventh_imps_debit": highest.get_nth_highest_amount(ranked_debits, 7),
        "listed_txns": read("channel_counts").agg(txn_count),
        "credit_median": read("box_summary").select("median"),
        "cohorts": read("cohort_sizes").agg(F.count("*")),
        "top_users": read("top_percentile_users").agg(F.count("*")),
    }
    return _single_row_df(snapshot).select(
        *(df.scalar().alias(name) for name, df in metrics.items())
    )


@dataclass(frozen=True, eq=False)
class _ReportWriter:
    """Writes the report tables within a snapshot transaction."""

    draft: SnapshotTransaction
    txns: DataFrame
    file_format: str = "parquet"
    charts: bool = False
    blanks_as_zero: bool = False

    def write(self) -> list[str]:
        """Write all report tables, replacing the previous report's, and return their names."""
        tables = self.draft.tables
        for name in self.draft.progress.get("report_tables", []):
            del tables[name]
        non_report_tables = set(tables)
        run_concurrently(
            self.txns.sparkSession,
            self._write_credits,
            self._write_net_amounts,
            self._write_cohorts,
            self._write_channels,
            self._write_highest_debits,
        )
        self.draft.progress["report_tables"] = sorted(set(tables) - non_report_tables)
        return self.draft.progress["report_tables"]

    def _write_highest_debits(self) -> None:
        debits = filter_ledger(self.txns, DEBIT, [RANKED_CHANNEL])
        self._store("top_ranked", highest.top_ranked(debits))

    def _write_channels(self) -> None:
        totals = self._store("channel_totals", channels.channel_totals(self.txns))
        self._store("channel_counts", channels.channel_counts_from_totals(totals))

    def _write_credits(self) -> None:
        credits = distribution.Distribution(filter_ledger(self.txns, CREDIT))
        self._store("distribution_stats", distribution.distribution_stats(credits))
        if self.charts:
            run_concurrently(
                self.txns.sparkSession,
                lambda: self._store(
                    "density_histogram", distribution.density_histogram(credits)
                ),
                lambda: self._store("normal_fit", distribution.normal_fit(credits)),
                lambda: self._store("box_summary", outliers.box_summary(credits)),
                lambda: self._store("box_outliers", outliers.box_outliers(credits)),
            )

    def _write_cohorts(self) -> None:
        active_users = checkpoint_reliably(cohorts.cohort_active_users(self.txns))
        self._store(
            "cohort_matrix",
            cohorts.pivot_cohort_matrix(cohorts.cohort_matrix(active_users)),
        )
        self._store("cohort_sizes", cohorts.cohort_sizes_from_cells(active_users))
        if self.charts:
            self._store("cohort_heat_cells", cohorts.cohort_heat_cells(active_users))

    def _write_net_amounts(self) -> None:
        txns = self.txns.fillna({"amount": 0}) if self.blanks_as_zero else self.txns
        leaderboard = self._store("net_leaderboard", net.net_leaderboard(txns))
        self._store("top_percentile_users", net.top_percentile_users(leaderboard))

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return self.draft.write(name, df, self.file_format)


def _single_row_df(snapshot: Snapshot) -> DataFrame:
    """Return a single-row DataFrame for selecting scalar subqueries."""
    return snapshot.store.spark.sql("SELECT 1")
