"""Incrementally maintain ledger aggregates from a stream of bookings.

Bookings can arrive months late and must still be counted, so there are no watermarks. State is per
day, user or channel, never per booking. Each job returns a writer; see `sink.run_available_now`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.operators.ledger.bookings import DEBIT, filter_ledger, filter_not_null
from ledgerflow.operators.ledger.channels import channel_day_totals
from ledgerflow.operators.ledger.cohorts import (
    CELL_KEY,
    count_cohort_cells,
    collect_user_active_months,
)
from ledgerflow.operators.ledger.highest import get_top_n_amounts
from ledgerflow.operators.ledger.net import user_net_amounts
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.snapshots import SnapshotTransaction, Store
from ledgerflow.streaming.sink import commit_each_batch


def maintain_channel_day_totals(bookings: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain `channel_day_totals`, upserting only the days and channels that changed."""
    totals = channel_day_totals(bookings)
    return _upsert_changes(totals, store, "channel_day_totals", ["txn_date", "channel"])


def maintain_user_net_amounts(bookings: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain `user_net_amounts`, upserting only the users that changed."""
    return _upsert_changes(
        user_net_amounts(bookings), store, "user_net_amounts", ["user_id"]
    )


def maintain_highest_debits(
    bookings: DataFrame, store: Store, n: int = 7
) -> DataStreamWriter:
    """Maintain `highest_debits`, the top n distinct debit amounts per channel.

    An amount that leaves the top n can never re-enter it, so the ranking is the only state needed.
    """
    table = "highest_debits"
    debits = filter_not_null(filter_ledger(bookings, DEBIT), "channel", "amount")
    amount_counts = debits.select("channel", "amount", F.lit(1).alias("tied_rows"))

    def update_ranking(txn: SnapshotTransaction, batch: DataFrame) -> None:
        if table in txn.tables:
            batch = txn.read(table).drop("rnk").unionByName(batch)
        txn.write(table, get_top_n_amounts(batch, ["channel"], n))

    return commit_each_batch(amount_counts, store, table, update_ranking)


def maintain_cohort_cells(bookings: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain `cohort_cells`, tracking each user's active months in `user_months`.

    A user with a new active month is subtracted from their old cells and added to their new ones.
    This also handles a late debit moving them to an earlier cohort. Other users are not recounted.
    """

    def update_cohort_counts(txn: SnapshotTransaction, batch: DataFrame) -> None:
        changed_users = txn.upsert(
            "user_months", _users_with_new_months(txn, batch), ["user_id"]
        )
        previous_counts = count_cohort_cells(changed_users, "months_before")
        deltas = count_cohort_cells(changed_users).unionByName(
            previous_counts.withColumn("active_users", -F.col("active_users"))
        )
        if "cohort_cells" in txn.tables:
            deltas = deltas.unionByName(txn.read("cohort_cells"))
        cells = deltas.groupBy(*CELL_KEY).agg(
            F.sum("active_users").alias("active_users")
        )
        txn.write("cohort_cells", cells.filter(F.col("active_users") > 0))

    return commit_each_batch(bookings, store, "cohort_cells", update_cohort_counts)


def _users_with_new_months(txn: SnapshotTransaction, batch: DataFrame) -> DataFrame:
    """Return users with a new active month in the batch, with all `months` and `months_before`."""
    batch_users = collect_user_active_months(batch)
    if "user_months" not in txn.tables:
        return batch_users.withColumn("months_before", F.lit(None).cast("array<date>"))
    batch_users = checkpoint_reliably(batch_users)
    stored_users = txn.look_up("user_months", batch_users.select("user_id"))
    previous_state = stored_users.select(
        "user_id", F.col("months").alias("months_before")
    )
    previous_months = F.coalesce("months_before", F.array())
    users = batch_users.join(previous_state, "user_id", "left")
    merged = users.withColumn("months", F.array_union(previous_months, "months"))
    return merged.filter(F.size("months") > F.size(previous_months))


def _upsert_changes(
    totals: DataFrame, store: Store, table: str, key: list[str]
) -> DataStreamWriter:
    def upsert_batch(txn: SnapshotTransaction, changed_rows: DataFrame) -> None:
        txn.upsert(table, changed_rows, key)

    return commit_each_batch(totals, store, table, upsert_batch)
