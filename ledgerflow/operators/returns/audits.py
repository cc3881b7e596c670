"""Audit checks that flag return tasks for manual review."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import cells, page_text
from ledgerflow.functions.numeric import MONEY_TOTAL_TYPE
from ledgerflow.operators.joins import join_lookup
from ledgerflow.operators.ranks import with_row_number
from ledgerflow.operators.returns.tasks import (
    DONE,
    NEEDS_REVIEW,
    PENDING,
    drop_short_rows,
    has_status,
)
from ledgerflow.scratch import checkpoint_reliably
from ledgerflow.sources.tables import ROW_KEY

ITEM_KEY = ["order_id", "product_link"]


def find_duplicate_pending_tasks(tasks: DataFrame) -> DataFrame:
    """Find pending rows that duplicate a done or pending row for the same item.

    The canonical (lead) row is the item's first done row, or its first pending row if none is
    done. It is found by aggregation, so the rows of a hot key are never collected or self-joined.
    """
    has_item_key = ~cells.is_empty("order_id") & ~cells.is_empty("product_link")
    rows = (
        drop_short_rows(tasks)
        .filter(has_item_key & has_status(PENDING, DONE))
        .select(*ROW_KEY, *ITEM_KEY, has_status(PENDING).alias("pending"))
    )
    precedence = F.struct("pending", *ROW_KEY)
    items = rows.groupBy(*ITEM_KEY).agg(
        F.min(precedence).alias("lead"), F.count("*").alias("rows")
    )
    leads = items.filter(F.col("rows") > 1).select(
        *ITEM_KEY,
        F.col("lead.source_file").alias("lead_file"),
        F.col("lead.sheet_row").alias("lead_row"),
        (~F.col("lead.pending")).alias("lead_done"),
    )
    is_lead = (F.col("source_file") == F.col("lead_file")) & (
        F.col("sheet_row") == F.col("lead_row")
    )
    duplicates = join_lookup(
        rows.filter("pending"), checkpoint_reliably(leads), ITEM_KEY
    ).filter(~is_lead)
    return duplicates.select(*ROW_KEY, "order_id", "lead_file", "lead_row", "lead_done")


def check_return_windows(tasks: DataFrame, run_date: date) -> DataFrame:
    """Compute each pending item's return deadline and its `window_state` as of `run_date`."""
    pending = drop_short_rows(tasks).filter(has_status(PENDING))
    with_dates = pending.withColumn(
        "delivered", cells.parse_leading_date("delivery_date")
    ).withColumn(
        "deadline", F.date_add("delivered", cells.parse_day_count("return_window"))
    )
    state = (
        F.when(F.isnull("deadline"), "Unknown")
        .when(F.col("delivered") > run_date, "Not yet delivered")
        .when(F.col("deadline") < run_date, "Out of Return Window")
        .otherwise("Open")
    )
    return with_dates.select(*ROW_KEY, "deadline", state.alias("window_state"))


def refund_reconciliation(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Find items whose latest completed attempt shows a refund that differs from the price paid."""
    completed = observations.filter(F.isnull("error_text") & F.col("return_offered"))
    pages = completed.withColumn("digits", page_text.refund_digits_in("page_text"))
    latest_refunds = (
        pages.select(*ROW_KEY, "obs_id", *page_text.parse_refund_columns("digits"))
        .groupBy(*ROW_KEY)
        .agg(F.max_by("refund_amount", "obs_id").alias("shown_refund"))
    )
    prices = tasks.select(
        *ROW_KEY, "order_id", cells.parse_amount("amount").alias("amount")
    )
    price = F.col("amount")
    refund = F.col("shown_refund")
    mismatches = prices.join(latest_refunds, ROW_KEY).filter(
        (refund > 0) & (refund != price)
    )
    return mismatches.withColumn("shortfall", (price - refund).cast(MONEY_TOTAL_TYPE))


def manual_review_queue(tasks: DataFrame, desk_results: DataFrame) -> DataFrame:
    """Return the items awaiting manual review, ranked by descending amount within each platform."""
    needs_support = has_status(PENDING) & F.lower("return_status").contains("support")
    reason = F.when(has_status(NEEDS_REVIEW), "review").when(needs_support, "support")
    desk_stats = desk_results.groupBy(*ROW_KEY).agg(
        F.count_distinct("result_id").alias("tries"),
        F.bool_or("success").alias("solved"),
    )
    flagged = (
        drop_short_rows(tasks)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )
    unresolved = flagged.join(desk_stats, ROW_KEY, "left").filter(
        ~F.col("solved").eqNullSafe(True)
    )
    items = unresolved.select(
        *ROW_KEY,
        cells.folded("platform").alias("platform"),
        "reason",
        cells.parse_amount("amount").alias("amount"),
        F.coalesce("tries", F.lit(0)).alias("desk_tries"),
    )
    ranked = with_row_number(
        items, [F.desc_nulls_last("amount"), *ROW_KEY], by=["platform"]
    )
    return ranked.select(*items.columns, F.col("position").alias("queue_position"))
