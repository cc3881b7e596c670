"""Extract listed orders and return attempt outcomes from captured pages.

Page text is much larger than the fields extracted from it, so it is parsed before any shuffle.
Observations with the same `obs_id` are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import page_text
from ledgerflow.functions.page_text import ORDER_ID_PATTERN, SUCCESS_PHRASES
from ledgerflow.operators.bloom import bloom_prefilter
from ledgerflow.operators.joins import join_lookup
from ledgerflow.sources.tables import ROW_KEY


def listed_orders(
    order_pages: DataFrame, id_pattern: str = ORDER_ID_PATTERN
) -> DataFrame:
    """Return the distinct `order_id` values found on the order listing pages."""
    order_id = F.explode(page_text.extract_order_ids("page_text", id_pattern)).alias(
        "order_id"
    )
    return order_pages.select(order_id).distinct()


def match_orders(tasks: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `order_found`. `orders` must be the stored or checkpointed output of `listed_orders`.

    Extracting the ids first allows an equi-join instead of searching every page for every order.
    """
    found_orders = orders.withColumn("order_found", F.lit(True))
    return join_lookup(tasks, found_orders, ["order_id"], "left").fillna(
        {"order_found": False}
    )


def extract_return_ids(observations: DataFrame) -> DataFrame:
    """Extract the return or refund id from each observed page."""
    return_id = page_text.return_id_in("page_text").alias("return_id")
    return observations.select("obs_id", return_id).distinct()


def extract_refund_amounts(observations: DataFrame) -> DataFrame:
    """Extract the first labelled amount from each observed page, flagging any with no digits."""
    pages = observations.withColumn("digits", page_text.refund_digits_in("page_text"))
    return pages.select("obs_id", *page_text.parse_refund_columns("digits")).distinct()


def detect_success(
    observations: DataFrame, phrases: Sequence[str] = SUCCESS_PHRASES
) -> DataFrame:
    """Flag whether each observed page contains a success phrase."""
    pages = observations.withColumn("lower_text", page_text.lower_or_empty("page_text"))
    looks_successful = page_text.contains_any("lower_text", phrases).alias(
        "looks_successful"
    )
    return pages.select("obs_id", looks_successful).distinct()


def parse_attempts(
    observations: DataFrame, phrases: Sequence[str] = SUCCESS_PHRASES
) -> DataFrame:
    """Parse each observation into an `attempt` struct. Supports batch and streaming input."""
    pages = observations.withColumns(
        {
            "digits": page_text.refund_digits_in("page_text"),
            "lower_text": page_text.lower_or_empty("page_text"),
        }
    )
    attempt = F.struct(
        "error_text",
        F.col("return_offered").eqNullSafe(True).alias("return_offered"),
        page_text.return_id_in("page_text").alias("return_id"),
        *page_text.parse_refund_columns("digits"),
        page_text.contains_any("lower_text", phrases).alias("looks_successful"),
    )
    return pages.select(*ROW_KEY, "obs_id", attempt.alias("attempt"))


def get_latest_attempts(
    observations: DataFrame, phrases: Sequence[str] = SUCCESS_PHRASES
) -> DataFrame:
    """Return the latest `attempt` for each observed task."""
    attempts = parse_attempts(observations, phrases)
    return attempts.groupBy(*ROW_KEY).agg(
        F.max_by("attempt", "obs_id").alias("attempt")
    )


def get_first_completed_attempts(
    observations: DataFrame, phrases: Sequence[str] = SUCCESS_PHRASES
) -> DataFrame:
    """Return each task's first error-free `attempt`, or its first attempt if all had errors."""
    priority = F.struct(F.isnotnull("attempt.error_text"), "obs_id")
    attempts = parse_attempts(observations, phrases)
    return attempts.groupBy(*ROW_KEY).agg(
        F.min_by("attempt", priority).alias("attempt")
    )


def success_phrase_audit(
    observations: DataFrame,
    verdicts: DataFrame,
    phrases: Sequence[str] = SUCCESS_PHRASES,
) -> DataFrame:
    """Compute the precision and recall of each phrase, and of 'any', against human labels."""
    phrase_groups = [(phrase, [phrase]) for phrase in phrases] + [("any", phrases)]
    hit_columns = {f"hit_{index}": group for index, group in enumerate(phrase_groups)}
    pages = bloom_prefilter(observations, verdicts.select("obs_id")).withColumn(
        "lower_text", page_text.lower_or_empty("page_text")
    )
    hits = [
        page_text.contains_any("lower_text", group_phrases).alias(column)
        for column, (_, group_phrases) in hit_columns.items()
    ]
    labelled = pages.select("obs_id", *hits).distinct().join(verdicts, "obs_id")

    def build_metrics(label: str, hit: Column) -> Column:
        hit_count = F.count_if(hit)
        confirmed_hits = F.count_if(hit & F.col("confirmed"))
        return F.struct(
            F.lit(label).alias("phrase"),
            hit_count.alias("hits"),
            confirmed_hits.alias("confirmed_hits"),
            F.try_divide(confirmed_hits, hit_count).alias("hit_precision"),
            F.try_divide(confirmed_hits, F.count_if("confirmed")).alias("hit_recall"),
        )

    metrics = [
        build_metrics(label, F.col(column))
        for column, (label, _) in hit_columns.items()
    ]
    return labelled.agg(F.array(*metrics).alias("tallies")).select(F.inline("tallies"))
