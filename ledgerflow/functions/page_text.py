"""Extract fields from the visible text of captured shop pages. The full text is always searched."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.cells import ColumnOrName, null_to_empty, empty_to_null
from ledgerflow.functions.numeric import MONEY_TYPE

# Patterns for order ids, and for labelled return ids and refund amounts on confirmation pages.
ORDER_ID_PATTERN = r"OD[0-9]{18}"
RETURN_ID_PATTERN = r"(?iU)(?:return|refund)\s*(?:id|#|number)[:\s]*([a-z0-9]+)"
REFUND_PATTERN = r"(?iU)(?:refund|amount)[:\s]*+₹?\s*([0-9,]+(?:\.[0-9]{2})?)"

# Phrases treated as confirmation of a return.
SUCCESS_PHRASES = (
    "return initiated",
    "return placed",
    "return request",
    "successfully",
    "pickup scheduled",
)


def extract_order_ids(text: ColumnOrName, pattern: str = ORDER_ID_PATTERN) -> Column:
    """Extract all order ids, including those embedded in longer alphanumeric strings."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def return_id_in(text: ColumnOrName) -> Column:
    """Extract the first labelled return or refund id verbatim, or null if there is none."""
    return empty_to_null(F.regexp_extract(text, RETURN_ID_PATTERN, 1))


def refund_digits_in(text: ColumnOrName) -> Column:
    """Extract the first labelled amount, without commas: null if absent, '' for a bare 'refund,'.

    The pattern's possessive quantifier (`*+`) keeps matching linear on long runs of whitespace.
    """
    return F.replace(
        empty_to_null(F.regexp_extract(text, REFUND_PATTERN, 1)), F.lit(",")
    )


def parse_refund_columns(digits_col: str) -> list[Column]:
    """Derive `refund_amount` and `amount_unparseable` from a `refund_digits_in` output column."""
    return [
        empty_to_null(digits_col).try_cast(MONEY_TYPE).alias("refund_amount"),
        F.col(digits_col).eqNullSafe("").alias("amount_unparseable"),
    ]


def lower_or_empty(text: ColumnOrName) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return F.lower(null_to_empty(text))


def contains_any(lower_text_col: str, phrases: Sequence[str]) -> Column:
    """Check whether a `lower_or_empty` output column contains any of the phrases as a substring."""
    conditions = [F.col(lower_text_col).contains(phrase.lower()) for phrase in phrases]
    return reduce(or_, conditions, F.lit(False))
