"""Parsers for spreadsheet cells, which arrive as manually entered text.

The parsers ignore surrounding whitespace and return null for unparseable values, so a malformed
cell never fails a job, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import MONEY_TYPE

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's `trim` only strips the ASCII space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Accepted input formats. The first capture group holds the value.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_PATTERN = r"([+-]?[0-9]{1,15}(?:\.[0-9]+)?)"
_ACCOUNT_ID_PATTERN = r"([0-9]{1,18})(?:\.0+)?"
_TIMESTAMP_PATTERN = rf"({_DATE_PATTERN}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?)"
_LEADING_DATE_PATTERN = rf"({_DATE_PATTERN})(?s:.*)"
_DAY_COUNT_PATTERN = r"([0-9]{1,4})(?i:\s*days?)?"


def trim_whitespace(cell: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(cell, F.lit(WHITESPACE_CHARS))


def null_to_empty(cell: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(cell, F.lit(""))


def empty_to_null(cell: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(cell, F.lit(""))


def is_empty(cell: ColumnOrName) -> Column:
    """Check whether the cell is null or ''. Whitespace-only cells are not empty."""
    return null_to_empty(cell) == ""


def folded(cell: ColumnOrName) -> Column:
    """Normalize a label for comparison: trim, lowercase and replace null with ''."""
    return F.lower(trim_whitespace(null_to_empty(cell)))


def is_number(cell: ColumnOrName) -> Column:
    """Check whether the cell is a plain decimal number, without symbols or thousands separators."""
    return _extract_full_match(cell, _NUMBER_PATTERN).isNotNull()


def parse_amount(cell: ColumnOrName) -> Column:
    """Parse an amount and round it to cents, with ties rounded away from zero."""
    return _extract_full_match(cell, _NUMBER_PATTERN).try_cast(MONEY_TYPE)


def parse_price(cell: ColumnOrName) -> Column:
    """Parse a price like `parse_amount`, but treat an empty cell as 0."""
    return F.when(is_empty(cell), F.lit(0).cast(MONEY_TYPE)).otherwise(
        parse_amount(cell)
    )


def parse_count(cell: ColumnOrName) -> Column:
    """Parse a number and truncate it to an integer, treating an empty cell as 0."""
    integer_part = F.substring_index(_extract_full_match(cell, _NUMBER_PATTERN), ".", 1)
    return F.when(is_empty(cell), 0).otherwise(integer_part.try_cast("bigint"))


def parse_account_id(cell: ColumnOrName) -> Column:
    """Parse an integer id, allowing a trailing '.0' added by a spreadsheet."""
    return _extract_full_match(cell, _ACCOUNT_ID_PATTERN).try_cast("bigint")


def parse_timestamp(cell: ColumnOrName, time_format: str | None = None) -> Column:
    """Parse a valid yyyy-MM-dd, with optional HH:mm:ss after a space or T, as `timestamp_ntz`.

    `time_format`, a Spark datetime pattern, is tried first. The ISO format remains a fallback
    because date-formatted cells are decoded to it.
    """
    iso_ts = _extract_full_match(cell, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
    if not time_format:
        return iso_ts
    # Parse as UTC, then drop the zone, so the result does not depend on the session time zone.
    utc_ts = F.try_to_timestamp(
        F.concat(trim_whitespace(cell), F.lit("|Z")), F.lit(f"{time_format}'|'X")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.coalesce(
        F.timestamp_add("MICROSECOND", F.unix_micros(utc_ts), epoch), iso_ts
    )


def parse_leading_date(cell: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd at the start of the cell, ignoring any trailing text."""
    return _extract_full_match(cell, _LEADING_DATE_PATTERN).try_cast("date")


def parse_day_count(cell: ColumnOrName) -> Column:
    """Parse the number of days from values such as '10 Days', '1 day' or '7'."""
    return _extract_full_match(cell, _DAY_COUNT_PATTERN).try_cast("int")


def _extract_full_match(cell: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group if `pattern` matches the entire trimmed cell, else null."""
    return empty_to_null(F.regexp_extract(cell, rf"(?U)\A\s*{pattern}\s*\z", 1))
