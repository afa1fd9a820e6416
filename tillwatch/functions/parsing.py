"""Parse raw strings from the till and audit feeds into typed values.

Every parser returns null for empty or malformed input. They are stricter than Spark's casts, which
trim whitespace and accept partial dates, and none depends on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, lpad, rpad, when

STORE_NUMBER_WIDTH = 3

# Accepted formats for boolean flags (case-insensitive), dates and times.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"


def parse_text(raw: Column) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return when(raw != "", raw)


def parse_store_number(raw: Column, width: int = STORE_NUMBER_WIDTH) -> Column:
    """Zero-pad or truncate to ``width``: ``7`` becomes ``007`` and ``1234`` becomes ``123``."""
    return lpad(parse_text(raw), width, "0")


def parse_date(raw: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))


def parse_time(raw: Column) -> Column:
    """Normalise ``HH:MM`` or ``HH:MM:SS`` to an ``HH:MM:SS`` string that sorts chronologically."""
    return when(raw.rlike(TIME_PATTERN), rpad(raw, 8, ":00"))


def parse_datetime(raw_date: Column, raw_time: Column) -> Column:
    """Combine a date and a time into a ``timestamp_ntz``, or null if either is invalid."""
    timestamp = concat(raw_date, lit(" "), raw_time).try_cast("timestamp_ntz")
    return when(raw_date.rlike(DATE_PATTERN) & raw_time.rlike(TIME_PATTERN), timestamp)


def parse_flag(raw: Column) -> Column:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    normalised = lower(raw)
    return when(normalised.isin(*FALSE_VALUES), False).when(
        normalised.isin(*TRUE_VALUES), True
    )
