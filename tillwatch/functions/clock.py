"""Calendar and wall-clock arithmetic.

Shops record local time without a time zone. ``date_trunc``, ``date_format`` and ``timestampdiff``
would convert these values through the session time zone and shift them at daylight saving
transitions, so these expressions use only dates, ``timestamp_ntz`` values and intervals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    get,
    lit,
    make_dt_interval,
    trunc,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The dashboard's time-of-day bands: start hour, end hour (both inclusive) and label.
TIME_BANDS = (
    (8, 11, "Morning (08-12)"),
    (12, 16, "Afternoon (12-17)"),
    (17, 19, "Early evening (17-20)"),
    (20, 22, "Late evening (20-22)"),
)
DEFAULT_TIME_BAND = "Outside typical window"


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday number (Monday is 1, Sunday is 7)."""
    return (weekday(day) + 1).cast("long")


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(DAY_NAMES)), weekday(day))


def time_of_day_band(timestamp: Column | str) -> Column:
    """Return the time band label, or ``DEFAULT_TIME_BAND`` for a null or unmatched hour."""
    hour = F.hour(timestamp)
    matches = [
        when(hour.between(start, end), label) for start, end, label in TIME_BANDS
    ]
    return coalesce(*matches, lit(DEFAULT_TIME_BAND))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def seconds_interval(seconds: int) -> Column:
    """Build a day-time interval for wall-clock timestamp arithmetic and duration comparisons."""
    return make_dt_interval(secs=lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    epoch_seconds = seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
    return floor(epoch_seconds / width_seconds)


def month_start(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the first day of its calendar month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )
