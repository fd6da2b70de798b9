"""Parsing the register's date text.

Dates are written ``M/d/yyyy hh:mm:ss a`` (12-hour clock, leading zeros of
month and day optional).  Text that does not fit the pattern, impossible
dates and nulls give null and never raise, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the register's date text.
DATE_PATTERN = "M/d/yyyy hh:mm:ss a"
# Pattern of formatted timestamps.
TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, pattern: str = DATE_PATTERN) -> Column:
    """Date text to a calendar date; null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("date")


def parse_local_timestamp(c, pattern: str = DATE_PATTERN) -> Column:
    """Date text to a time-zone-free timestamp; null when it does not parse.

    The lenient parse decides validity; the strict local parse then runs
    only on valid text, so the wall-clock value never shifts with the
    session time zone.
    """
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(pattern)).isNotNull(),
                  F.to_timestamp_ntz(c, F.lit(pattern)))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a local timestamp read as UTC."""
    return F.unix_timestamp(_col(ts))


def format_timestamp(ts, pattern: str = TEXT_PATTERN) -> Column:
    """Format a timestamp as text.

    The default pattern of a zone-free timestamp is produced by a plain
    cast, so the text never shifts with the session time zone (not even
    for a wall-clock time inside a daylight-saving gap).
    """
    ts = _col(ts)
    if pattern == TEXT_PATTERN:
        return ts.cast("timestamp_ntz").cast("string")
    return F.date_format(ts, pattern)


def parse_epoch(c, pattern: str = DATE_PATTERN) -> Column:
    """Date text to epoch seconds in the session time zone (null if bad)."""
    return F.unix_seconds(F.try_to_timestamp(_col(c), F.lit(pattern)))


def format_epoch(c, pattern: str = TEXT_PATTERN) -> Column:
    """Epoch seconds to text in the session time zone."""
    return F.from_unixtime(_col(c), pattern)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier))
