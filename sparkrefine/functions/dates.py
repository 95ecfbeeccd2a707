"""Date and time expressions that are independent of the session's time zone and parser policy."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lpad, month, substring, when, year


def dashed_date(text: Column) -> Column:
    """Parse a string such as '2024-07-01' or '2024-7-1' as a date, returning null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date, returning null if it is invalid."""
    dashed = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), dashed.try_cast("date"))


def format_year(date: Column) -> Column:
    """Format the year as a zero-padded four-digit string."""
    return lpad(year(date).cast("string"), 4, "0")


def format_month(date: Column) -> Column:
    """Format the month as a zero-padded two-digit string."""
    return lpad(month(date).cast("string"), 2, "0")


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to a naive UTC datetime. Naive input is assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_literal(timestamp: datetime | None = None) -> Column:
    """Return the result of :func:`to_naive_utc` as a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")
