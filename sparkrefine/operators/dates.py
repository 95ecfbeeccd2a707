"""Operators that parse dates and add batch date and load timestamp columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from sparkrefine.functions.dates import (
    compact_date,
    dashed_date,
    format_month,
    utc_literal,
    format_year,
)
from sparkrefine.operators.checks import fail_on_rows
from sparkrefine.operators.columns import column

LOAD_TIME_COLUMN = "syncstartdatetime"


def add_batch_date(
    df: DataFrame, batch_date: str | Column, out: str = "batch_date"
) -> DataFrame:
    """Add a batch date parsed from a yyyyMMdd string or string column. Invalid dates become null."""
    return df.withColumn(out, compact_date(lit(batch_date)))


def parse_date_as(df: DataFrame, name: str, out: str, strict: bool = True) -> DataFrame:
    """Parse a year-month-day string column into the date column ``out``.

    Invalid values fail the job if ``strict`` and become null otherwise. Nulls are always accepted.
    """
    date_str = column(name)
    if strict:
        message = concat(lit(f"invalid date in column {name}: "), date_str)
        df = fail_on_rows(
            df, date_str.isNotNull() & dashed_date(date_str).isNull(), message
        )
    return df.withColumn(out, dashed_date(date_str))


def parse_date(df: DataFrame, name: str, strict: bool = True) -> DataFrame:
    """Like :func:`parse_date_as`, but overwrite the source column."""
    return parse_date_as(df, name, name, strict)


def add_year_month(df: DataFrame, name: str) -> DataFrame:
    """Cast a date column to a midnight timestamp and add ``year`` and ``month`` as zero-padded strings."""
    date_col = column(name)
    return df.withColumns(
        {
            name: date_col.cast("timestamp_ntz"),
            "year": format_year(date_col),
            "month": format_month(date_col),
        }
    )


def stamp_sync_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the same UTC load timestamp to every row: ``at``, or the time of this call by default."""
    return df.withColumn(LOAD_TIME_COLUMN, utc_literal(at))
