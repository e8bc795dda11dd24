"""Fiscal calendar helpers.

A fiscal year starts on the first day of ``start_month`` and is named by the
calendar year it ends in: with the default April start, FY2024 runs from
2023-04-01 to 2024-03-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_period(date: str | Column = "transaction_date", start_month: int = 4) -> Column:
    """Fiscal year (as the calendar year it ends in) of a date or timestamp column.

    Shifting the date forward by the months left after the fiscal start moves
    every day of the fiscal year into the calendar year it ends in.
    """
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be 1..12, got {start_month}")
    col = F.col(date) if isinstance(date, str) else date
    return F.year(F.add_months(col.cast("date"), (13 - start_month) % 12))


def fiscal_year_bounds(year: int, start_month: int = 4) -> tuple[dt.date, dt.date]:
    """First and last day (both inclusive) of fiscal year ``year``."""
    first = dt.date(year - 1 if start_month > 1 else year, start_month, 1)
    next_first = dt.date(first.year + 1, first.month, 1)
    return first, next_first - dt.timedelta(days=1)


def utc_date(moment: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
