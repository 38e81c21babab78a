"""Strict date parsing and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: str | Column) -> Column:
    """The string as a DATE when, after trimming spaces, it is a valid
    ``YYYY-MM-DD`` calendar date; NULL otherwise (``06/15/2024``, ``N/A``,
    ``2024-02-30`` and empty strings all give NULL)."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def month_start(value: str | dt.date) -> dt.date:
    """First day of the month of a ``YYYY-MM`` / ``YYYY-MM-DD`` string or a date."""
    if isinstance(value, dt.date):
        return value.replace(day=1)
    parts = value.strip().split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping the day to the month's end (as Spark's ``add_months``)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar year, for range filters that reach the scan."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def utc(ts: str | dt.datetime) -> dt.datetime:
    """A timestamp literal in UTC."""
    if isinstance(ts, dt.datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(ts.strip().replace(" UTC", "").replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)
