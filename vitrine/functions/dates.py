"""Event dates arrive as raw text; these expressions parse and validate them.

A date is valid when it is null, an ISO day ``YYYY-MM-DD`` that names a real
calendar day, or an ISO timestamp ``YYYY-MM-DD HH:MM:SS`` (space or ``T``)
with a valid time of day. Nothing else is accepted, and surrounding white
space is not stripped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date text: ISO day, optionally followed by a space or
# "T" and an ISO time of day. The calendar check is done by try_to_date.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(c: str | Column) -> Column:
    """Calendar day of an ISO day or timestamp text; null when null or not ISO."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_malformed_date(c: str | Column) -> Column:
    """True for a non-null date text that is not an ISO day or timestamp."""
    c = _col(c)
    return c.isNotNull() & event_day(c).isNull()


def as_date(value: str | dt.date) -> dt.date:
    """Run dates are given as ``datetime.date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def iso_day(value: str | dt.date) -> str:
    """Render a run date as ``YYYY-MM-DD`` for snapshot names and stamps."""
    return as_date(value).isoformat()


def on_or_before(c: str | Column, run_date: str | dt.date) -> Column:
    """Date text whose ISO day is on or before ``run_date``.

    For ISO text the day comparison equals a string comparison with the next
    day, which Parquet can check against row-group statistics, so the
    pushable string bound is combined with the exact parsed-day test.
    """
    c = _col(c)
    day = as_date(run_date)
    next_day = (day + dt.timedelta(days=1)).isoformat()
    return (c < F.lit(next_day)) & (event_day(c) <= F.lit(day))


def text_between(c: str | Column, first: str | dt.date, last: str | dt.date) -> Column:
    """Date text from ``first`` to ``last``: every ISO text of those days, in a form that Parquet can prune by."""
    c = _col(c)
    return (c >= F.lit(iso_day(first))) & (c < F.lit((as_date(last) + dt.timedelta(days=1)).isoformat()))


def format_day(c: str | Column) -> Column:
    """Render a date column as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def utc_instant(day: Column, hours: int = 0) -> Column:
    """The instant ``day`` 00:00 UTC plus ``hours``, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + hours * 3600)


def utc_literal(value: dt.datetime) -> Column:
    """A naive datetime read as UTC, as an absolute timestamp."""
    aware = value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
    return F.timestamp_micros(F.lit(int(aware.timestamp() * 1_000_000)))
