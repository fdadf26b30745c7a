"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def date_parts(day: Column) -> dict[str, Column]:
    """Integer year, month and day of a date, for unpadded ``year=/month=/day=`` folders."""
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
    }


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a naive-UTC datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_date(value: dt.date | str) -> dt.date:
    """A ``datetime.date`` from a date or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
