"""UTC calendar parts of timestamps.

All monitoring days and hours are UTC.  These expressions work on the
instant itself (microseconds since the epoch), so they give the same answer
whatever ``spark.sql.session.timeZone`` is, and they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_midnight(day) -> Column:
    """The instant 00:00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY)


def seconds_between(later, earlier) -> Column:
    """Signed difference of two instants in (fractional) seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_SECOND


def instant(value: str | _dt.datetime | _dt.date) -> Column:
    """A UTC timestamp literal, e.g. ``instant("2026-02-08")``.

    Literals fold to constants, so comparisons against them reach the Parquet
    scan as pushed filters.
    """
    return F.lit(to_utc_datetime(value))


def to_utc_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value
