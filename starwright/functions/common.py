"""Sentinels, timestamp literals and date-key expressions.

Every timestamp in the warehouse is a TIMESTAMP_NTZ (wall-clock time with no
zone), so literals are built as TIMESTAMP_NTZ as well; a plain Python
``datetime`` passed to ``F.lit`` would become a zoned timestamp and shift with
the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity bounds of a dimension version: the start of a first
# version and the end of a version that is still open.
LOW = "1900-01-01 00:00:00"
HIGH = "9999-01-01 00:00:00"


def ntz_text(value: str | _dt.datetime | _dt.date) -> str:
    """Canonical 'YYYY-MM-DD HH:MM:SS[.ffffff]' text of a wall-clock instant."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        if value.microsecond:
            text += f".{value.microsecond:06d}"
        return text
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP_NTZ literal column, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{ntz_text(value)}'")


def parse_ntz(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """A naive ``datetime`` for a wall-clock instant given as text or date."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def utc_instant(col: str) -> Column:
    """The instant at which a clock in UTC shows the wall-clock time ``col``.

    Watermarks need a TIMESTAMP; a plain cast would depend on the session time zone.
    """
    minutes = (F.unix_date(F.to_date(col)).cast("bigint") * 24 + F.hour(col)) * 60 + F.minute(col)
    seconds = F.date_part(F.lit("SECOND"), F.col(col))  # with microseconds
    return F.timestamp_micros(minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint"))


def date_key(col: Column | str) -> Column:
    """yyyymmdd integer key of the day a date or timestamp falls on."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def yyyymm(col: Column | str) -> Column:
    """yyyymm integer month of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_of_date_key(col: Column | str) -> Column:
    """yyyymm month of a yyyymmdd date key."""
    c = F.col(col) if isinstance(col, str) else col
    return (c / 100).cast("int")
