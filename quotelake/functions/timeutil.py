"""UTC calendar helpers that do not depend on the session time zone.

Timestamps are instants; dates and minutes are taken from microseconds since
the epoch, so a session in any zone gets the same UTC date and minute.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_minute(ts: Column) -> Column:
    """The instant truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, with microsecond fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


def as_utc(moment: datetime) -> datetime:
    """An aware datetime in UTC; a naive one is taken to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def utc_date_of(moment: datetime) -> date:
    """The UTC date of a parameter instant."""
    return as_utc(moment).date()


def utc_seconds_text(moment: datetime) -> str:
    """A parameter instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return as_utc(moment).strftime("%Y-%m-%d %H:%M:%S")
