"""Calendar fields of timestamps in UTC, whatever the session time zone.

``year(ts)`` and ``to_date(ts)`` use the session time zone; these helpers
count days since the epoch from the absolute instant instead, so layouts
keyed by UTC day stay the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))
