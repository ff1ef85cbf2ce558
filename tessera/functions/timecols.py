"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_micros(when: datetime) -> int:
    """Microseconds since the epoch of a naive-UTC or aware datetime."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return int(when.timestamp()) * 1_000_000 + when.microsecond


def received_before(ts: Column | str, when: datetime) -> Column:
    """``ts < when`` compared as instants."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col) < F.lit(utc_micros(when))


def month_start(year: Column | str, month: Column | str) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))


def clock_minutes(hhmm: str | Column) -> Column:
    """Minutes since midnight of an HHMM time; 2400 is 1440."""
    hhmm = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.floor(hhmm / 100).cast("int") * 60 + hhmm % 100
