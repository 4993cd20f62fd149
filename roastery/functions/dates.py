"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date (``trunc`` keeps the date type)."""
    return F.trunc(_col(d), "month")


def year_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "year")


def month_index(d: Column | str) -> Column:
    """year * 12 + month, so calendar-month distances are plain differences."""
    col = _col(d)
    return F.year(col).cast("bigint") * 12 + F.month(col).cast("bigint")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months between two dates: 31 January to 1 February is 1."""
    return month_index(later) - month_index(earlier)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def epoch_seconds_of_date(d: Column | str) -> Column:
    """Midnight UTC of a date, as seconds since the epoch."""
    return F.unix_date(_col(d)).cast("bigint") * 86400


def utc_instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def utc_midnight(d: Column | str) -> Column:
    """Midnight UTC of a date as a timestamp."""
    return F.timestamp_seconds(epoch_seconds_of_date(d))
