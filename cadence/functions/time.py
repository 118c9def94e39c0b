"""Calendar helpers on wall-clock (TIMESTAMP_NTZ) times.

All play times are local wall-clock values without a zone, so every helper
works on TIMESTAMP_NTZ and never consults the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """Date of the Monday on or before the day of ``ts`` (weeks start Monday 00:00)."""
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def week_start_timestamp(as_of: dt.date | str | None = None) -> Column:
    """Monday 00:00:00 of the week containing ``as_of`` as a TIMESTAMP_NTZ literal.

    ``None`` means the current date of the session, evaluated at query time.
    """
    if as_of is None:
        day = F.current_date()
        return F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    monday = as_of - dt.timedelta(days=as_of.weekday())
    return F.lit(monday.isoformat() + " 00:00:00").cast("timestamp_ntz")


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal from a Python date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    """A DATE literal from a Python date or ISO string."""
    text = value.isoformat() if isinstance(value, dt.date) else value[:10]
    return F.lit(text).cast("date")


def hour_start(ts: Column) -> Column:
    """The full hour at or before ``ts``, as a TIMESTAMP_NTZ (``date_trunc`` would go through the session time zone)."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))
