"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The landing zone's time zone: batch folders are named by the local date.
LANDING_TZ = "Asia/Bangkok"


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in zone ``tz``, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    shifted = c if tz == "UTC" else F.from_utc_timestamp(c, tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / MICROS_PER_DAY).cast("int"))


def batch_date(ts: Column | str, tz: str = LANDING_TZ) -> Column:
    """``yyyyMMdd`` label of an instant's local date, as used in landing paths."""
    return F.date_format(local_date(ts, tz), "yyyyMMdd")


def day_start_utc(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(c).cast("bigint") * MICROS_PER_DAY)


def utc(ts: dt.datetime | str) -> dt.datetime:
    """Parse or normalise a Python datetime to an aware UTC instant."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def batch_label(ts: dt.datetime, tz: str = LANDING_TZ) -> str:
    """``yyyyMMdd`` of a driver-side batch time in the landing zone."""
    from zoneinfo import ZoneInfo

    return utc(ts).astimezone(ZoneInfo(tz)).strftime("%Y%m%d")
