"""Clock and time-bucket expressions.

Every report takes an explicit ``as_of`` instead of the wall clock, and
"last X" means ``as_of - X <= timestamp <= as_of``. Buckets are computed on
epoch microseconds, so they are aligned to 00:00 UTC whatever the session
time zone is, and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS = 1_000_000

# Default report time of the dashboards and of the rollup upsert.
DEFAULT_AS_OF = "2026-03-30 18:00:00"
DEFAULT_UPSERT_AS_OF = "2026-03-05 12:00:00"


def to_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from text, a naive datetime (taken as UTC) or a date."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("T", " ").replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def instant(value) -> Column:
    """A timestamp literal for ``value`` (UTC); a Column (such as the processing
    time of a stream) is passed through."""
    if isinstance(value, Column):
        return value
    return F.lit(to_instant(value)).cast("timestamp")


def within_last(ts: Column, as_of, span: dt.timedelta) -> Column:
    """``as_of - span <= ts <= as_of``."""
    end = to_instant(as_of)
    return ts.between(instant(end - span), instant(end))


def utc_midnight(value, days_back: int = 0) -> dt.datetime:
    """Midnight UTC of ``value``'s date, ``days_back`` days earlier."""
    moment = to_instant(value).astimezone(UTC)
    day = dt.datetime(moment.year, moment.month, moment.day, tzinfo=UTC)
    return day - dt.timedelta(days=days_back)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, aligned to 00:00 UTC."""
    width = seconds * MICROS
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_index(ts: Column, seconds: int) -> Column:
    """Number of the ``seconds``-wide UTC bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def minutes(n: float) -> dt.timedelta:
    return dt.timedelta(minutes=n)
