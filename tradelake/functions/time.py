"""Time expressions that do not depend on the session time zone.

Buckets are computed on microseconds since the epoch, so a minute, an hour or
a date is always the UTC one, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts: Column, unit: int) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(unit))


def utc_minute(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC minute; NULL stays NULL."""
    return F.timestamp_micros(_floor_micros(_col(ts), MICROS_PER_MINUTE))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour; NULL stays NULL."""
    return F.timestamp_micros(_floor_micros(_col(ts), MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp; NULL stays NULL."""
    days = (_floor_micros(_col(ts), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_wire_timestamp(text: Column | str) -> Column:
    """Read the exchange's ISO-8601 text (``2026-09-14T12:34:56.789012Z``) as an instant.

    Microseconds are kept. Text that lacks a full date, a time or a zone gives
    NULL, as does any other text.
    """
    full = _col(text).rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|UTC|[+-]\d{2}(:?\d{2})?)\s*$")
    return F.when(full, F.try_to_timestamp(_col(text)))


def run_time(now: dt.datetime | None) -> Column:
    """The processing time stamped on written rows: ``now`` when given, else the query start."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    return F.timestamp_micros(F.lit(micros))
