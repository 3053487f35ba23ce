"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow the session zone; these work on
microseconds since the epoch, so a day or hour is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts`` (null for null)."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )


def truncate_micros(ts: Column, unit_micros: int) -> Column:
    """``ts`` rounded down to a multiple of ``unit_micros`` since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Integer index of the ``bucket_seconds``-wide slice of time holding ``ts``."""
    width = bucket_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(width))) / width).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microseconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
