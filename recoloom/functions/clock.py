"""UTC timestamp arithmetic that is independent of the session time zone.

Durations are in microseconds. Periods are tumbling windows indexed from the Unix epoch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from recoloom.functions.arithmetic import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(timestamp: Column | str, duration: int | Column) -> Column:
    """Return the index of the period of length ``duration`` that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), duration)


def period_start(index: Column, duration: int | Column) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index.cast("bigint") * duration)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the time from ``start`` to ``end`` in the given ``unit``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / unit
