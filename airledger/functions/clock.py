"""Timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert to time-zone-aware timestamps, which
shifts times that fall in a daylight-saving gap. These expressions stay in ``TIMESTAMP_NTZ``.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, to_date, trunc


def span(**parts: float) -> Column:
    """Build an interval literal, such as ``span(minutes=15)``."""
    return lit(timedelta(**parts))


def at_minute(date: Column, minute_of_day: Column) -> Column:
    """Return the timestamp ``minute_of_day`` minutes after the start of ``date``."""
    return date.cast("timestamp_ntz") + make_dt_interval(mins=minute_of_day)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_minute(to_date(timestamp), hour(timestamp) * 60)


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    since_epoch = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18, 6)").cast("double")
