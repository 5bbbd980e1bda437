"""Date and timestamp arithmetic in UTC.

All timestamps are ``timestamp_ntz`` and are never converted to the session time zone, so results are
consistent across sessions and daylight saving transitions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, floor, lit, timestamp_add, weekday

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a naive datetime in the local time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of 86,400-second days from ``start`` to ``end``."""
    return seconds_between(start, end) / DAY.total_seconds()


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of the given ``duration`` that contains ``timestamp``."""
    if duration.microseconds or duration <= timedelta(0):
        raise ValueError(f"a period lasts one or more whole seconds, not {duration}")
    return floor(
        (timestamp - timestamp_literal(EPOCH)).cast("bigint") / duration.total_seconds()
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return timestamp_literal(EPOCH) + lit(duration) * period_index


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def week_start(date: Column) -> Column:
    """Return the Monday that starts the week containing ``date``."""
    return date_sub(date, weekday(date))
