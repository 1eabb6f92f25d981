"""Epoch conversions and calendar parts.

Times in the logs are epoch milliseconds.  Conversions keep the milliseconds unless a profile asks for
whole seconds or whole days.  Calendar parts are meant in UTC; jobs pin the session zone to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds; NULL stays NULL."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def epoch_ms_to_second(ms: Column | str) -> Column:
    """1970-01-01 UTC plus floor(ms / 1000) seconds: the second grain, milliseconds dropped."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_seconds(F.floor(col / 1000))


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar day of epoch milliseconds, independent of the session time zone."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(col / MS_PER_DAY).cast("int"))


def utc_day_start(ms: Column | str) -> Column:
    """Midnight UTC of the day of epoch milliseconds, as a timestamp."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_seconds(F.floor(col / MS_PER_DAY) * 86_400)


def weekday(ts: Column, numbering: str) -> Column:
    """Day of week in one of three numberings.

    ``monday0``: Monday=0 .. Sunday=6; ``sunday0``: Sunday=0 .. Saturday=6; ``sunday1``: Sunday=1 .. Saturday=7.
    """
    if numbering == "monday0":
        return F.weekday(ts)
    if numbering == "sunday0":
        return F.dayofweek(ts) - 1
    if numbering == "sunday1":
        return F.dayofweek(ts)
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def calendar_parts(ts: Column, weekday_numbering: str, hour: Column | None = None) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of a timestamp, as ints."""
    return [
        (hour if hour is not None else F.hour(ts)).cast("int").alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday(ts, weekday_numbering).cast("int").alias("weekday"),
    ]


def parse_time(value: Column | str, time_format: str = "auto") -> Column:
    """A timestamp from a loaded field: ``epochmillisecs`` reads epoch milliseconds, ``auto`` reads
    epoch milliseconds from numbers and ISO-like text otherwise; any other value is a datetime pattern."""
    col = F.col(value) if isinstance(value, str) else value
    if time_format == "epochmillisecs":
        return F.timestamp_millis(col.try_cast("bigint"))
    if time_format == "auto":
        as_number = col.try_cast("bigint")
        return F.when(as_number.isNotNull(), F.timestamp_millis(as_number)).otherwise(
            F.try_to_timestamp(col.cast("string")))
    return F.try_to_timestamp(col.cast("string"), F.lit(time_format))
