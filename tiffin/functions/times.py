"""Helpers for timezone-naive timestamps. None of them depend on the session time zone."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open-ended validity intervals.
END_OF_TIME = datetime(2099, 12, 31)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?=(?:Z|[+-]\d\d:\d\d)?\z)"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would give a timezone-aware timestamp."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def read_time(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` string, or return null if it is invalid.

    A ``T`` separator and fractional seconds are allowed. A ``Z`` or UTC offset is dropped without
    converting the time.
    """
    return F.regexp_substr(text, F.lit(_TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop fractional seconds without ``date_trunc``, which would use the session time zone."""
    return F.substring_index(timestamp.cast("string"), ".", 1).cast("timestamp_ntz")


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Extract year, month, day, time and date. Fractional seconds, if any, are padded to six digits."""
    time_of_day = F.substring_index(timestamp.cast("string"), " ", -1)
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "time": F.when(
            time_of_day.contains("."), F.rpad(time_of_day, 15, "0")
        ).otherwise(time_of_day),
        "date": timestamp.cast("date"),
    }


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(timestamp, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)")


def day_bounds(timestamp: datetime) -> tuple[datetime, datetime]:
    """Return the half-open range ``[start, end)`` of the day containing ``timestamp``."""
    start = datetime.combine(timestamp.date(), time.min)
    return start, start + timedelta(days=1)
