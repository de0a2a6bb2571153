"""Date and timestamp expressions. All are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates.

    A plain cast is too lenient: it accepts months without a day, padding and trailing times.
    """
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a month string."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(timestamp: Column) -> Column:
    """Return the number of months since the start of year 0."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def year_month(timestamp: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def quarter_start(timestamp: Column) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(timestamp.cast("date"), "quarter")


def quarter_end(timestamp: Column) -> Column:
    """Return the last day of the calendar quarter."""
    return F.last_day(F.add_months(quarter_start(timestamp), 2))


def quarters_between(start: Column, end: Column) -> Column:
    """Return the number of calendar quarters from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)


def is_before(timestamp: Column, day: str) -> Column:
    """Check whether a date or ``timestamp_ntz`` is before the start of ``day`` (``yyyy-MM-dd``)."""
    return timestamp < F.lit(day).cast("date")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", from_epoch_micros(0), timestamp)


def from_epoch_micros(micros: int) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` literal."""
    return F.lit((_EPOCH + micros * _MICROSECOND).isoformat()).cast("timestamp_ntz")


def day_start_micros(day: str) -> int:
    """Return the start of ``day`` (``yyyy-MM-dd``) as microseconds since the Unix epoch."""
    return (datetime.fromisoformat(day) - _EPOCH) // _MICROSECOND
