"""Date and time expressions, all independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_format,
    date_sub,
    dayofyear,
    hour,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    minute,
    month,
    when,
    year,
)

# The lookback window includes both endpoints, so it covers LOOKBACK_DAYS + 1 dates.
LOOKBACK_DAYS = 90

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def lookback_start(as_of: date | Column, days: int = LOOKBACK_DAYS) -> Column:
    """Return the start date of the lookback window ending on ``as_of``."""
    if days < 0:
        raise ValueError(f"the lookback cannot be negative, got {days}")
    return date_sub(lit(as_of), days)


def format_iso_date(date_col: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date_col.cast("string")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept '2025-9'."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    # This runs on every row of a partitioned table, and date_format is several times slower.
    year_month = concat_ws("-", year(date_col), lpad(month(date_col), 2, "0"))
    return when(year(date_col).between(1000, 9999), year_month).otherwise(
        date_format(date_col, "yyyy-MM")
    )


def day_slot(date_col: Column | str) -> Column:
    """Return the day of year (1 to 365) on a non-leap calendar. February 29 maps to February 28."""
    is_leap_year = dayofyear(make_date(year(date_col), lit(12), lit(31))) == 366
    return dayofyear(date_col) - (is_leap_year & (dayofyear(date_col) >= 60)).cast(
        "int"
    )


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. ``lit`` alone would interpret a naive value as local time."""
    naive_utc = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def at_time(date_col: Column, time_of_day: time) -> Column:
    """Combine a date and a time of day into a ``timestamp_ntz``."""
    since_midnight = timedelta(
        hours=time_of_day.hour, minutes=time_of_day.minute, seconds=time_of_day.second
    )
    return date_col.cast("timestamp_ntz") + lit(since_midnight)


def next_occurrence_date(timestamp: Column, time_of_day: time) -> Column:
    """Return the date of the first occurrence of ``time_of_day`` at or after ``timestamp``."""
    date_col = timestamp.cast("date")
    return when(timestamp <= at_time(date_col, time_of_day), date_col).otherwise(
        date_add(date_col, 1)
    )


def time_bucket_start(timestamp: Column, bucket_minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its bucket. Buckets are ``bucket_minutes`` long and aligned to midnight.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(
        mins=minute_of_day - minute_of_day % bucket_minutes
    )
