"""Date, time and duration expressions. All dates are in UTC and a day is always 24 hours."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's `dayofweek` values for Sunday and Saturday.
WEEKEND_DAYS = (1, 7)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def epoch_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (moment - EPOCH) // MICROSECOND


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def get_time_range(df: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum of a timestamp column, or None if it has no non-null values."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return (
        None
        if min_micros is None
        else (from_epoch_micros(min_micros), from_epoch_micros(max_micros))
    )


def interval(duration: timedelta) -> Column:
    """Convert `duration` to an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def is_weekend(moment: Column | str) -> Column:
    """Return whether `moment` falls on a Saturday or Sunday, or null if it is null."""
    return F.dayofweek(moment).isin(*WEEKEND_DAYS)


def month_start(moment: Column | str) -> Column:
    """Truncate `moment` to the first day of its month, as a date."""
    return F.trunc(moment, "month")


def time_bucket(moment: Column | str, width: timedelta) -> Column:
    """Floor `moment` to the start of its epoch-aligned bucket of size `width`."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width // MICROSECOND)))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in fractional `unit`s; negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count whole 24-hour periods from `start` to `end`. Unlike `datediff`, 23:00 to 01:00 gives 0."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(DAY // MICROSECOND)
    )
