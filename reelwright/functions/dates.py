"""Date helpers for the site's time zone, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SITE_OFFSET_SECONDS = 8 * 3_600
SITE_TIMEZONE = timezone(timedelta(seconds=SITE_OFFSET_SECONDS))


def previous_day(day: date) -> date:
    """Return the previous calendar day."""
    return day - timedelta(days=1)


def day_start_seconds(day: date) -> int:
    """Return the start of ``day`` in the site's time zone, as epoch seconds."""
    return int(datetime.combine(day, time(), SITE_TIMEZONE).timestamp())


def to_local_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date in the site's time zone."""
    days = F.floor((seconds.cast("double") + SITE_OFFSET_SECONDS) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def to_epoch_ms(seconds: Column) -> Column:
    """Convert epoch seconds to milliseconds, casting to bigint first to avoid 32-bit overflow."""
    return seconds.cast("bigint") * 1000


def day_start_ms(epoch_ms: Column, offset_days: int = 0) -> Column:
    """Truncate epoch milliseconds to midnight in the site's time zone, then add ``offset_days``."""
    days = F.unix_date(to_local_date(epoch_ms / 1000)).cast("bigint") + offset_days
    return to_epoch_ms(days * SECONDS_PER_DAY - SITE_OFFSET_SECONDS)


def is_at_or_after(seconds: Column, cutoff_ms: int) -> Column:
    """Check whether epoch seconds are at or after ``cutoff_ms``; supports predicate pushdown."""
    return seconds >= (cutoff_ms + 999) // 1000


def utc_timestamp(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal, comparable with ``crawled_at``."""
    return F.lit(dt.astimezone(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds without losing precision."""
    return (timestamp - utc_timestamp(datetime.fromtimestamp(0, UTC))).cast(
        "decimal(20, 6)"
    )
