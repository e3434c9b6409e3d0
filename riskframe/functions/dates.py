"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def parse_as_of_date(as_of: date | str | None) -> date:
    """Parse an as-of date, defaulting to today in UTC if empty. Raise ValueError if malformed."""
    if not as_of:
        return datetime.now(timezone.utc).date()
    return date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
