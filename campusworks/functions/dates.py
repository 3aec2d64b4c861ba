"""Date and timestamp helpers. Dates and formatted strings use UTC regardless of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str
TimestampLike = datetime | date | str

_SECONDS_PER_DAY = 86_400
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_date(value: DateLike) -> date:
    """Parse an ISO date string, or return a date unchanged."""
    return date.fromisoformat(value.strip()) if isinstance(value, str) else value


def as_timestamp(value: TimestampLike) -> datetime:
    """Convert a value to a timezone-aware datetime. The time defaults to midnight and the zone to UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert a value to a timestamp literal."""
    return F.lit(as_timestamp(value))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def instant_text(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(moment), epoch).cast("string")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats or invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def age_in_years(birth_date: Column, as_of: DateLike) -> Column:
    """Return the whole years from ``birth_date`` to ``as_of``, truncated toward zero.

    For a 29 February birth date, the age increments on 1 March in non-leap years.
    """
    as_of_ts = F.lit(as_date(as_of)).cast("timestamp_ntz")
    return F.timestamp_diff("YEAR", birth_date.cast("timestamp_ntz"), as_of_ts).cast(
        "int"
    )
