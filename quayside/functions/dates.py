"""UTC date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_STRICT_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_UTC_OFFSET_PATTERN})\z"
)
# Groups: year, month, day, hour, minute, second, fraction and offset; separators are optional.
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    rf"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_UTC_OFFSET_PATTERN})?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Plain timestamp subtraction would include DST shifts."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `instant`, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would use the session time zone and accept strings such as '2026' or 'T10:00'.
    """
    extended_format = F.regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    zero_filled = F.regexp_replace(extended_format, "(?<=[T:])(?=[:.])", "00")
    with_offset = F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    return (
        F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_offset)
        .try_cast("timestamp")
    )
