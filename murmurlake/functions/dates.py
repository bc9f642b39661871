"""Date and timestamp helpers that ignore the session time zone and tolerate malformed strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Spark's casts are lenient, so validate the format before casting.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def parse_local_date(col_name: str) -> Column:
    """Parse the yyyy-MM-dd prefix as the author's local date, or return null if invalid."""
    column = F.col(col_name)
    return F.when(
        column.rlike(_DATE_PATTERN), F.substring(column, 1, 10).try_cast("date")
    )


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a zone offset, or return null if invalid."""
    column = F.col(col_name)
    return F.when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ltz"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC with microsecond precision."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def week_number(timestamp: Column | str) -> Column:
    """Return the number of full seven-day periods since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / (7 * SECONDS_PER_DAY))


def utc_floor(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`, such as a minute or a UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
