"""Date and timestamp parsing and formatting, all in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS

# The patterns validate the format; the subsequent cast rejects invalid calendar dates.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_LOCAL_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,6}})?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"

# Incremental batches have names like orders_20240401_130002.json.
BATCH_NAME_PATTERN = r"orders_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.json"


def parse_timestamp(text: Column) -> Column:
    """The instant, if it is real and written exactly like 2024-03-01T10:00:00Z; else null."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text.try_cast("timestamp")
    )


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse a timestamp, accepting more formats than `parse_timestamp`.

    Allows surrounding spaces, date-only values, a space instead of the T, fractional seconds,
    zone offsets and a missing time zone (treated as UTC).
    """
    text = F.trim(text)
    with_zone = (
        F.when(text.rlike(rf"^{_LOCAL_DATETIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"^{_LOCAL_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `parse_timestamp` expects it, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. A plain cast would use the session time zone."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any suffix, or return null if invalid."""
    return F.when(
        text.rlike(f"^{_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def batch_name(landed_at: Column) -> Column:
    """Build an incremental batch's name from its landing timestamp."""
    timestamp_str = F.translate(format_timestamp(landed_at), "T-:Z", "_")
    return F.concat(F.lit("orders_"), timestamp_str, F.lit(".json"))


def is_batch_name(name: Column) -> Column:
    """Check whether a file or directory name matches the batch naming pattern."""
    return name.rlike(rf"^{BATCH_NAME_PATTERN}\z")


def landing_time(name: Column) -> Column:
    """Extract the landing timestamp from a `batch_name`, or return null for any other name."""
    anchored_pattern = rf"^{BATCH_NAME_PATTERN}\z"
    timestamp_str = F.regexp_replace(name, anchored_pattern, "$1-$2-$3T$4:$5:$6Z")
    return F.when(name.rlike(anchored_pattern), parse_timestamp(timestamp_str))
