"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.numeric import as_column, floor_div, floor_to

MINUTE_S = 60
QUARTER_HOUR_S = 900
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

# The last second that has a four-digit year.
MAX_EPOCH_S = 253_402_300_799

# Stored timestamps use `yyyy-MM-dd HH:mm:ss`; any other format is invalid.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Format accepted from forecast services: a local time with an optional UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)"
    r"(?:Z|([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))? *\z"
)


def parse_epoch(text: Column | str) -> Column:
    """Parse a stored UTC string to epoch seconds, or null if it is malformed or an invalid time."""
    text = as_column(text)
    since_epoch = text.try_cast("timestamp_ntz") - _unix_epoch()
    return F.when(text.rlike(_TIMESTAMP_PATTERN), since_epoch.cast("bigint"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a stored UTC string like `parse_epoch`, but return a timestamp."""
    return F.timestamp_seconds(parse_epoch(text))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string to a timestamp, or null if invalid. A space may replace the `T`.

    Seconds, up to six fractional digits, and a zone (`Z` or an offset of up to 18 hours) are
    optional. The zone defaults to UTC.
    """
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset_text = F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), F.lit(""))
    offset = F.coalesce(offset_text, F.lit("00:00")).cast("interval hour to minute")
    epoch_seconds = (local_time - _unix_epoch() - offset).cast("decimal(18, 6)")
    return F.timestamp_seconds(epoch_seconds)


def format_epoch(seconds: Column | str) -> Column:
    """Format epoch seconds as a UTC string in the storage format."""
    return F.timestamp_add("SECOND", seconds, _unix_epoch()).cast("string")


def _unix_epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, DAY_S))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_date(F.unix_seconds(timestamp))


def truncate_to_period(timestamp: Column | str, period_s: int) -> Column:
    """Truncate a timestamp to its UTC period of `period_s` seconds (quarter hour, hour or day)."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), period_s))


def seconds_to_interval(duration_s: int) -> Column:
    """Convert seconds to an elapsed-time interval for timestamp arithmetic."""
    return F.make_interval(secs=F.lit(duration_s))
