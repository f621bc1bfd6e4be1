"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"


def period_index(epoch_micros: Column, period_micros: int) -> Column:
    """Return the number of periods of length `period_micros` since the epoch, rounded down."""
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_index(F.unix_micros(timestamp), DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(F.unix_micros(timestamp), HOUR) * HOUR)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    with_offset = F.when(text.rlike(_ISO_INSTANT_PATTERN), text).when(
        text.rlike(_ISO_LOCAL_TIME_PATTERN), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")
