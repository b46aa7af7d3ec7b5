"""UTC date and time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
_MICROS_PER_SECOND = 1_000_000


def floor_seconds(timestamp: str, step: int) -> Column:
    """Round a timestamp down to a multiple of ``step`` seconds and return epoch seconds."""
    micros = f"unix_micros({timestamp})"
    remainder = f"pmod({micros}, {step * _MICROS_PER_SECOND})"
    return F.expr(f"({micros} - {remainder}) div {_MICROS_PER_SECOND}")


def ceil_seconds(timestamp: str, step: int) -> Column:
    """Round a timestamp up to a multiple of ``step`` seconds and return epoch seconds."""
    micros = f"unix_micros({timestamp})"
    offset = f"pmod(-{micros}, {step * _MICROS_PER_SECOND})"
    return F.expr(f"({micros} + {offset}) div {_MICROS_PER_SECOND}")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(floor_seconds(timestamp, HOUR))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date((floor_seconds(timestamp, DAY) / DAY).cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY)


def utc_week(timestamp: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def format_utc_timestamp(epoch_ms: str) -> Column:
    """Epoch milliseconds as text like ``2025-01-31 17:05:09``; null outside the years 1 to 9999."""
    timestamp = f"timestamp_millis({epoch_ms})"
    secs = f"pmod({epoch_ms}, {DAY * 1000}) div 1000"
    time_of_day = F.expr(
        f"format_string(' %02d:%02d:%02d', {secs} div 3600, {secs} div 60 % 60, {secs} % 60)"
    )
    in_range = F.col(epoch_ms).between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(in_range, F.concat(utc_day(timestamp).cast("string"), time_of_day))
