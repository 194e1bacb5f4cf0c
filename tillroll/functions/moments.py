"""Timestamp expressions using integer Unix epoch seconds (UTC), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring,
    translate,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Prefix lengths of yyyyMMddHHmmss at day, hour and minute granularity.
DAY_CHARS = 8
HOUR_CHARS = 10
MINUTE_CHARS = 12

_EPOCH = "timestamp_ntz'1970-01-01'"


def make_utc_timestamp(
    year: Column, month: Column, day: Column, time_of_day: Column
) -> Column:
    """Convert a UTC date and an HH:mm:ss string to epoch seconds, or null if invalid.

    Casting is faster than parsing with a format pattern.
    """
    timestamp_ntz = concat_ws(
        " ", concat_ws("-", year, month, day), time_of_day
    ).try_cast("timestamp_ntz")
    return (timestamp_ntz - expr(_EPOCH)).cast("bigint")


def order_moment(order_time: Column) -> Column:
    """Parse a 14-digit yyyyMMddHHmmss string to epoch seconds, or null if the format or date is invalid."""
    month, day, *time_parts = [order_time.substr(start, 2) for start in range(5, 14, 2)]
    epoch_seconds = make_utc_timestamp(
        order_time.substr(1, 4), month, day, concat_ws(":", *time_parts)
    )
    return when(order_time.rlike(r"\A[0-9]{14}\z"), epoch_seconds)


def floor_to(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds``. Also handles timestamps before 1970."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def week_start(epoch_seconds: Column) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    first_monday = 4 * DAY
    return floor_to(epoch_seconds - first_monday, WEEK) + first_monday


def format_date(epoch_seconds: Column) -> Column:
    """Format a timestamp as a yyyyMMdd date in UTC."""
    date = date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))
    return replace(date.cast("string"), lit("-"))


def format_timestamp(epoch_seconds: Column, length: int = 14) -> Column:
    """Format a timestamp as yyyyMMddHHmmss in UTC, truncated to ``length`` characters."""
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    timestamp_ntz = expr(_EPOCH) + epoch_seconds.cast("interval second")
    return substring(translate(timestamp_ntz.cast("string"), "-: ", ""), 1, length)


def arrival_timestamp() -> Column:
    """Return the time the broker received the message, floored to epoch seconds."""
    return unix_seconds("arrived_at")
