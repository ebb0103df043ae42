"""UTC time arithmetic that does not depend on the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
)

FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400


def bin_number(timestamp: Column | str, bin_seconds: Column | int) -> Column:
    """Return the index of the time bin containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bin_seconds)


def bin_start(timestamp: Column | str, bin_seconds: Column | int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned bin."""
    return timestamp_seconds(bin_number(timestamp, bin_seconds) * bin_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bin_number(timestamp, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def in_time_range(
    timestamp_col: str, since: datetime | None, before: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[since, before)``. Pass ``None`` to leave either end unbounded."""
    meets_lower_bound = lit(True) if since is None else col(timestamp_col) >= since
    return (
        meets_lower_bound
        if before is None
        else meets_lower_bound & (col(timestamp_col) < before)
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss in UTC."""
    return translate(_to_utc_string(timestamp), " ", "T")


def format_compact_timestamp(timestamp: Column | str, separator: str) -> Column:
    """Format a timestamp as yyyyMMdd<separator>HHmmss in UTC. The separator must be a single character."""
    return translate(_to_utc_string(timestamp), " -:", separator)


def _to_utc_string(timestamp: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
