"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    elapsed = as_column(time) - F.expr(_EPOCH)
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def start_of_day(day: date) -> Column:
    """Return the start of a day as a timestamp, which unlike a date allows predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")
