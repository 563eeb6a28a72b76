"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed between two `timestamp_ntz` columns."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")


def millis_between(start_col: str, end_col: str) -> Column:
    """Return the whole milliseconds elapsed between two `timestamp_ntz` columns."""
    return ((F.col(end_col) - F.col(start_col)).cast("decimal(18,6)") * 1000).cast(
        "bigint"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def month_of(date_col: str) -> Column:
    """Extract the yyyy-MM prefix from a valid date string."""
    return F.substring(date_col, 1, 7)
