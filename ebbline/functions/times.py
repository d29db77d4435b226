"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` would apply the local time zone."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def days(num_days: Column | int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between timestamps; ``datediff`` counts date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def fractional_days(start: Column, end: Column) -> Column:
    """Return the elapsed time in 24-hour days, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def hour_bucket(timestamp: Column) -> Column:
    """Return the timestamp's hourly bucket, as whole hours since the Unix epoch."""
    return F.floor(
        (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("bigint") / 3600
    )
