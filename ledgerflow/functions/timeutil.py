"""UTC time buckets computed from epoch arithmetic.

They do not depend on the session time zone: a day is a UTC day and an hour a
UTC hour whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_day(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / MS_PER_DAY).cast("int"))


def floor_ms(ts: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ts`` (epoch ms)."""
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(size_ms))


def utc_hour(ts: str | Column) -> Column:
    return from_epoch_ms(floor_ms(ts, MS_PER_HOUR))
