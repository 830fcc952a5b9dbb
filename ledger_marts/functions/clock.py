"""Arithmetic on wall-clock timestamps that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS decimal(18,6))")


def to_time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.expr(f"({timestamp} - {_EPOCH}) div INTERVAL '{seconds}' SECOND")


def time_bucket_start(bucket: str, seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`to_time_bucket`."""
    return F.expr(f"{_EPOCH} + ({bucket}) * INTERVAL '{seconds}' SECOND")
