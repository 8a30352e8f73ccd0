"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def time_bucket(timestamp: str, interval: str) -> Column:
    """Return the index of the bucket containing the timestamp. ``interval`` is a SQL interval."""
    return expr(f"({timestamp} - TIMESTAMP_NTZ '0001-01-01') DIV {interval}")


def time_bucket_start(bucket: str, interval: str) -> Column:
    """Return the start timestamp of a :func:`time_bucket`."""
    return expr(f"TIMESTAMP_NTZ '0001-01-01' + {bucket} * {interval}")
