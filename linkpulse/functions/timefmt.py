"""Timestamp text formats used in reports, exports and events (all UTC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def second_text(ts: Column) -> Column:
    return F.date_format(ts, SECOND_FORMAT)


def iso_millis_text(ts: Column) -> Column:
    return F.date_format(ts, ISO_MILLIS_FORMAT)


def month_key(ts: Column) -> Column:
    """yyyymm of a timestamp as an int, the fact store's partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
