"""Consistent-hash positions: the first 8 hex digits of MD5 as an unsigned 32-bit number."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_hash(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
