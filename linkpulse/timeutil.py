"""Instants as epoch microseconds, so literals never depend on a Python time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def to_micros(value) -> int:
    """Epoch microseconds of a datetime (naive means UTC) or an int already in micros."""
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    raise TypeError(f"expected datetime or epoch micros, got {type(value).__name__}")


def ts_literal(micros: int) -> Column:
    """A timestamp literal; Catalyst folds it, so it still reaches Parquet filters."""
    return F.timestamp_micros(F.lit(int(micros)))


def month_of(micros: int) -> int:
    moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return moment.year * 100 + moment.month


def ceil_to(micros: int, unit: int) -> int:
    return -((-micros) // unit) * unit


def latest_micros(df: DataFrame, column: str):
    """Greatest instant of a column as epoch micros (None for an empty input).

    Only this one scalar reaches the driver; it becomes a literal so later
    filters can prune files and partitions.
    """
    row = df.agg(F.unix_micros(F.max(column)).alias("m")).first()
    return None if row is None else row["m"]


def resolve_as_of(as_of, facts: DataFrame, column: str = "clicked_at") -> int:
    """``as_of`` in epoch micros, by default the latest instant of ``column``.

    An empty input stands for the present, so that reports over it show zeros.
    """
    if as_of is None:
        latest = latest_micros(facts, column)
        return to_micros(dt.datetime.now(dt.timezone.utc).replace(microsecond=0)) if latest is None else latest
    return to_micros(as_of)
