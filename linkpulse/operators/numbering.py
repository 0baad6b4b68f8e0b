"""Dense 1-based positions in a global order without funnelling rows into one task.

The input is range-partitioned and sorted, each row takes its partition's
running index, and a tiny table of per-partition counts (one row per
partition) supplies the offsets. The sorted rows are checkpointed first, so
both uses of them see the same partitioning even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` with a bigint column ``name`` numbering rows 1..n in ``order``.

    ``order`` must be a total order (ties fully broken) for the numbering to be
    deterministic.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select("_part", before.alias("_offset"))
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + row_in_part + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
