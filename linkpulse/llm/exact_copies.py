"""Exact copies of texts by radix partitioning from the first byte on.

Texts are compared as byte strings with their length in front. A round splits
every group by its members' next bytes; a text left alone in its group has no
copy, and a group whose texts have ended holds copies. Equality is decided by the
bytes themselves, not by a digest. Digits widen from round to round, so a text
of n bytes is settled after a few rounds.

Only texts that share length and beginning with another are read in full. Group
sizes are summed in each task before they are shuffled, and are written out
before they are joined, so that adaptive execution can split a group that holds
a large part of all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.workspace import staged

FIRST_DIGIT = 64  # bytes of a text that the first round looks at
_WIDER = 64  # how much wider each further digit is


def _shared(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Groups of two or more rows, each with a number."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    # The table grows with the corpus, so it is merged with the texts, never broadcast.
    return staged(sizes.withColumn("_next", F.monotonically_increasing_id()), name).hint("merge")


def exact_copies(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, which of its exact copies stays.

    Returns ``row`` (a struct of the columns in ``keep``), ``keep_id`` (the
    largest id among the copies), ``group_size`` and ``kept``, true for one row
    of each group. A null text equals an empty one. Rows that repeat an id as
    well are copies too and one of them stays. Null ids count as smallest.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), F.col(id_col).alias("_id"), body.alias("_bytes"))
    texts = texts.withColumn("_size", F.length("_bytes")).withColumn("_digit", F.substring("_bytes", 1, FIRST_DIGIT))
    first = ["_size", "_digit"]
    groups = _shared(texts.select(*first), first, "copies-groups")
    alone = [texts.join(groups, first, "left_anti").select("row", "_id")]
    open_rows = staged(texts.join(groups, first).select("row", "_id", "_bytes", F.col("_next").alias("_group")), "copies-open")

    ended, done, width = [], FIRST_DIGIT, FIRST_DIGIT
    while True:
        is_over = F.length("_bytes") <= done
        ended.append(open_rows.where(is_over).select("row", "_id", F.struct(F.lit(done).alias("after"), "_group").alias("_group")))
        going = open_rows.where(~is_over)
        if going.isEmpty():
            break
        width *= _WIDER
        digits = going.withColumn("_digit", F.substring("_bytes", done + 1, width))
        keys = ["_group", "_digit"]
        groups = _shared(digits.select(*keys), keys, "copies-groups")
        split = staged(digits.join(groups, keys, "left").select("row", "_id", "_bytes", F.col("_next").alias("_group")), "copies-open")
        alone.append(split.where("_group IS NULL").select("row", "_id"))
        open_rows = split.where("_group IS NOT NULL")
        done += width

    copies = ended[0]
    for more in ended[1:]:
        copies = copies.unionByName(more)
    copies = staged(copies.withColumn("_row", F.monotonically_increasing_id()), "copies-found")
    best = F.max(F.struct("_id", "_row")).alias("_best")
    winners = staged(copies.groupBy("_group").agg(best, F.count(F.lit(1)).alias("group_size")), "copies-winners")
    found = copies.join(winners, "_group").select(
        "row", F.col("_best._id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_best._row")).alias("kept")
    )
    for single in alone:
        found = found.unionByName(
            single.select("row", F.col("_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
        )
    return found
