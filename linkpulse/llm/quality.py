"""Choosing good documents by importance resampling.

Two generative models of hashed word n-grams are fitted: one to all documents
(raw), one to documents labelled good (target). A document's weight is the ratio
of its likelihoods under the two. Adding Gumbel noise to the logarithms and
taking the k largest draws k documents without replacement in proportion to
their weights. k is the number of documents whose weight reaches a limit set on
the labelled ones, so a corpus keeps as many documents as look like good ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.workspace import staged

BUCKETS = 1 << 13  # for single words, and again for pairs
_PRIOR = 16 * BUCKETS  # n-grams that the raw model lends the target model
_TOKENS = re.compile(rb"[A-Za-z0-9_\x80-\xff]+|[^\sA-Za-z0-9_\x80-\xff]+")


def hashed_ngrams(text: str) -> np.ndarray:
    """Bucket numbers of a text's words, runs of marks, and pairs of neighbours.

    A pair is hashed by the difference of its words' hashes, so a word followed
    by itself always falls into the same bucket.
    """
    found = _TOKENS.findall(text.encode("utf-8", "surrogatepass").lower())
    hashes = np.fromiter(map(zlib.crc32, found), dtype=np.int64, count=len(found))
    return np.concatenate([hashes % BUCKETS, np.diff(hashes) % BUCKETS + BUCKETS])


def fit_ratio(texts: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of target to raw model for every bucket.

    ``texts`` has ``text`` and ``good``. All rows make the raw model, those
    with ``good`` = 1 the target. Each task sends one sum a bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2 * BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
                counts = np.bincount(hashed_ngrams(text.as_py() or ""), minlength=2 * BUCKETS)
                sums[0] += counts
                if good == 1:
                    sums[1] += counts
        yield pa.RecordBatch.from_arrays([pa.array(range(2 * BUCKETS), pa.int32()), *map(pa.array, sums)], ["at", "raw", "target"])

    sums = texts.mapInArrow(count, "at int, raw bigint, target bigint").groupBy("at").agg(F.sum("raw"), F.sum("target"))
    counts = np.zeros((2, 2 * BUCKETS))
    for at, raw, target in sums.collect():  # one row a bucket
        counts[:, at] = raw, target
    if not counts[1].any():
        return np.zeros(2 * BUCKETS)
    # Buckets of which the target has seen little lean towards the raw model.
    raw = (counts[0] + 1) / (counts[0].sum() + 2 * BUCKETS)
    return np.log((counts[1] / raw + _PRIOR) / (counts[1].sum() + _PRIOR))


def labelled_limit(scores: np.ndarray, good: np.ndarray, loss: float) -> float:
    """The score limit with the least cost on labelled documents.

    Losing a good document costs ``loss``, keeping another one costs 1.
    """
    order = np.argsort(scores)
    scores, good = scores[order], good[order] == 1
    if not good.any():
        return -np.inf
    lost = loss * np.concatenate([[0], np.cumsum(good)])
    kept = np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    best = int(np.argmin(lost + kept))
    return -np.inf if best == 0 else (scores[best - 1] + scores[min(best, len(scores) - 1)]) / 2


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a double column, by counting in ever finer bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bins = 4096
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(bins - 1))
        inside = df.where(F.col(column).between(low, high)).groupBy(at.alias("at"))
        counted = inside.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counted.collect(), key=lambda r: -r["at"]):  # at most one row a bin
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def select_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: list[str],
    loss: float = 10.0,
    max_labels: int = 50_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document and mark those drawn.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 not). At most
    ``max_labels`` of them are used, chosen by hash: two thirds make the target
    model, the others, which it has not seen, set the limit; there, losing a good document counts
    as much as keeping ``loss`` others. The raw model counts all documents. Returns ``row`` (a struct of the
    columns in ``keep``), ``log_weight`` and ``kept``. A null or empty text has
    the weight 1. Without good labels every document is kept. Repeated rows
    are scored and drawn alike, and ties at the k-th place all stay.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    known = staged(known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_labels), "quality-labels")
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Bounded by max_labels, so it can be sent to every task.
    rows = rows.join(F.broadcast(known.withColumnRenamed("doc_id", "of")), F.col("id") == F.col("of"), "left").drop("of")
    held = F.pmod(F.xxhash64("id", F.lit("held")), F.lit(3)) == 0
    fitted = fit_ratio(rows.select("text", F.when(~held, F.col("good")).alias("good")))
    ratio = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratio.value[hashed_ngrams(t.as_py() or "")].sum()) for t in batch.column("text")]
            columns = [batch.column("row"), batch.column("id"), batch.column("good"), pa.array(weights, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "good", "log_weight"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    scored = rows.mapInArrow(score, f"row {types['row']}, id {types['id']}, good {types['good']}, log_weight double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id", "log_weight"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = staged(scored.withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform))), "quality-scores")

    seen = scored.where(held & F.col("good").isNotNull()).select("log_weight", "good").limit(2 * max_labels).toPandas()
    limit = labelled_limit(seen["log_weight"].to_numpy(), seen["good"].to_numpy(), loss)
    k = scored.where(F.col("log_weight") >= F.lit(float(limit))).count()
    least = kth_largest(scored, "drawn", k) if k else float("inf")
    return scored.select("row", "log_weight", (F.col("drawn") >= F.lit(least)).alias("kept"))
