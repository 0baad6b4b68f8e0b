"""Exact search for the vectors with the largest inner product.

Fagin's threshold algorithm reads one sorted list for each dimension, from the end
that raises the query's score. Every vector met is scored in full. The values at
the current depth bound the score of all vectors not yet met; once the k-th best
score is above that bound, the rest cannot matter.

Queries and vectors are dealt into blocks of bounded size, and each pair of
blocks is one task's group with lists of its own. The best of each block are
merged for every query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.workspace import staged

VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096
_LONG = (-(1 << 63), (1 << 63) - 1)


class SortedLists:
    """Vectors of one block with their order in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")  # so that ties fall to the smaller id
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The (id, score) of the k best vectors other than ``own_id``."""
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        n, depth = len(self.ids), 4 * k
        met = np.zeros(n, dtype=bool)
        scores = np.zeros(n, dtype=self.vectors.dtype)
        while True:
            depth = min(depth, n)
            now = np.zeros(n, dtype=bool)
            now[self.order[n - depth :, up]] = True
            now[self.order[:depth, down]] = True
            if depth == n:
                now[:] = True
            new = np.flatnonzero(now & ~met)
            scores[new] = self.vectors[new] @ query
            met |= now
            found = np.flatnonzero(met & (self.ids != own_id))
            if len(found) > k:
                least = np.partition(scores[found], len(found) - k)[len(found) - k]
                found = found[scores[found] >= least]
            found = found[np.argsort(-scores[found], kind="stable")][:k]
            if depth == n:
                break
            bound = (self.vectors[self.order[n - depth, up], up] * query[up]).sum()
            bound += (self.vectors[self.order[depth - 1, down], down] * query[down]).sum()
            # An unmet vector may equal the bound and have a smaller id.
            if len(found) == k and scores[found[-1]] > bound:
                break
            depth *= 4
        return [(int(self.ids[i]), min(max(int(scores[i]), _LONG[0]), _LONG[1])) for i in found]


def scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components as floor(scale * x); in floats where those are exact, else in Python integers."""
    rows = vectors.values if hasattr(vectors, "values") else vectors
    flat = np.floor(rows.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return flat.reshape(len(vectors), -1)


def _search(k: int, scale: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(vectors) and len(queries):
            block = scaled(vectors["vector"].combine_chunks(), scale)
            asked = scaled(queries["vector"].combine_chunks(), scale)
            if np.abs(block).max() * np.abs(asked).max() * block.shape[1] >= 1 << 53:
                block, asked = (np.vectorize(int, otypes=[object])(x) for x in (block, asked))
            lists = SortedLists(vectors["id"].to_numpy(), block)
            for query, own_id, vector in zip(queries["query"].to_pylist(), queries["id"].to_pylist(), asked):
                found += [(query, own_id, *best) for best in lists.best(vector, own_id, k)]
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "vec_id", "score"])

    return search


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row.

    Components count as floor(``scale`` * x), so scores are integers; scores
    beyond 64 bits are set to the nearest long. Ties go to the smaller id.
    Vectors that are null or empty or hold a null or non-finite component take
    no part, nor do rows without an id. Vectors are compared with those of
    equal length. Rows that repeat a query's id are its own and not found by
    it; a repeated query row is answered for each repeat.
    """
    x = F.col("vector")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("id").isNotNull() & (F.size(x) > 0) & usable)
    rows = staged(rows.withColumn("width", F.size(x)), "search-vectors")
    queries = staged(rows.where("asks").select("id", "vector", "width", F.monotonically_increasing_id().alias("query")), "search-queries")
    across = max(1, math.ceil(rows.count() / VECTOR_BLOCK))
    down = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    cell = ["width", "across", "down"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("id", "vector", "width", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(across)).cast("int").alias("across"), every(down).alias("down"))
    asked = queries.select("query", "id", "vector", "width", every(across).alias("across"), F.pmod(F.xxhash64("query"), F.lit(down)).cast("int").alias("down"))
    # A stated number keeps adaptive execution from merging blocks, which are small but slow.
    spread = 2 * across * down
    best = (
        dealt.repartition(spread, *cell)
        .groupBy(*cell)
        .cogroup(asked.repartition(spread, *cell).groupBy(*cell))
        .applyInArrow(_search(k, scale), "query bigint, query_id bigint, vec_id bigint, score bigint")
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
