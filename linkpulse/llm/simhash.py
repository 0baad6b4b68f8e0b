"""Near copies of texts by SimHash, found with a generalised pigeonhole search.

The 64 bits of a fingerprint are dealt into partitions. If two fingerprints
differ in at most ``d`` bits and the partitions' own limits plus one add up to
``d + 1``, the two must agree within its limit in at least one partition. Bits
that tend to agree with each other are put into the same partition, since apart
they would make several partitions unselective. How many partitions there are
and which limit each gets is chosen by a dynamic program over the expected
number of probes and candidates, from bit statistics of all fingerprints.

Equal fingerprints are one node from the start, so a large group of copies costs
no comparisons.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.components import connected_components
from linkpulse.llm.workspace import staged

BITS = 64
_SLICE = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    A-Z are lower-cased and words are what ASCII white space separates. A bit
    is set if it is set in more than half of the shingles' XXH64 hashes (seed
    42), repeated shingles included. A text with fewer words is one shingle; a
    text without words has the fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles, total = iter([b" ".join(found)]), 1
    else:
        shingles = map(b" ".join, zip(*(itertools.islice(found, i, None) for i in range(words))))
        total = len(found) - words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, _SLICE):
        part = np.fromiter(hashes, dtype="<u8", count=min(_SLICE, total - at))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``row`` and the ``fingerprint`` of ``text`` for a table (row, text)."""
    rows = docs.select("row", "text")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.int64())], ["row", "fingerprint"])

    return rows.mapInArrow(hash_texts, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint bigint")


def bit_moments(codes: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and the mean product of each two bits taken as -1 and 1.

    A constant 1 follows the 64 bits, so the last row holds the bits' means.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            codes = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).astype("<i8")
            bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = np.hstack([bits * 2.0 - 1.0, np.ones((len(bits), 1))])
            total += signs.T @ signs
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    cells = codes.select("fingerprint").mapInArrow(sums, "at int, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros((BITS + 1) ** 2)
    for at, value in cells.collect():  # 65 * 65 sums, whatever the number of documents
        total[at] = value
    n = int(total[-1])
    return n, total.reshape(BITS + 1, BITS + 1) / max(n, 1)


def group_bits(moments: np.ndarray, count: int) -> list[list[int]]:
    """The 64 bits in ``count`` partitions of nearly equal width, correlated bits together."""
    mean = moments[-1, :BITS]
    bond = np.abs(moments[:BITS, :BITS] - np.outer(mean, mean))
    left, groups = set(range(BITS)), []
    for k in range(count, 0, -1):
        start = max(left, key=lambda i: (sum(bond[i, j] for j in left if j != i), -i))
        group = [start]
        left.remove(start)
        while len(group) < math.ceil((len(left) + len(group)) / k) and left:
            best = max(left, key=lambda i: (bond[i, group].sum(), -i))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def agreement(moments: np.ndarray, bits: list[int], limit: int) -> float:
    """Chance that two fingerprints differ in at most ``limit`` of ``bits``.

    The number of differing bits is taken as beta-binomial, with the mean and
    variance that follow from the bits' means and correlations.
    """
    width = len(bits)
    mean = moments[-1, bits]
    expected = ((1 - mean**2) / 2).sum()
    variance = ((moments[np.ix_(bits, bits)] ** 2 - np.outer(mean**2, mean**2)) / 4).sum()
    p = min(max(expected / width, 1e-9), 1 - 1e-9)
    spread = (variance / (width * p * (1 - p)) - 1) / max(width - 1, 1)
    spread = min(max(spread, 1e-6), 1 - 1e-6)
    a, b = p * (1 / spread - 1), (1 - p) * (1 / spread - 1)
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return min(1.0, sum(math.comb(width, k) * math.exp(beta(k + a, width - k + b) - beta(a, b)) for k in range(limit + 1)))


def allot_limits(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Limits with the least summed cost such that limits plus one add up to ``total``.

    ``costs[i][s]`` is the cost of partition i with the limit s - 1; a limit of
    -1 leaves the partition out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in best.items():
            for share, more in enumerate(options[: total - used + 1]):
                if used + share not in step or cost + more < step[used + share][0]:
                    step[used + share] = (cost + more, [*limits, share - 1])
        best = step
    return best[total]


def plan_search(n: int, moments: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Partitions (their bits and limit) that find all pairs within ``max_bits`` at the least cost."""
    plans = []
    for count in range(1, max_bits + 2):
        groups = group_bits(moments, count)
        costs = [
            [0.0]
            + [
                n * sum(math.comb(len(g), k) for k in range(limit + 1)) + n * n / 2 * agreement(moments, g, limit)
                for limit in range(max_bits + 1)
            ]
            for g in groups
        ]
        cost, limits = allot_limits(costs, max_bits + 1)
        plans.append((cost, count, [(g, limit) for g, limit in zip(groups, limits) if limit >= 0]))
    return min(plans)[2]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``codes`` has distinct values in ``fingerprint``. A pair may be returned
    once for each partition that it agrees in.
    """
    n, moments = bit_moments(codes)
    probes, stored = None, None
    for part, (bits, limit) in enumerate(plan_search(n, moments, max_bits)):
        mask = _signed(sum(1 << b for b in bits))
        flips = [_signed(sum(1 << b for b in some)) for k in range(limit + 1) for some in itertools.combinations(bits, k)]
        own = F.col("fingerprint").bitwiseAND(F.lit(mask))
        entry = codes.select(F.lit(part).alias("part"), own.alias("key"), F.col("fingerprint").alias("b"))
        # Of two values that differ, only the smaller probes for the other.
        probe = codes.select(
            F.lit(part).alias("part"), own.alias("own"), F.col("fingerprint").alias("a"), F.explode(F.array(*map(F.lit, flips))).alias("flip")
        ).select("part", "own", F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "a")
        probe = probe.where("key >= own").select("part", "key", "a", (F.col("key") == F.col("own")).alias("same"))
        probes = probe if probes is None else probes.unionByName(probe)
        stored = entry if stored is None else stored.unionByName(entry)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = ~F.col("same") | (F.col("a") < F.col("b"))
    met = (probes["part"] == stored["part"]) & (probes["key"] == stored["key"]) & close & once
    return probes.join(stored.hint("merge"), met).select("a", "b")


def near_copies(
    docs: DataFrame,
    keep: list[str],
    words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns ``row`` (a struct of the columns in ``keep``), ``fingerprint``,
    ``component_id`` (the smallest id in the group) and ``kept``, true for one
    row of each group, that with the smallest id. A null text counts as empty.
    Rows with a repeated id are documents of their own. Null ids come after all
    others; a group of null ids has a null ``component_id``.
    """
    kept = F.struct(*[F.col(c) for c in keep]).alias("kept")
    rows = docs.select(F.struct(F.col(id_col).alias("id"), kept).alias("row"), F.col(text_col).alias("text"))
    hashed = with_fingerprints(rows, words)
    hashed = staged(hashed.withColumn("_row", F.monotonically_increasing_id()), "simhash-documents")
    first = F.min(F.struct(F.col("row.id").isNull().alias("none"), F.col("row.id").alias("id"), F.col("_row").alias("at")))
    codes = staged(hashed.groupBy("fingerprint").agg(first.alias("first")), "simhash-codes")
    roots = connected_components(near_links(codes, max_bits))
    grouped = staged(
        codes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash-roots",
    )
    firsts = staged(grouped.groupBy("root").agg(F.min("first").alias("least")), "simhash-firsts")
    labels = staged(grouped.join(firsts, "root").select("fingerprint", "least"), "simhash-labels")
    return hashed.join(labels.hint("merge"), "fingerprint").select(
        F.col("row.kept").alias("row"),
        "fingerprint",
        F.col("least.id").alias("component_id"),
        (F.col("_row") == F.col("least.at")).alias("kept"),
    )
