"""How the words of each source of a language differ from those of the others.

Identical texts of a language are collapsed first: each is split into terms once,
and its document frequencies and counts are weighted by how often every source
holds it. Only terms in at least ``min_docs`` documents of the language are kept.

Each source, and the language as a whole, gives every kept term a smoothed share in
billionths. The divergence of shares ``p`` from ``q`` is the sum over terms of
``(p - q)^2 / q``, each rounded down. Sources are compared sparsely: a term that only
one of two sources uses has the same share in the other as all unused terms, so such
terms are summed by their count, and only terms that both use are looked at one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.workspace import staged
from linkpulse.operators.numbering import number_rows

# Letters A-Z become small, all other ASCII characters but a-z spaces.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SCALE = 1_000_000_000
_HELD_TERMS = 2_000_000
_PAIRS_AT_ONCE = 1_000_000


def split_terms(text: str) -> list[bytes]:
    """Runs of letters and of characters outside ASCII, in UTF-8, with A-Z in small letters."""
    return text.encode().translate(_TERMS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term by language and source, summed over many texts."""
    docs: dict[tuple, Counter] = defaultdict(Counter)
    uses: dict[tuple, Counter] = defaultdict(Counter)
    held = 0

    def sums() -> Iterator[pa.RecordBatch]:
        for group, of_group in uses.items():
            terms = pa.array(list(of_group), pa.binary()).cast(pa.string())
            lang, source = (pa.array([name] * len(terms), pa.string()) for name in group)
            n_docs = pa.array(map(docs[group].__getitem__, of_group), pa.int64())
            columns = [lang, terms, source, n_docs, pa.array(of_group.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "source", "docs", "uses"])
        docs.clear()
        uses.clear()

    for batch in batches:
        for lang, text, copies in zip(*batch.columns):
            terms = split_terms(text.as_py())
            once = set(terms)
            for copy in copies.as_py():
                group, n = (lang.as_py(), copy["source"]), copy["n"]
                uses[group].update(terms if n == 1 else {t: n * c for t, c in Counter(terms).items()})
                docs[group].update(once if n == 1 else dict.fromkeys(once, n))
                held += len(once)
                if held > _HELD_TERMS:
                    yield from sums()
                    held = 0
    yield from sums()


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Every kept term of each language with its ``total`` and its counts by source.

    ``docs`` has the columns lang, source and text, without nulls.
    """
    docs = docs.withColumn("digest", F.sha2("text", 256))
    copies = docs.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = docs.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    counted = texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")
    counted = counted.mapInArrow(_count_terms, "lang string, term string, source string, docs bigint, uses bigint")
    # One exchange serves both sums; a common word has few rows here, as every task has summed its own.
    return (
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("total"), F.collect_list(F.struct("source", "uses")).alias("sources"))
        .where(F.col("docs") >= min_docs)
        .drop("docs")
    )


def _share(uses: str, total: str) -> str:
    """SQL for a smoothed share in billionths, exact for counts of any size."""
    return f"1 + ({SCALE}BD * ({uses} + 1)) div ({total} + n_terms)"


def _divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms used by both of two sources: what they add beyond the sums made by count."""

    def between(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        held = batch.column(0)
        sizes = held.value_lengths().to_numpy()
        fields = [f.to_numpy() for f in held.flatten().flatten()]  # group, share, share of an unused term
        ends = np.cumsum(sizes)
        # Runs of whole terms with a bounded number of pairs, or one term.
        run = np.cumsum(sizes.astype(np.int64) ** 2) // _PAIRS_AT_ONCE
        cuts = np.flatnonzero(np.diff(run, prepend=-1, append=run[-1] + 1 if len(run) else 0))
        for first, last in zip(cuts[:-1], cuts[1:]):
            size = sizes[first:last]
            begin = ends[first] - size[0]
            per_entry = np.repeat(size, size)
            a = np.repeat(np.arange(begin, ends[last - 1]), per_entry)
            entry_start = np.repeat(np.cumsum(per_entry) - per_entry, per_entry)
            b = np.repeat(np.repeat(ends[first:last] - size, size), per_entry) + np.arange(len(a)) - entry_start
            a, b = a[a != b], b[a != b]
            (ga, pa_, ua), (gb, pb, ub) = ([f[i] for f in fields] for i in (a, b))
            value = between(pa_, pb) - between(pa_, ub) - between(ua, pb) + between(ua, ub)
            order = np.lexsort((gb, ga))
            ga, gb, value = ga[order], gb[order], value[order]
            starts = np.flatnonzero(np.diff(ga, prepend=-1) | np.diff(gb, prepend=-1))
            if len(starts):
                sums = np.add.reduceat(value, starts)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ga[starts], gb[starts], sums)], ["a", "b", "value"])


def compare_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source of a language is from each other source, and which terms set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language and the divergence from it; part
    ``term`` has the ``top_terms`` terms that the source uses more than the language as
    a whole does, by what they add to the divergence. Ranks start at 1, ties go by item.

    Nulls in the three columns count as empty strings; repeated rows count as often as
    they occur. A language without kept terms has pairs of value 0. An empty table gives
    no rows. The result has a row for each pair of sources of a language, and a task
    holds one language's sources at a time for one term.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = staged(term_counts(docs, min_docs), "source-terms")
    by_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_total"))
    uses = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source")
    by_source = uses.agg(F.count(F.lit(1)).alias("n_used"), F.sum("s.uses").alias("source_total"))
    groups = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
    groups = groups.fillna(0, ["n_terms", "lang_total", "n_used", "source_total"])
    groups = groups.withColumn("unused", F.when(F.col("n_terms") > 0, F.expr(_share("0", "source_total"))))
    groups = staged(number_rows(groups, ["lang", "source"], "id"), "source-groups")

    used = terms.select("lang", "term", "total", F.explode("sources").alias("s")).select("lang", "term", "total", "s.*")
    used = used.join(groups, ["lang", "source"]).withColumn("p", F.expr(_share("uses", "source_total")))
    used = staged(used.select("lang", "source", "term", "id", "unused", "p", F.expr(_share("total", "lang_total")).alias("q")), "source-shares")

    pair = groups.select("lang", F.col("id").alias("b"), F.col("unused").alias("unused_b"), F.col("n_used").alias("used_b"))
    neither = groups.join(pair, "lang").where("id <> b").select(
        F.col("id").alias("a"), "b", F.coalesce(F.expr(f"(n_terms - n_used - used_b) * ({_divergence('unused', 'unused_b')})"), F.lit(0)).alias("value")
    )
    by_share = used.groupBy("lang", "id", "p").agg(F.count(F.lit(1)).alias("n")).join(pair, "lang").where("id <> b")
    one = by_share.select(F.inline(F.array(
        F.struct(F.col("id").alias("a"), "b", F.expr(f"n * ({_divergence('p', 'unused_b')})").alias("value")),
        F.struct(F.col("b").alias("a"), F.col("id").alias("b"), F.expr(f"n * ({_divergence('unused_b', 'p')})").alias("value")),
    )))
    both = used.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "unused")).alias("held")).where(F.size("held") > 1)
    both = both.select("held").mapInArrow(_shared_terms, "a bigint, b bigint, value bigint")
    sums = neither.unionByName(one).unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("value"))
    names = groups.select(F.col("id").alias("a"), "lang", "source")
    pairs = sums.join(names, "a").join(groups.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")

    apart = used.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_divergence("p", "q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", rank]
    pairs = pairs.withColumn("part", F.lit("pair")).select(*columns)
    return pairs.unionByName(apart.withColumn("part", F.lit("term")).select(*columns).where(F.col("rank") <= top_terms))
