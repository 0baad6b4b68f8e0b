"""Mixing sources to target weights by temperature.

A source with share p of all tokens gets the weight p ** exponent, normalised.
An exponent of 1 keeps the shares, 0 makes all sources equal. The exponent is
bisected to the most even mixture whose entropy and whose largest number of
repetitions stay within their limits.

The weights are realised in blocks. Every source is dealt into the same number
of blocks by hash, and each pass over a source takes its blocks in a new order.
A source whose budget is 1.3 times its tokens is used once in full, then the
blocks that come first in the second order are used again up to the budget.
Only block sums are gathered, so a source that holds most of the corpus is
spread over all its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.llm.token_counts import count_tokens
from linkpulse.llm.workspace import staged

BLOCKS = 1024
_STEPS = 14  # the exponent is exact to 2 ** -14


def mixing_exponent(
    sources: DataFrame, max_entropy: float = 1.0, max_repeats: float = 4.0, budget: float | None = None
) -> tuple[float, float]:
    """The exponent for a table (source, tokens), and the mixture's token budget.

    ``max_entropy`` is relative to that of an even mixture. Without a
    ``budget`` the mixture is as small as it can be with every document used
    at least once. If not even the plain shares keep within the limits, the
    exponent is 1. Sources without tokens have no say.
    """
    full = sources.where("tokens > 0")
    sums = full.agg(F.sum("tokens").alias("all"), F.count(F.lit(1)).alias("n")).first()
    if not sums["n"]:
        return 1.0, 0.0
    total = float(sums["all"])
    share = F.col("tokens") / F.lit(total)

    def mixture(exponent: float) -> tuple[float, float, float]:
        weight = F.pow(share, F.lit(exponent))
        use = F.pow(share, F.lit(exponent - 1))  # in proportion to a source's repetitions
        row = full.agg(
            F.sum(weight).alias("norm"),
            F.sum(weight * F.log(share)).alias("logs"),
            F.max(use).alias("most"),
            F.min(use).alias("least"),
            F.log(F.sum(weight)).alias("log_norm"),
        ).first()
        size = budget or total * row["norm"] / row["least"]
        return row["log_norm"] - exponent * row["logs"] / row["norm"], row["most"] / row["norm"] * size / total, size

    even = mixture(0.0)[0]

    def allowed(exponent: float) -> bool:
        entropy, repeats, _ = mixture(exponent)
        return entropy <= max_entropy * even + 1e-12 and repeats <= max_repeats + 1e-12

    low, high = 0.0, 1.0
    if allowed(low):
        high = low
    else:
        for _ in range(_STEPS):
            middle = (low + high) / 2
            low, high = (low, middle) if allowed(middle) else (middle, high)
    return high, mixture(high)[2]


def mix_sources(
    docs: DataFrame,
    scores: dict[str, float],
    max_entropy: float = 0.95,
    max_repeats: float = 2.0,
    budget: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The documents as the mixture uses them, one row for each use.

    Tokens are counted by the unigram model ``scores``. Returns ``row`` (a
    struct of all columns of ``docs``), ``epoch`` (0 for a document's first
    use), ``weight`` of its source and ``position``; sorting by epoch and
    position gives the shuffled order. Null sources form a source of their own.
    A source without tokens is used once. Repeated rows are mixed each; rows
    that share an id lie in the same block. With a ``budget`` below the
    corpus, sources may be used in part.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("_id")), F.lit(BLOCKS)).cast("int")
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("_source"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text")
    ).withColumn("_block", block)
    counted = count_tokens(keyed, scores, "_text", ["_source", "_block"])
    blocks = staged(counted.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("tokens")), "mixing-blocks")
    sources = staged(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")), "mixing-sources")
    exponent, size = mixing_exponent(sources, max_entropy, max_repeats, budget)

    raw = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    norm = sources.agg(F.sum(raw)).first()[0] or 1.0
    uses = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(size) / F.col("tokens")).otherwise(1.0)
    plan = sources.withColumn("weight", raw / F.lit(norm)).withColumn("uses", F.round(uses, 9))
    plan = plan.select(F.col("_source").alias("of"), "weight", F.floor("uses").alias("whole"), ((F.col("uses") % 1) * F.col("tokens")).alias("rest"))

    # The last pass takes blocks in its own order until the budget is met.
    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("_block"))
    before = F.sum("tokens").over(
        Window.partitionBy("_source").orderBy(order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    dealt = (
        blocks.join(plan, F.col("_source").eqNullSafe(F.col("of")))
        .withColumn("before", F.coalesce(before, F.lit(0)))
        .select(
            F.col("_source").alias("of"),
            F.col("_block").alias("at"),
            "weight",
            (F.col("whole") + (F.col("before") < F.col("rest")).cast("int")).alias("uses"),
        )
        .where("uses > 0")
    )
    used = keyed.drop("_text").join(
        staged(dealt, "mixing-plan"), F.col("_source").eqNullSafe(F.col("of")) & (F.col("_block") == F.col("at"))
    )
    place = F.struct(
        F.xxhash64(F.lit(seed), F.col("epoch"), F.col("_source"), F.col("_block")).alias("block"),
        F.xxhash64(F.lit(seed), F.col("epoch"), F.col("_id")).alias("within"),
    )
    return used.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses").cast("int") - 1))).select(
        "row", "epoch", "weight", place.alias("position")
    )
